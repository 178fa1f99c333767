"""Corpus jobs of (spark, data_dir): each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.llm import language, mixing, near_vectors, neighbours, packing, passages, quality, simhash, suffixes, surrogates, wavelet
from nextoffer.llm.tokens import tokenizer_file
from nextoffer.workspace import run_dir, table_path


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    pieces = packing.pack_examples(
        spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file("byte_bpe_50k.json")
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as wavelet-matrix shards and read them back."""
    path = f"{run_dir(spark, 'token-files')}/shards"
    wavelet.write_token_shards(
        spark.read.parquet(table_path(data_dir, "documents")), path, tokenizer_file("byte_bpe_50k.json")
    )
    return wavelet.read_token_documents(spark.read.parquet(path))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 1, 2 and 3 in turn, none is taken over 3 times."""
    mixed = mixing.mix(spark.read.parquet(table_path(data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    )
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, learning from the labels of two thirds of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality.learn_quality(docs, labels, quality.learn_word_vectors(docs))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows, by inner product, of every twentieth vector."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with equal label and a cosine of at least 0.93."""
    return near_vectors.link_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return surrogates.replace_personal_data(docs).select("doc_id", "text", "n_replaced")


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove words of all documents that a window of 13 words shares with an earlier one."""
    kept = passages.remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def remove_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove bytes of all documents that lie in a string of 400 bytes which occurs again."""
    kept = suffixes.remove_repeated_strings(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        # A cut may leave part of a character.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
