"""Turn raw documents into packed training sequences.

STAGES lists the steps in order. Each takes the documents that the one before kept and
returns documents with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.llm import language, mixing, packing, simhash, surrogates
from nextoffer.llm.rows import keyed_rows
from nextoffer.llm.tokens import tokenizer_file
from nextoffer.workspace import run_dir, table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter of any language; fill in languages that are not given."""
    found = language.identify(docs, language.learn_profiles(docs), ("_lang_pred", "_lang_score"))
    # Without any labelled document nothing can be learned, and so nothing rejected.
    named = F.col("_lang_pred") != language.UNDETERMINED
    keep = named if docs.where("lang is not null").limit(1).count() else F.col("text").rlike(r"\p{L}")
    lang = F.coalesce("lang", F.when(named, F.col("_lang_pred")))
    return found.where(keep).withColumn("lang", lang).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest doc_id.

    If doc_ids are missing or repeated, the first row read of each group stays.
    """
    keyed = keyed_rows(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(first, "key", "left_semi").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give personal data and secrets surrogates; no document goes."""
    return surrogates.replace_personal_data(docs, count="_replaced").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its target; a document taken more than once has as many rows."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents' tokens in sequences of at most 2048."""
    return packing.pack_examples(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
