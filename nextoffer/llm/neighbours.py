"""Approximate nearest neighbours by inner product with a random-projection forest.

All rows are filed under their leaf in every tree. For a query the leaves of all trees stand
in one priority queue, and are opened in order of preference until they hold enough
candidates; these are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.llm.forest import fit_forest, usable

#: Filed rows and queries that one task compares at a time.
SHARD_ROWS, BLOCK_QUERIES = 16_384, 8_192


def _stack(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, trees: int = 4, leaf_rows: int = 256, search: float = 1.0
) -> DataFrame:
    """The k rows with the largest inner product for each row that `queries` selects.

    Takes vec_id and embedding; returns query_id, rank from 1, vec_id and score in double
    precision, ties to the smaller vec_id. A query opens leaves until they hold `search` times
    as many rows as the table and two leaves more, counting a row once per tree; without any structure in the data
    it takes about 1.0 to find over 0.9 of the neighbours, with clusters far less.
    Vectors that are null, zero, of odd length or hold null or non-finite components take no
    part. Of equal vectors only the k + 1 smallest vec_ids are filed, as no others can be
    returned. Fewer candidates than k give fewer rows; an empty table gives none.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked")).where(usable(F.col("vector")))
    forest, n = fit_forest(rows, trees, leaf_rows)
    result = "query_id long, rank int, vec_id long, score double"
    if forest is None:
        return spark.createDataFrame([], result)
    width, leaves = forest.dimensions, forest.leaves
    rows = rows.where(F.size("vector") == width)
    equal = Window.partitionBy("vector").orderBy("vec_id")
    filed = (
        rows.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = forest.place(_stack(batch.column(0), width))
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *taken.columns], names=["leaf", "vector", "ids"])

    kind = rows.schema["vector"].dataType.simpleString()
    filed = filed.mapInArrow(file, f"leaf long, vector {kind}, ids array<long>").checkpoint()
    held = np.zeros(forest.trees * leaves, np.int64)
    for leaf, count in filed.groupBy("leaf").count().collect():  # one row per leaf of the bounded forest
        held[leaf] = count
    # Neighbouring leaves of a tree share a shard while they hold few rows.
    shard_of = np.cumsum(held) // SHARD_ROWS + np.arange(len(held)) // leaves * (n // SHARD_ROWS + 2)
    enough = search * held.sum() / forest.trees + 2 * leaf_rows

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                queue = np.argsort(-forest.preference(_stack(part.column(1), width)), axis=1)
                before = np.cumsum(held[queue], axis=1) - held[queue]
                query, place = np.nonzero((before < enough) & (held[queue] > 0))
                leaf = queue[query, place]
                order = np.lexsort((leaf, shard_of[leaf], query))
                query, leaf = query[order], leaf[order]
                new = np.flatnonzero(np.diff(query, prepend=-1) | np.diff(shard_of[leaf], prepend=-1))
                taken = part.take(pa.array(query[new]))
                opened = pa.ListArray.from_arrays(pa.array(np.append(new, len(leaf)), pa.int32()), pa.array(leaf))
                yield pa.RecordBatch.from_arrays([pa.array(shard_of[leaf[new]]), *taken.columns, opened], names=["shard", "query_id", "vector", "leaves"])

    asked = rows.where("asked").select("vec_id", "vector").mapInArrow(ask, f"shard long, query_id long, vector {kind}, leaves array<long>").checkpoint()
    per_shard = asked.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("n_blocks"))
    asked = asked.join(per_shard, "shard").withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("n_blocks")).cast("int")).drop("n_blocks")
    shards = spark.createDataFrame([(i, int(s)) for i, s in enumerate(shard_of)], "leaf long, shard long")
    filed = (
        filed.join(F.broadcast(shards), "leaf").join(per_shard, "shard")
        .select("shard", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), "leaf", "vector", "ids")
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.combine_chunks(), right.combine_chunks()
        query_ids = left["query_id"].to_numpy()
        wanted = _stack(left["vector"].combine_chunks(), width) if len(left) else np.zeros((0, width))
        opened = left["leaves"].combine_chunks()
        by_leaf = opened.flatten().to_numpy() if len(left) else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(left)), opened.value_lengths().to_numpy()) if len(left) else by_leaf
        candidates = _stack(right["vector"].combine_chunks(), width) if len(right) else np.zeros((0, width))
        leaf_of = right["leaf"].to_numpy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for leaf in np.unique(leaf_of):
            asking, rows = owner[by_leaf == leaf], np.flatnonzero(leaf_of == leaf)
            for at in range(0, len(asking), 1024):
                some = asking[at : at + 1024]
                near = wanted[some] @ candidates[rows].T
                if len(rows) > k + 1:
                    least = np.partition(near, len(rows) - k - 1, axis=1)[:, len(rows) - k - 1]
                    q, c = np.nonzero(near >= least[:, None] - 1e-9)
                else:
                    q, c = np.nonzero(np.ones_like(near))
                # Summed row by row, so that equal vectors have equal scores in every task.
                found.append((some[q], rows[c], (wanted[some[q]] * candidates[rows[c]]).sum(axis=1)))
        query, row, score = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((-score, query))
        query, row, score = query[order], row[order], score[order]
        starts = np.searchsorted(query, query)
        best = np.arange(len(query)) - starts <= k
        last = score[np.minimum(starts + k, np.searchsorted(query, query, "right") - 1)]
        keep = best | (score == last)
        return pa.table({
            "query_id": query_ids[query[keep]], "score": score[keep], "ids": right["ids"].combine_chunks().take(pa.array(row[keep])),
        })

    scored = asked.groupBy("shard", "block").cogroup(filed.groupBy("shard", "block")).applyInArrow(compare, "query_id long, score double, ids array<long>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id").distinct()
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
