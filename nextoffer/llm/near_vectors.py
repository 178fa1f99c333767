"""Near-duplicate vectors, found in the leaves of random-projection trees.

Trees split all vectors by random directions; vectors close to a split go to both sides.
Vectors that share a leaf and a label are compared exactly, linked and grouped. A large leaf
is cut into blocks, and each pair of blocks is compared as a group of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.components import connected_components
from nextoffer.llm.forest import fit_forest, usable
from nextoffer.llm.neighbours import _stack

#: Vectors of one label in a leaf that are compared in one group; a larger leaf is cut into blocks.
BLOCK_ROWS = 16_384


def _first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest leaf that rows of both arrays share; -1 pads them."""
    both = (a[:, :, None] == b[:, None, :]).any(axis=2) & (a >= 0)
    return np.where(both, a, np.iinfo(np.int64).max).min(axis=1)


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, trees: int = 4, leaf_rows: int = 4_096, spill: float = 0.25,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least `threshold`.

    Takes vec_id, embedding and label. Returns a row per vector: vec_id, n_links,
    component_id (the smallest vec_id within reach) and kept (whether that is its own).
    Rows whose label is null, or whose vector is null, zero, of odd length or holds null or
    non-finite components, link with nothing. Equal vectors are compared once and counted in
    full. `spill` is in units of a unit vector's mean deviation along a random direction.
    """
    every = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector"))
    good = every.where(F.col("label").isNotNull() & usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    unit = good.withColumn("vector", F.transform("vector", lambda x: x / length))
    forest, _ = fit_forest(unit.select("vec_id", "vector"), trees, leaf_rows, spill=spill)
    if forest is None:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = forest.dimensions
    good = good.where(F.size("vector") == width)
    distinct = good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    margin = spill / np.sqrt(width)

    def leaves_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        values = _stack(column, width)
        row, leaf = forest.place(values / np.linalg.norm(values, axis=1, keepdims=True), margin)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = leaves_of(batch.column(1))
            yield from pa.table({"label": batch.column(0).take(pa.array(row)), "leaf": leaf}).group_by(["label", "leaf"]).aggregate([([], "count_all")]).to_batches()

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema.fields}
    held = distinct.select("label", "vector").mapInArrow(tally, f"label {kinds['label']}, leaf long, n long")
    # At most a row for each leaf of the forest comes to the driver.
    large = held.groupBy("label", "leaf").agg(F.sum("n").alias("n")).groupBy("leaf").agg(F.max("n").alias("n")).where(F.col("n") > block_rows).collect()
    cuts = np.ones(forest.trees * forest.leaves, np.int64)
    for r in large:
        cuts[r["leaf"]] = -(-2 * r["n"] // block_rows)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = leaves_of(batch.column(1))
            starts = np.append(np.searchsorted(row, np.arange(batch.num_rows)), len(row))
            batch = batch.append_column("leaves", pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(leaf)))
            ids = batch.column(2).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            block = ids.astype(np.int64)[row] % cuts[leaf]
            # A vector meets every block of its leaf, its own included.
            copies = cuts[leaf]
            other = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            row, leaf, block = (np.repeat(x, copies) for x in (row, leaf, block))
            for at in range(0, len(row), 16_384):
                part = slice(at, at + 16_384)
                taken = batch.take(pa.array(row[part]))
                first, second = np.minimum(block, other)[part], np.maximum(block, other)[part]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (leaf[part], first, second, block[part])), *taken.columns],
                    names=["leaf", "first", "second", "block", *taken.schema.names])

    filed = distinct.mapInArrow(
        file, f"leaf long, first long, second long, block long, label {kinds['label']}, vector {kinds['vector']}, id long, copies long, leaves array<long>")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        n, leaf = len(table), table["leaf"][0].as_py()
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        inside = table["first"][0] == table["second"][0]
        values = _stack(table["vector"].combine_chunks(), width)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        lists = table["leaves"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        leaves = np.full((n, lengths.max()), -1, np.int64)
        leaves[np.arange(leaves.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        links, first = np.zeros(n, np.int64), np.arange(n)
        for at in range(0, n, 256):
            a, b = np.nonzero(values[at : at + 256] @ values[at:].T >= threshold)
            a, b = (a + at)[a < b], (b + at)[a < b]
            step = max(1, (1 << 25) // leaves.shape[1] ** 2)
            for part in range(0, len(a), step):
                i, j = a[part : part + step], b[part : part + step]
                # Each pair counts in one leaf only, and there in one pair of blocks.
                here = (_first_common(leaves[i], leaves[j]) == leaf) & (inside | (block[i] != block[j]))
                np.add.at(links, i[here], copies[j[here]])
                np.add.at(links, j[here], copies[i[here]])
            for i in np.unique(a):
                labels = first[np.append(b[a == i], i)]
                if (labels != labels.min()).any():
                    first[np.isin(first, labels)] = labels.min()
        kept = np.flatnonzero((links > 0) | (first != np.arange(n)))
        return pa.table({"id": ids[kept], "links": links[kept], "root": ids[first[kept]]})

    found = filed.groupBy("label", "leaf", "first", "second").applyInArrow(compare, "id long, links long, root long").checkpoint()
    groups = connected_components(found.select("id", "root"))
    per_vector = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = good.join(per_vector, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return (
        every.select("vec_id").join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
