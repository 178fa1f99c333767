"""Near-duplicate texts by SimHash fingerprints, compared in BK-trees.

Fingerprints within `radius` bits agree in full on two of their radius + 2 parts, so they
meet in at least one shard keyed by two parts. Each shard's fingerprints form a BK-tree,
where a child is keyed by its distance to the parent, and a search follows only the edges
within the radius. A tree goes to the task that holds its queries by the same key instead
of being broadcast, as all trees together grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.components import connected_components
from nextoffer.llm.tokens import blocks
from nextoffer.workspace import checkpoint_root

#: Fingerprints in one tree; a larger shard is compared as pairs of parts, each its own task group.
TREE_SIZE = 16_384


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """A bit is 1 if set in over half the hashes of the text's shingles of words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)),
        np.uint64, n,
    )
    ones = np.zeros(64, np.int64)
    for first in range(0, n, 65_536):
        bits = np.unpackbits(hashes[first : first + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """doc_id and the fingerprint of its text, as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = np.fromiter((fingerprint(t, shingle, seed) for t in batch.column(1).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fp long")


class BkTree:
    """A BK-tree whose search takes many queries at once."""

    def __init__(self, values: np.ndarray, rows: np.ndarray):
        self._root(values, rows[0])
        stack = [(self, rows[1:])]
        while stack:
            node, rest = stack.pop()
            away = np.bitwise_count(values[rest] ^ node.value)
            for d in np.unique(away).tolist():
                rows = rest[away == d]
                child = node.children[d] = BkTree.__new__(BkTree)
                child._root(values, rows[0])
                stack.append((child, rows[1:]))

    def _root(self, values: np.ndarray, row: int) -> None:
        self.value, self.row, self.children = values[row], row, {}

    def search(self, values: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each row of the tree with those queries that lie within the radius."""
        stack = [(self, queries)]
        while stack:
            node, queries = stack.pop()
            away = np.bitwise_count(values[queries] ^ node.value).astype(np.int16)
            yield node.row, queries[away <= radius]
            for edge, child in node.children.items():
                near = queries[np.abs(away - edge) <= radius]
                if len(near):
                    stack.append((child, near))


def _groups(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value the first row that it is linked with, directly or through others."""
    first = np.arange(len(values))
    for row, near in BkTree(values, first).search(values, first, radius):
        labels = first[near]
        least = min(first[row], labels.min(initial=len(values)))
        if first[row] != least or (labels != least).any():
            first[np.isin(first, np.append(labels, first[row]))] = least
    return first


def fingerprint_links(known: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within the radius, given distinct fp and id.

    A group of n near fingerprints gives at most n - 1 links in a shard, not all its pairs.
    """
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    pieces = [F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:], strict=False)]
    keys = [F.lit(i * parts + j) * F.lit(1 << 32) + pieces[i] * F.lit(1 << 16) + pieces[j] for i, j in combinations(range(parts), 2)]
    rows = known.select("fp", "id", F.explode(F.array(*keys)).alias("key"))
    large = rows.groupBy("key").count().where(F.col("count") > TREE_SIZE).select(
        "key", F.ceil(2 * F.col("count") / TREE_SIZE).cast("int").alias("n"))
    part = F.pmod(F.xxhash64("fp"), F.col("n")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.least(i, part) * F.col("n") + F.greatest(i, part))
    rows = rows.join(large, "key", "left").select(
        "key", "fp", "id", F.explode(F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(meets)).alias("pair"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, pair, fp, ids in sorted_groups(batches):
            first = _groups(fp.view(np.uint64), radius)
            linked = np.flatnonzero(first != np.arange(len(first)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], names=["a", "b"])

    return rows.repartition("key", "pair").sortWithinPartitions("key", "pair").select("key", "pair", "fp", "id").mapInArrow(link, "a long, b long")


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Groups of two rows or more with equal first two columns, from rows sorted by these."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held:
            columns = [np.concatenate(x) for x in zip(held, columns, strict=True)]
        new = np.flatnonzero((np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0)) + 1
        bounds = np.concatenate([[0], new])
        sizes = np.diff(bounds)
        for at in np.flatnonzero(sizes > 1):
            yield [c[bounds[at] : bounds[at + 1]] for c in columns]
        held = [c[bounds[-1] :] for c in columns]
    if held and len(held[0]) > 1:
        yield held


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id within reach.

    Documents link if their fingerprints differ in at most `radius` bits. Null texts and texts
    without words have fingerprint zero and link like any other; fewer words than a shingle
    count as one shingle; repeated rows stay; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle, seed).checkpoint()
    known = found.groupBy("fp").agg(F.min("doc_id").alias("id"))
    groups = connected_components(fingerprint_links(known, radius))
    named = known.join(groups, "id", "left").select("fp", F.coalesce("component_id", "id").alias("component_id"))
    return found.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
