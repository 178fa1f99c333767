"""Find which marks of texts occur elsewhere, without a row for each mark.

A mark is a hash at a place in a document. Tasks send marks in packed arrays to shards keyed
by hash; shards answer with the places that repeat, packed again and keyed by document, where
the texts are. Within the batch that a task reads, repeats of a hash are settled on the spot
and sent once, so a very frequent hash costs its shard one mark per batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.llm.tokens import blocks

PACKED = "shard int, hashes binary, docs binary, places binary"
_NAMES = ["shard", "hashes", "docs", "places"]


def shard_count(spark: SparkSession) -> int:
    """As many shards as the session has shuffle partitions, which are sized to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def texts_by_shard(docs: DataFrame, shards: int) -> DataFrame:
    """shard, doc_id and text, null texts as empty ones."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select((F.crc32(doc_id.cast("string")) % shards).cast("int").alias("shard"), doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def _pack(values: np.ndarray) -> bytes:
    """Differences compress well, as documents and places come in order."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = [np.cumsum(np.frombuffer(zstandard.decompress(b), kind), dtype=kind) for b in column.to_pylist() if b is not None]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def unpack_places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack(table["docs"], np.int64), _unpack(table["places"], np.int64)


def _rows(shard: np.ndarray, hashes: np.ndarray | None, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((places, docs, shard))
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = []
    for part in np.split(order, cuts[1:]) if len(order) else []:
        packed = None if hashes is None else zstandard.compress(hashes[part].tobytes(), 1)
        rows.append((int(shard[part[0]]), packed, _pack(docs[part]), _pack(places[part])))
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_NAMES)


def _repeats(hashes: np.ndarray, docs: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Which marks repeat by the rule, and which one stands for each hash."""
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(h)))
    if rule == "again":
        hit = np.repeat(sizes > 1, sizes)
    elif rule == "other document":
        hit = np.repeat(d[starts] != d[starts + sizes - 1], sizes)
    else:
        hit = d > np.repeat(d[starts], sizes)
    found, one = np.zeros(len(h), bool), np.zeros(len(h), bool)
    found[order], one[order[starts]] = hit, True
    return found, one


def send(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, shards: int, rule: str) -> Iterator[pa.RecordBatch]:
    """Packed rows for the marks of one batch."""
    found, one = _repeats(hashes, docs, rule)
    asked = ~found | one
    yield _rows((hashes[asked] >> np.uint64(33)).astype(np.int64) % shards, hashes[asked], docs[asked], places[asked])
    if found.any():
        yield _rows(docs[found] % shards, None, docs[found], places[found])


def _of_documents(docs: np.ndarray, shards: int) -> np.ndarray:
    known, at = np.unique(docs, return_inverse=True)
    return np.array([zlib.crc32(str(d).encode()) % shards for d in known.tolist()], np.int64)[at]


def settle(sent: DataFrame, shards: int, rule: str) -> DataFrame:
    """Places that repeat by the rule, packed and keyed by their document's shard.

    Rules: "again" for any second occurrence, "other document" for one in another document,
    "earlier document" for one in a document with a smaller id.
    """

    def answer(table: pa.Table) -> pa.Table:
        settled = pc.is_null(table["hashes"])
        docs, places = unpack_places(table.filter(settled))
        asked = table.filter(pc.invert(settled))
        hashes = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(zstandard.decompress(b), np.uint64) for b in asked["hashes"].to_pylist())])
        more_docs, more_places = unpack_places(asked)
        found, _ = _repeats(hashes, more_docs, rule)
        docs, places = np.concatenate([docs, more_docs[found]]), np.concatenate([places, more_places[found]])
        return pa.Table.from_batches([_rows(_of_documents(docs, shards), None, docs, places)]).select(["shard", "docs", "places"])

    return sent.groupBy("shard").applyInArrow(answer, "shard int, docs binary, places binary")


def mark_texts(docs: DataFrame, marks: Callable, shards: int, rule: str) -> DataFrame:
    """Send what marks(texts) finds, as hashes, row numbers and places, in all texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes, row, places = marks(batch.column(1))
            yield from send(hashes, batch.column(0).to_numpy()[row], places, shards, rule)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scan, PACKED)


def group_places(table: pa.Table, doc_ids: np.ndarray) -> list[np.ndarray]:
    """For each document of a shard its sorted places."""
    docs, places = unpack_places(table)
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    starts, ends = np.searchsorted(docs, doc_ids), np.searchsorted(docs, doc_ids, "right")
    return [np.unique(places[a:b]) for a, b in zip(starts, ends, strict=True)]
