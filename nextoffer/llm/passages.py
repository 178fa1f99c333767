"""Remove passages of words that an earlier document already has.

Anchors are blocks of seven words at fixed places: offsets 0, 1 and 3 of every seven. For any
shift between two documents, two of these offsets differ by it, so equal windows of thirteen
words always share an anchor; the blocks serve as index and as probes. Where an anchor is also
in another document, the windows around it are compared in full, and neighbouring hits join
into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextoffer.llm.marks import PACKED, group_places, mark_texts, send, settle, shard_count, texts_by_shard
from nextoffer.llm.tokens import blocks

WINDOW, BLOCK = 13, 7
OFFSETS = (0, 1, 3)

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTES = np.random.default_rng(3).integers(1, 1 << 64, 256, np.uint64)
_BYTES[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and the number of its text."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    spans = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(int(spans.max()), _STEP))
    hashes = np.add.reduceat(_BYTES[data[starts[0] :]] * powers[within], starts - starts[0])
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(29), np.searchsorted(offsets, starts, "right") - 1


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of so many words; the last few have none."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * _STEP + hashes[k : k + n]
    return out ^ out >> np.uint64(31)


def _places(row: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's first word, and each word's place in its text."""
    first = np.searchsorted(row, np.arange(n_texts + 1))
    return first, np.arange(len(row)) - first[row]


def _anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, row = words(texts)
    _, place = _places(row, len(texts))
    n = max(0, len(hashes) - BLOCK + 1)
    at = np.flatnonzero(np.isin(place[:n] % BLOCK, OFFSETS) & (row[:n] == row[len(row) - n :]))
    return runs(hashes, BLOCK)[at], row[at], place[at]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts without the words that a window of 13 words shares with a smaller doc_id.

    Returns doc_id, n_words, n_removed and text, the kept words joined by single spaces.
    Windows are judged on the input. Null and empty texts have no words; texts shorter than a
    window keep all; equal texts lose theirs in all but the smallest doc_id; rows that repeat
    both doc_id and text count as one document and all stay; other columns are ignored.
    Words are compared by 64-bit hashes.
    """
    shards = shard_count(docs.sparkSession)
    texts = texts_by_shard(docs, shards).groupBy("shard")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [pa.RecordBatch.from_pylist([], pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in ("hashes", "docs", "places"))]))]
        hits = group_places(right, left["doc_id"].to_numpy())
        left = left.append_column("row", pa.array(np.arange(len(left)))).filter(pa.array([len(h) > 0 for h in hits], pa.bool_()))
        for batch in blocks(left.to_batches(), 2):
            hashes, row = words(batch.column(2))
            first, place = _places(row, batch.num_rows)
            near = np.zeros(len(hashes) + 1, np.int64)
            for i, at in enumerate(batch.column(3).to_pylist()):
                np.add.at(near, np.maximum(first[i] + hits[at] - (WINDOW - BLOCK), first[i]), 1)
                np.add.at(near, first[i] + hits[at] + 1, -1)
            n = max(0, len(hashes) - WINDOW + 1)
            at = np.flatnonzero((np.cumsum(near)[:n] > 0) & (row[:n] == row[len(row) - n :]))
            found += send(runs(hashes, WINDOW)[at], batch.column(1).to_numpy()[row[at]], place[at], shards, "earlier document")
        return pa.Table.from_batches(found)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        doc_ids, kept, n_words, n_removed = left["doc_id"].to_numpy(), [], [], []
        for text, hits in zip(left["text"].to_pylist(), group_places(right, doc_ids), strict=True):
            found = text.encode().split()
            if len(hits):
                cover = np.zeros(len(found) + 1, np.int64)
                cover[hits] += 1
                np.subtract.at(cover, np.minimum(hits + WINDOW, len(found)), 1)
                keep = np.cumsum(cover[:-1]) == 0
                left_over = [found[i] for i in np.flatnonzero(keep).tolist()]
            else:
                left_over = found
            kept.append(b" ".join(left_over).decode())
            n_words.append(len(found))
            n_removed.append(len(found) - len(left_over))
        return pa.table({"doc_id": left["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.string())})

    anchors = settle(mark_texts(docs, _anchors, shards, "other document"), shards, "other document")
    windows = texts.cogroup(anchors.groupBy("shard")).applyInArrow(compare, PACKED)
    repeated = settle(windows, shards, "earlier document")
    return texts.cogroup(repeated.groupBy("shard")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
