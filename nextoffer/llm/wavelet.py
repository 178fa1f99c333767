"""Token ids of a corpus in compact files: one wavelet matrix per shard.

A shard holds the ids of consecutive documents as one bit-plane per binary digit.
With a running count of ones for each block of bits, a single file answers which id
stands at a position, how often an id occurs before it, and where its k-th occurrence is.
Shards are rows of a Parquet table, so Spark's writer publishes them whole or not at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.llm.tokens import blocks, encoder

#: Bits covered by one entry of a plane's running counts.
BLOCK = 4096
SHARD_COLUMNS = (
    "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)


def build(ids: np.ndarray, width: int) -> dict:
    """The wavelet matrix of non-negative ids below 2**width, highest digit first."""
    ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
    zeros, planes, ranks = [], [], []
    for digit in range(width - 1, -1, -1):
        bits = (ids >> digit) & 1 != 0
        packed = np.packbits(bits)
        padded = np.pad(packed, (0, -len(packed) % (BLOCK // 8)))
        counts = np.bitwise_count(padded).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.int64)
        ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
        low = np.compress(~bits, ids)
        zeros.append(len(low))
        planes.append(packed.tobytes())
        ids = np.concatenate([low, np.compress(bits, ids)])
    return {"zeros": zeros, "planes": planes, "ranks": ranks}


class WaveletMatrix:
    """Reads one shard."""

    def __init__(self, n_tokens: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros = n_tokens, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    def _ones(self, level: int, at: int) -> int:
        """Ones among the first `at` bits of a plane."""
        block = at // BLOCK
        part = self.planes[level][block * BLOCK // 8 : -(-at // 8)]
        return int(self.ranks[level][block]) + int(np.unpackbits(part, count=at - block * BLOCK).sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones(level, at)
            value = value << 1 | bit
            at = zeros + ones if bit else at - ones
        return value

    def _descend(self, token: int, at: int) -> tuple[int, int]:
        """Where the token's ids begin after the last plane, and where those before `at` end."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            before, ones = self._ones(level, start), self._ones(level, at)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, at = zeros + before, zeros + ones
            else:
                start, at = start - before, at - ones
        return start, at

    def count(self, token: int, at: int | None = None) -> int:
        """Occurrences of an id before a position, or in the whole shard."""
        if token >> len(self.zeros):
            return 0
        start, end = self._descend(token, self.n if at is None else at)
        return end - start

    def find(self, token: int, k: int = 0) -> int | None:
        """Position of the id's k-th occurrence, from 0; None if there are fewer."""
        if k >= self.count(token):
            return None
        low, high = 0, self.n
        while low + 1 < high:
            middle = (low + high) // 2
            low, high = (middle, high) if self.count(token, middle) <= k else (low, middle)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, from the last plane upwards."""
        ids = np.zeros(self.n, np.uint32 if len(self.zeros) > 16 else np.uint16)
        for digit, (zeros, plane) in enumerate(zip(self.zeros[::-1], self.planes[::-1], strict=True)):
            bits = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(ids)
            np.place(above, ~bits, ids[:zeros])
            np.place(above, bits, ids[zeros:] | (1 << digit))
            ids = above
        return ids


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = 4_000_000
) -> None:
    """Write the ids of every text, each followed by `end_id`, in ascending doc_id order.

    Null and empty texts have just the end id; an empty table writes no shard. Rows that
    share a doc_id stay separate documents next to each other. Columns besides doc_id and
    text are ignored. A shard closes at the first document that fills it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bpe = encoder(tokenizer)
        shard = TaskContext.get().partitionId() << 32
        doc_ids: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            row = {
                "shard": shard, "n_tokens": held, "doc_ids": doc_ids, "doc_tokens": [len(p) for p in parts],
                **build(np.concatenate(parts), int(bpe.vocabulary - 1).bit_length()),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in blocks(batches):
            found = bpe.encode(batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), found, strict=True):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
                if held >= shard_tokens:
                    yield close()
                    shard, doc_ids, parts, held = shard + 1, [], [], 0
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD_COLUMNS).write.option("compression", "zstd").parquet(path)


_ARROW = pa.schema([
    ("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())),
    ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
])


def read_token_documents(shards: DataFrame) -> DataFrame:
    """Documents decoded from their shards: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before this one; `ids_crc32` covers the
    document's ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).decode().astype("<u4")
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(ids.tobytes())
                crc = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["shard"])), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                    names=["shard", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    found = shards.mapInArrow(decode, "shard long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
