"""Pack examples into training sequences under several limits at once.

Vector bin packing: an example is a vector of tokens, segments and loss-bearing tokens,
a sequence a vector of what is still free. The next example is the one with the largest
dot product of the two among those that fit; if none fits, one is cut to fill the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.tokens import blocks, encoder

PIECE_COLUMNS = (
    "doc_id long, start long, length long, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class _Pool:
    """Remainders of examples waiting for a place, and the sequence being filled."""

    def __init__(self, limits: tuple[int, int, int], room: int):
        self.limits = np.array(limits, np.float64)
        self.sizes = np.zeros((room, 3))
        self.items: list[tuple | None] = [None] * room
        self.free = list(range(room))[::-1]

    def add(self, item: tuple) -> None:
        slot = self.free.pop()
        self.items[slot] = item
        self.sizes[slot] = _needs(item)

    def _take(self, slot: int) -> tuple:
        item, self.items[slot] = self.items[slot], None
        self.sizes[slot] = 0
        self.free.append(slot)
        return item

    def fill(self) -> list[tuple]:
        """Take one sequence of examples out of the pool."""
        left, placed = self.limits.copy(), []
        weights = 1 / self.limits**2
        while len(self.free) < len(self.items) and left.min() >= 1:
            fits = (self.sizes[:, 0] > 0) & (self.sizes <= left).all(axis=1)
            if fits.any():
                item = self._take(int(np.argmax(np.where(fits, self.sizes @ (left * weights), -1))))
            else:
                slot = int(np.argmax(self.sizes[:, 0]))
                item, rest = _cut(self._take(slot), int(left[0]), int(left[2]))
                if rest[3] > rest[2]:
                    self.add(rest)
                if item[3] == item[2]:
                    break
            left -= _needs(item)
            placed.append(item)
        return placed


def _needs(item: tuple) -> tuple[int, int, int]:
    """Tokens, segments and loss-bearing tokens of an item (doc_id, ids, start, end, first loss-bearing id)."""
    _, _, start, end, loss_from = item
    return end - start, 1, max(0, end - max(start, loss_from))


def _cut(item: tuple, tokens: int, loss: int) -> tuple[tuple, tuple]:
    doc_id, ids, start, end, loss_from = item
    at = min(start + tokens, max(start, loss_from) + loss, end)
    return (doc_id, ids, start, at, loss_from), (doc_id, ids, at, end, loss_from)


def pack_examples(
    docs: DataFrame, tokenizer: str, prompt: str | None = None, end_id: int = 1,
    max_tokens: int = 2048, max_segments: int = 512, max_loss_tokens: int | None = None, pool: int = 1024,
) -> DataFrame:
    """Cut and place the ids of every text, each followed by `end_id`, in sequences.

    `prompt` names a column whose ids come first and bear no loss. Every id lands in exactly
    one piece. Returns a row per piece: doc_id, start and length in the document, doc_tokens,
    loss_tokens, sequence_id, gapless offset in the sequence, and its ids as little-endian
    32-bit integers. Null and empty texts have just the end id; an empty table gives no rows;
    repeated rows are packed each on their own; other columns are ignored.

    A task packs the rows it reads, so nothing is shuffled; only its last sequences, of which
    there are a few, can stay partly empty.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bpe = encoder(tokenizer)
        waiting = _Pool(limits, pool + 1)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def put(items: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for item in items:
                doc_id, ids, start, end, _ = item
                rows.append((doc_id, start, end - start, len(ids), _needs(item)[2], sequence, offset, ids[start:end].tobytes()))
                offset += end - start
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECE_COLUMNS.split(", ")])

        for batch in blocks(batches):
            texts = bpe.encode(batch.column(1))
            prompts = bpe.encode(batch.column(2))
            for doc_id, first, ids in zip(batch.column(0).to_pylist(), prompts, texts, strict=True):
                whole = np.concatenate([first, ids, [end_id]]).astype("<u4")
                item = (doc_id, whole, 0, len(whole), len(first))
                while item[3] - item[2] > max_tokens or _needs(item)[2] > limits[2]:
                    piece, item = _cut(item, max_tokens, limits[2])
                    put([piece])
                waiting.add(item)
                if len(waiting.free) == 1:
                    put(waiting.fill())
            if rows:
                yield flush()
        while len(waiting.free) <= pool:
            put(waiting.fill())
        if rows:
            yield flush()

    first = F.col(prompt) if prompt else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long"), "text", first.alias("prompt")).mapInArrow(place, PIECE_COLUMNS)


_TYPES = [*[pa.int64()] * 7, pa.binary()]
