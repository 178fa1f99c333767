"""Find runs of words that repeat with a period, and collapse them to one period.

A run is a stretch with period q, at least `SHORTEST` words and two periods long, that can't be
extended. Words outside any repeated six in a row are cut out first, as no run holds them. What is
left is indexed by a suffix array with a wavelet matrix over it. A run with period q holds a block
of 2^k words at a multiple of 2^k that occurs again q words on, with 2^k about a quarter to half
of q. So each block asks for its occurrences in the windows that follow: the first, the last and
their number give all of them, as they lie in a progression. Their distances are the candidate
periods, which are extended both ways by comparing blocks of halving size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextoffer.llm.passages import runs as shingles
from nextoffer.llm.passages import words
from nextoffer.llm.tokens import blocks

#: Words in the shortest run, and in a stretch that every such run has twice, a period apart.
SHORTEST, TWICE = 12, 6

_MIX = np.uint64(0xD6E8FEB86659FD93)


def _repeating(hashes: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Words that lie in six words in a row which their part has again."""
    keys = (shingles(hashes, TWICE) + part[: max(0, len(part) - TWICE + 1)].astype(np.uint64)) * _MIX
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    hit = np.zeros(len(keys), bool)
    hit[order[same]] = hit[order[same + 1]] = True
    hit &= part[: len(hit)] == part[len(part) - len(hit) :]
    cover = np.zeros(len(hashes) + 1, np.int32)
    cover[: len(hit)] += hit
    cover[TWICE : TWICE + len(hit)] -= hit
    return np.flatnonzero(np.cumsum(cover)[:-1] > 0)


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and for each key how many are smaller."""
    order = np.argsort(keys, kind="stable")
    values = keys[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return order, ranks


class WaveletMatrix:
    """Bit-planes of an array of numbers below its length, searched for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.planes = []
        for bit in reversed(range(max(1, len(values).bit_length()))):
            ones = values >> bit & 1 == 1
            self.planes.append((bit, np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values in each range are smaller than a number."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.planes:
            a, b, all_zeros = zeros[low], zeros[high], zeros[-1]
            one = than >> bit & 1 == 1
            found += np.where(one, b - a, 0)
            low, high = np.where(one, all_zeros + low - a, a), np.where(one, all_zeros + high - b, b)
        return found

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value in each range that has so many smaller ones in it."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.planes:
            a, b, all_zeros = zeros[low], zeros[high], zeros[-1]
            one = rank >= b - a
            found += one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            low, high = np.where(one, all_zeros + low - a, a), np.where(one, all_zeros + high - b, b)
        return found


def _windows(longest: int) -> Iterator[tuple[int, int, int]]:
    """For all periods up to `longest`: exponent of the block's size, first and last distance."""
    block = lambda q: ((max(SHORTEST - q, q) + 1) // 2).bit_length() - 1
    for level, periods in groupby(range(1, min(SHORTEST, longest + 1)), block):
        periods = list(periods)
        yield level, periods[0], periods[-1]
    first = SHORTEST
    while first <= longest:
        last = (4 << block(first)) - 2
        yield block(first), first, min(last, longest)
        first = last + 1


def maximal_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in an array of numbers, in order of start.

    No number may occur both before and after a place that runs must not cross.
    """
    n = len(codes) + 1
    order, ranks = _ranked(np.append(codes, codes.max(initial=0) + 1))
    names = [ranks.astype(np.int32)]  # of the blocks of 1, 2, 4, ... words at each place
    while (np.bincount(ranks, minlength=n) > 1).any():
        order, ranks = _ranked(ranks << 32 | np.roll(ranks, -(1 << len(names) - 1)))
        names.append(ranks.astype(np.int32))
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    index = WaveletMatrix(order)
    for level, first, last in _windows(n // 2):
        if level >= len(names) - 1:  # no block of this size occurs twice
            break
        size, name = 1 << level, names[level]
        sizes = np.bincount(name, minlength=n)
        at = np.arange(0, n, size)
        at = at[sizes[name[at]] > 1]
        low = name[at].astype(np.int64)
        high = low + sizes[low]
        # Occurrences that begin within half a block's size of each other lie in one progression.
        step = max(1, size // 2)
        before = index.smaller(low, high, np.minimum(at + first, n))
        for near in range(first, last + 1, step):
            upto = index.smaller(low, high, np.minimum(at + min(near + step, last + 1), n))
            some = np.flatnonzero(upto > before)
            count = (upto - before)[some]
            begin = index.ranked(low[some], high[some], before[some])
            end = index.ranked(low[some], high[some], upto[some] - 1)
            gap = (end - begin) // np.maximum(count - 1, 1)
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = np.repeat(at[some], count)
            period = np.repeat(begin, count) + nth * np.repeat(gap, count) - place
            # If the block before occurs at this distance, too, it has led to the same run.
            fresh = name[place - size] != name[(place - size + period) % n]
            places.append(place[fresh])
            periods.append(period[fresh])
            before = upto
    place, period = np.concatenate(places), np.concatenate(periods)
    after, ahead = place.copy(), place.copy()
    for level in reversed(range(len(names) - 1)):
        size, name = 1 << level, names[level]
        after += size * (name[after % n] == name[(after + period) % n])
        ahead -= size * (name[(ahead - size) % n] == name[(ahead - size + period) % n])
    length = after + period - ahead
    kept = np.flatnonzero(length >= np.maximum(SHORTEST, 2 * period))
    start, length, period = ahead[kept], length[kept], period[kept]
    # Multiples of a run's smallest period give the same stretch again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[: len(start)]
    return start[new], length[new], period[new]


def text_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and smallest period of all runs, in order of text, start and period."""
    hashes, row = words(texts)
    place = np.arange(len(row)) - np.searchsorted(row, row)
    part, at = row, np.arange(len(row))
    for _ in range(2):  # the second time only what repeats in the same stretch stays
        found = _repeating(hashes[at], part)
        at, new = at[found], np.ones(len(found), bool)
        new[1:] = (np.diff(found) > 1) | (part[found][1:] != part[found][:-1])
        part = np.cumsum(new)
    start, length, period = maximal_runs(hashes[at] * _MIX + part.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.lexsort((period, place[at[start]], row[at[start]]))
    start = at[start[order]]
    return row[start], place[start], length[order], period[order]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find periodic runs in all texts, and keep only the first period of each.

    Takes doc_id and text, whose words are split at white space and numbered from 0. Returns
    doc_id, n_words, runs (start, length and smallest period, by start, then period) and text, the
    kept words joined by single spaces. Null and empty texts have no words and no runs; of
    repeated rows each gets its result; other columns are ignored. Words are compared by 64-bit
    hashes.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column(1).fill_null("")
            row, start, length, period = text_runs(texts)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            kept, counts = [], []
            for text, a, b in zip(texts.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                found = text.encode().split()
                counts.append(len(found))
                if b > a:
                    cover = np.zeros(len(found) + 1, np.int64)
                    np.add.at(cover, start[a:b] + period[a:b], 1)
                    np.subtract.at(cover, start[a:b] + length[a:b], 1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()]
                kept.append(b" ".join(found).decode())
            found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
