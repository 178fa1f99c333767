"""Remove byte strings that occur more than once, found on Burrows-Wheeler transforms.

A string of `length` bytes is filed under its anchor, the block of bytes in it with the
smallest hash, so equal strings have equal anchors. Only the surroundings of anchors that
occur again are collected, in shards keyed by anchor. For each portion of a shard its suffixes
are sorted and its Burrows-Wheeler transform is extended backwards, breadth first: places
where neighbouring suffixes differ after l bytes lead to those that differ after l + 1. The
common prefixes thus come by increasing length, and the search stops at `length`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextoffer.llm.marks import group_places, mark_texts, settle, shard_count, texts_by_shard
from nextoffer.llm.tokens import blocks

#: Bytes in an anchor, a power of two, and about as many as one transform covers.
BLOCK, PORTION = 32, 1_000_000

_BYTES = np.random.default_rng(9).integers(1, 1 << 64, 256, np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 26) - 1)
#: A byte that UTF-8 text never holds.
_END = 0xFF


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of `length` bytes: hash, place, and first and last string start."""
    if len(data) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    hashes, step = _BYTES[data], 1
    while step < BLOCK:
        hashes = (hashes[:-step] * _MIX) ^ (hashes[:-step] >> np.uint64(29)) + hashes[step:]
        step *= 2
    keys = hashes * _MIX & ~_PLACE | np.arange(len(hashes), dtype=np.uint64) & _PLACE
    reach = length - BLOCK + 1
    # The least key of any `reach` in a row: the rest of one stretch and the beginning of the next.
    padded = np.concatenate([keys, np.full(-len(keys) % reach, np.iinfo(np.uint64).max)]).reshape(-1, reach)
    upto = np.minimum.accumulate(padded, axis=1).ravel()
    onwards = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    least = np.minimum(onwards[:starts], upto[reach - 1 : reach - 1 + starts])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], starts) - 1
    place = (least[first] & _PLACE).astype(np.int64)
    return hashes[place], place, first, last


def _segments(text: bytes, length: int, size: int = 1 << 22) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping parts of a long text that together hold each string of `length` bytes once."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(1, len(data) - length + 1), size):
        yield start, data[start : start + size + length - 1]


def text_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last string start of each anchor of a text."""
    found = []
    for start, data in _segments(text, length):
        hashes, _, first, last = anchors(data, length)
        found.append((hashes, first + start, last + start))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the (cyclic) suffixes' first `depth` bytes or more.

    Each round doubles the bytes that ranks stand for. Ranks and places are sorted as single
    numbers where they fit, which is several times faster than sorting places by rank.
    """
    n = len(data)
    bits = np.uint64(n.bit_length())
    packed = 40 + int(bits) <= 64 and 3 * int(bits) <= 64
    places = np.arange(n, dtype=np.uint64)
    keys, known = np.zeros(n, np.uint64), 5
    for k in range(known):
        keys = keys << np.uint64(8) | np.roll(data, -k)
    while True:
        if packed:
            values = np.sort(keys << bits | places)
            order = (values & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
            values >>= bits
        else:
            order = np.argsort(keys)
            values = keys[order]
        new = np.concatenate([[False], values[1:] != values[:-1]])
        upto = np.cumsum(new, dtype=np.uint64)
        if known >= depth or upto[-1] == n - 1:
            return order
        ranks = np.empty(n, np.uint64)
        ranks[order] = upto
        keys = ranks << (bits if packed else np.uint64(32)) | np.roll(ranks, -known)
        known *= 2


def common_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and the common prefix of each suffix with the one before, at most `length`.

    In the transform, the suffixes that a byte c precedes keep their order when c is put in
    front. So if two neighbours among them have a place between where prefixes differ after l
    bytes, and none after fewer, they differ after l + 1.
    """
    order = suffix_order(data, length)
    n = len(order)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    after = rank[(order + 1) % n]  # where each suffix lands without its first byte
    first = data[order]
    prefix = np.full(n, length, np.int64)
    edges = np.concatenate([[True], first[1:] != first[:-1]])
    prefix[edges] = 0
    before = np.roll(after, 1)
    low, high = np.minimum(before, after) + 1, np.maximum(before, after)
    open_ = ~edges
    # Most neighbours stay neighbours: for these an edge leads straight to the next one.
    single = np.full(n + 1, -1, np.int64)
    close = np.flatnonzero(open_ & (low == high))
    single[high[close]] = close
    wide = np.flatnonzero(open_ & (low < high))
    edges = np.flatnonzero(edges)
    for depth in range(1, length):
        if not len(edges):
            break
        straight = single[edges]
        inside = np.searchsorted(edges, low[wide]) < np.searchsorted(edges, high[wide], "right")
        edges = np.concatenate([straight[straight >= 0], wide[inside]])
        wide = wide[~inside]
        edges = np.sort(edges)
        prefix[edges] = depth
    return order, prefix


def repeated_starts(pieces: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """For each distinct piece the starts of strings of `length` bytes that occur again in any."""
    lengths = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(p + bytes([_END]) for p in pieces), np.uint8)
    order, prefix = common_prefixes(data, length)
    again = np.zeros(len(data), bool)
    shared = np.flatnonzero(prefix >= length)
    again[order[shared]] = again[order[shared - 1]] = True
    found = []
    for start, n, k in zip((ends - lengths).tolist(), lengths.tolist(), copies, strict=True):
        found.append(np.arange(n - length) if k > 1 else np.flatnonzero(again[start : start + n - length]))
    return found


def repeated_starts_by_part(pieces: list[bytes], copies: list[int], length: int, most: int = PORTION) -> list[np.ndarray]:
    """As repeated_starts, for the many pieces of one frequent anchor, without one large transform.

    Equal strings hold the anchor at the same distance from their start. So the strings are
    halved by that distance, and pieces that have become equal are taken together, until no
    more than `most` bytes differ; a transform then compares these.
    """
    places = [int(anchors(np.frombuffer(p, np.uint8), length)[1][0]) for p in pieces]
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in pieces]
    parts = [(0, length - BLOCK)]
    while parts:
        near, far = parts.pop()
        owners: dict[bytes, list[tuple[int, int]]] = {}
        for i, (piece, place) in enumerate(zip(pieces, places, strict=True)):
            first, last = max(0, place - far), min(len(piece) - length, place - near)
            if first <= last:
                owners.setdefault(piece[first : last + length], []).append((i, first))
        if sum(map(len, owners)) > most and near < far:
            middle = (near + far) // 2
            parts += [(near, middle), (middle + 1, far)]
            continue
        held = [sum(copies[i] for i, _ in at) for at in owners.values()]
        if near == far:  # single strings, of which equal ones are together
            starts = [np.arange(int(n > 1)) for n in held]
        else:
            starts = repeated_starts(list(owners), held, length) if owners else []
        for at, again in zip(owners.values(), starts, strict=True):
            for i, first in at:
                found[i].append(first + again)
    return [np.sort(np.concatenate(f)) for f in found]


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Texts without the bytes of any string of `length` bytes that also starts elsewhere.

    Elsewhere is another document or another place in the same one; strings may overlap, and
    are judged on the input. Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and
    kept, the remaining bytes. Null texts are empty ones; texts shorter than `length` stay
    whole; of repeated rows all copies go; other columns are ignored. Rows that share a doc_id
    should share their text.
    """
    shards = shard_count(docs.sparkSession)
    texts = texts_by_shard(docs, shards).groupBy("shard")

    def marks(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [text_anchors(t.encode(), length)[:2] for t in batch.to_pylist()]
        hashes, places = map(np.concatenate, zip(*found, strict=True))
        return hashes, np.repeat(np.arange(len(found)), [len(f[0]) for f in found]), places

    def collect(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        pieces: list[bytes] = []
        hits = group_places(right, left["doc_id"].to_numpy())
        for doc_id, text, places in zip(left["doc_id"].to_pylist(), left["text"].to_pylist(), hits, strict=True):
            if len(places):
                text = text.encode()
                hashes, first, last = text_anchors(text, length)
                at = np.flatnonzero(np.isin(first, places))
                found.append((hashes[at], np.full(len(at), doc_id), first[at]))
                pieces += [text[a : b + length] for a, b in zip(first[at].tolist(), last[at].tolist(), strict=True)]
        hashes, docs, starts = map(np.concatenate, zip(*found, strict=True))
        # Equal pieces travel once, with a list of where they stand.
        codes = pa.array(pieces, pa.large_binary()).dictionary_encode()
        order = np.argsort(codes.indices.to_numpy(), kind="stable")
        new = np.flatnonzero(np.diff(codes.indices.to_numpy()[order], prepend=-1))
        bounds = pa.array(np.append(new, len(order)), pa.int32())
        return pa.table({
            "shard": pa.array((hashes[order[new]] >> np.uint64(33)).astype(np.int64) % shards, pa.int32()),
            "anchor": hashes[order[new]].view(np.int64), "piece": codes.dictionary.cast(pa.binary()),
            "docs": pa.ListArray.from_arrays(bounds, pa.array(docs[order])),
            "starts": pa.ListArray.from_arrays(bounds, pa.array(starts[order])),
        })

    return _cut(texts, _repeated(texts.cogroup(
        settle(mark_texts(docs, marks, shards, "again"), shards, "again").groupBy("shard")
    ).applyInArrow(collect, "shard int, anchor long, piece binary, docs array<long>, starts array<long>"), length, shards), length)


def _repeated(pieces: DataFrame, length: int, shards: int) -> DataFrame:
    """Packed starts of repeated strings, keyed by their document's shard."""
    from nextoffer.llm.marks import _of_documents, _rows

    def find(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("anchor")
        coded = table["piece"].combine_chunks().dictionary_encode()
        code, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        held_by = table["docs"].combine_chunks()
        copies = np.bincount(code, held_by.value_lengths().to_numpy(), len(distinct)).astype(np.int64).tolist()
        # Distinct pieces are numbered in order of anchor; only those of one anchor can share strings.
        anchor = table["anchor"].to_numpy()[np.unique(code, return_index=True)[1]]
        starts: list[np.ndarray] = [np.zeros(0, np.int64)] * len(distinct)
        portion: list[int] = []
        held = 0

        def resolve(chosen: list[int], search=repeated_starts) -> None:
            for c, s in zip(chosen, search([distinct[c] for c in chosen], [copies[c] for c in chosen], length), strict=True):
                starts[c] = s

        groups = np.split(np.arange(len(distinct)), np.flatnonzero(np.diff(anchor)) + 1) if distinct else []
        for group in groups:
            size = sum(len(distinct[c]) for c in group.tolist())
            if size > PORTION:
                resolve(group.tolist(), repeated_starts_by_part)
                continue
            if held + size > PORTION:
                resolve(portion)
                portion, held = [], 0
            portion += group.tolist()
            held += size
        if portion:
            resolve(portion)
        # Only where runs of starts begin and end is sent on: 2 * place, and one more for an end.
        edges = []
        for s in starts:
            new = np.flatnonzero(np.diff(s, prepend=-9) > 1)
            edges.append(np.concatenate([2 * s[new], 2 * np.append(s[new[1:] - 1], s[-1:]) + 1]))
        owner = np.repeat(code, held_by.value_lengths().to_numpy())
        counts = np.array([len(e) for e in edges], np.int64)[owner] if len(owner) else owner
        docs = np.repeat(held_by.flatten().to_numpy(), counts)
        places = 2 * np.repeat(table["starts"].combine_chunks().flatten().to_numpy(), counts)
        places = places + np.concatenate([np.zeros(0, np.int64), *(edges[o] for o in owner.tolist())])
        return pa.Table.from_batches([_rows(_of_documents(docs, shards), None, docs, places)]).select(["shard", "docs", "places"])

    return pieces.groupBy("shard").applyInArrow(find, "shard int, docs binary, places binary")


def _cut(texts, repeated: DataFrame, length: int) -> DataFrame:
    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        kept, counts = [], []
        hits = group_places(right, left["doc_id"].to_numpy())
        for text, places in zip(left["text"].to_pylist(), hits, strict=True):
            data = text.encode()
            begin, end = places[places % 2 == 0] // 2, places[places % 2 == 1] // 2 + length
            # Runs come in order and end in order; those that touch are one span.
            apart = np.concatenate([[True], begin[1:] > end[:-1]]) if len(begin) else np.zeros(0, bool)
            begin, end = begin[apart], end[np.append(apart[1:], True)] if len(end) else end
            edges = [0, *np.stack([begin, end], axis=1).ravel().tolist(), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            counts.append((len(data), int((end - begin).sum()), len(begin)))
        n_bytes, n_removed, n_spans = zip(*counts, strict=True) if counts else ([], [], [])
        return pa.table({
            "doc_id": left["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
        })

    return texts.cogroup(repeated.groupBy("shard")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
