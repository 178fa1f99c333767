"""Tokenise texts in tasks with a public byte-level BPE file.

Such a tokenizer never joins words across a single space, so a text is cut there
and the ids of each distinct chunk are looked up once per worker. The ids equal
those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_BY_SPACE = r" [\s\p{Z}\x0b\x1c-\x1f\x{85}]|[\s\p{Z}\x0b\x1c-\x1f\x{85}] "
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Characters of chunks that a worker remembers before it starts afresh.
_REMEMBERED = 4_000_000
#: New chunks encoded in one call, which costs far less than a call for each.
_JOINED = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Codes(dict):
    """Numbers strings in the order they are first met and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.size = 0

    def __missing__(self, text: str) -> int:
        code = self[text] = len(self)
        self.new.append(text)
        self.size += len(text)
        return code


class ChunkEncoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(self.vocabulary)])
        self._forget()

    def _forget(self) -> None:
        self.codes = _Codes()
        self.flat = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _learn(self) -> None:
        """Encode the new chunks: those with a space only in front as running text, in which
        each id that begins with a space begins a chunk, and the rest one by one."""
        new, self.codes.new = self.codes.new, []
        spaced = np.fromiter((c.rfind(" ") == 0 and not c[1:2].isspace() and not c[-1].isspace() for c in new), bool, len(new))
        running = list(compress(new, spaced))
        flat, _ = self._ids(["".join(running[i : i + _JOINED]) for i in range(0, len(running), _JOINED)])
        starts = np.flatnonzero(self.begins[flat])
        rest, lengths = self._ids(list(compress(new, ~spaced)))
        for name, first, second in (
            ("lengths", np.diff(starts, append=len(flat)), lengths),
            ("starts", starts, len(flat) + np.cumsum(lengths) - lengths),
        ):
            known = getattr(self, name)
            found = np.empty(len(new), known.dtype)
            found[spaced], found[~spaced] = first, second
            setattr(self, name, np.concatenate([known, found + len(self.flat) * (name == "starts")]))
        self.flat = np.concatenate([self.flat, flat, rest])

    def _codes(self, chunks: pa.StringArray) -> np.ndarray:
        """Two codes for each chunk: a full stop or comma after a last letter is a token of its own."""
        marked = pc.match_substring_regex(chunks, r"\p{L}[.,]$")
        last = pc.if_else(marked, pc.utf8_slice_codeunits(chunks, -1), "")
        rest = pc.if_else(marked, pc.utf8_slice_codeunits(chunks, 0, -1), chunks)
        code = self.codes.__getitem__
        marks = np.array([code(""), code("."), code(",")], np.int32)
        return np.stack([
            np.fromiter(map(code, rest.to_pylist()), np.int32, len(chunks)),
            marks[pc.index_in(last, pa.array(["", ".", ","])).to_numpy()],
        ], axis=1)

    def _encode(self, chunks: pa.ListArray) -> list[np.ndarray]:
        """Ids of texts given as lists of chunks, of which all but the first follow a space."""
        offsets = chunks.offsets.to_numpy()
        words = chunks.flatten().dictionary_encode()
        codes = self._codes(pc.binary_join_element_wise(" ", words.dictionary, ""))[words.indices.to_numpy()]
        codes[offsets[:-1]] = self._codes(chunks.flatten().take(pa.array(offsets[:-1])))
        if self.codes.new:
            self._learn()
        codes = codes.ravel()
        lengths = self.lengths[codes]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        shift = self.starts[codes] - upto[:-1]
        ids = self.flat[np.repeat(shift, lengths) + np.arange(upto[-1])]
        return np.split(ids, upto[2 * offsets[1:-1]])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        if self.codes.size > _REMEMBERED:
            self._forget()
        texts = pc.fill_null(texts, "")
        out: list[np.ndarray] = [None] * len(texts)
        mixed = pc.match_substring_regex(texts, _SPACE_BY_SPACE)
        for apart in (False, True):
            chosen = np.flatnonzero(mixed.to_numpy(zero_copy_only=False) == apart)
            if len(chosen):
                some = texts.take(pa.array(chosen))
                if apart:
                    chunks = pa.array([_SINGLE_SPACE.split(t) for t in some.to_pylist()], pa.list_(pa.string()))
                else:
                    chunks = pc.split_pattern(some, " ")
                for i, ids in zip(chosen.tolist(), self._encode(chunks), strict=True):
                    out[i] = ids
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def blocks(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most `size` bytes of text; a longer text stands alone."""
    for batch in batches:
        start, held = 0, 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
            if i > start and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
