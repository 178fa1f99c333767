"""Identify a text's language with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Three letters in a row are bound into one
vector by multiplying their vectors, shifted by place; a text is the sum of these, and a
language the sum of its texts. A text's language is the one at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.tokens import blocks

DIMENSIONS = 1024
#: Symbols: 0 for anything but a letter, a to z, and a few shared by all other letters.
SYMBOLS = 64
UNDETERMINED = "und"
#: Texts' unit vectors are summed as whole numbers, so that the order of summing can't matter.
_SCALE = 1 << 20


def _letter_vectors(seed: int = 11) -> np.ndarray:
    """Vectors of the symbols in each of the three places of a trigram."""
    letters = np.random.default_rng(seed).integers(0, 2, (SYMBOLS, DIMENSIONS)).astype(np.float32) * 2 - 1
    return np.stack([np.roll(letters, shift, axis=1) for shift in range(3)])


def _symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    known = np.flatnonzero(_TABLE[np.minimum(points, len(_TABLE) - 1)] == 255)
    out = _TABLE[np.minimum(points, len(_TABLE) - 1)]
    if len(known):
        out[known] = [27 + p % (SYMBOLS - 27) if chr(p).isalpha() else 0 for p in points[known].tolist()]
    return out


def _table() -> np.ndarray:
    """Symbols of the first code points; 255 for all others, which are looked up one by one."""
    table = np.zeros(0x0530, np.uint8)
    for p in range(len(table) - 1):
        if chr(p).isalpha():
            table[p] = p - 96 if 97 <= p <= 122 else 27 + p % (SYMBOLS - 27)
    table[-1] = 255
    return table


_TABLE = _table()


def text_vectors(texts: list[str | None], letters: np.ndarray) -> np.ndarray:
    """A unit vector for each text; zero for one that is null or has no letter."""
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(texts), 64):
        coded = [_symbols(t or "") for t in texts[first : first + 64]]
        lengths = np.array([len(c) for c in coded])
        flat = np.pad(np.concatenate([np.pad(c, 1) for c in coded]).astype(np.int32), (0, 2))
        grams = (flat[:-2] * SYMBOLS + flat[1:-1]) * SYMBOLS + flat[2:]
        owner = np.repeat(np.arange(len(coded)), lengths + 2)
        kept = (flat[1:-1] > 0) & (np.concatenate([np.diff(owner, append=-1) == 0]))
        grams, owner = grams[kept], owner[kept]
        found = np.flatnonzero(np.bincount(grams, minlength=SYMBOLS**3))
        place = np.zeros(SYMBOLS**3, np.int64)
        place[found] = np.arange(len(found))
        counts = np.bincount(owner * len(found) + place[grams], minlength=len(coded) * len(found))
        bound = letters[2][found // SYMBOLS**2] * letters[1][found // SYMBOLS % SYMBOLS] * letters[0][found % SYMBOLS]
        sums[first : first + 64] = counts.reshape(len(coded), -1).astype(np.float32) @ bound
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return sums / np.where(norms > 0, norms, 1)


def learn_profiles(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """A unit vector for each language of the table's text and lang columns.

    Every labelled text counts alike, whatever its length. Rows with a null lang are left out.
    What reaches the driver is one vector per language.
    """
    letters = _letter_vectors()

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in blocks(batches):
            langs = np.array(batch.column(0).to_pylist(), object)
            vectors = np.rint(text_vectors(batch.column(1).to_pylist(), letters) * _SCALE).astype(np.int64)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_pydict({
                "lang": np.repeat(list(sums), DIMENSIONS), "i": np.tile(np.arange(DIMENSIONS), len(sums)), "v": np.concatenate(list(sums.values())),
            })

    rows = (
        labelled.where("lang is not null").select("lang", "text").mapInArrow(bundle, "lang string, i long, v long")
        .groupBy("lang", "i").agg(F.sum("v").alias("v"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "v")))["v"].alias("v")).orderBy("lang").collect()
    )
    profiles = np.array([r["v"] for r in rows], np.float64).reshape(len(rows), DIMENSIONS)
    norms = np.linalg.norm(profiles, axis=1, keepdims=True)
    return [r["lang"] for r in rows], (profiles / np.where(norms > 0, norms, 1)).astype(np.float32)


def identify(
    docs: DataFrame, profiles: tuple[list[str], np.ndarray], names: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Add lang_pred and score, the cosine with that language's profile, to a table with text.

    `lang_pred` is `und` with score 0 for a text that is null or has no letter, and for every
    text if no language was learned. Ties go to the first language in order. An empty table
    stays empty. Columns of the same names are replaced.
    """
    letters = _letter_vectors()
    langs, vectors = profiles
    kept = [c for c in docs.columns if c not in names]
    schema = docs.select(*kept).schema.add(names[0], "string").add(names[1], "double")
    text = kept.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            found = text_vectors(batch.column(text).to_pylist(), letters)
            near = found @ vectors.T if langs else np.zeros((len(found), 1))
            named = found.any(axis=1) & bool(langs)
            best = np.argmax(near, axis=1)
            found_langs = [langs[i] if ok else UNDETERMINED for i, ok in zip(best.tolist(), named.tolist(), strict=True)]
            score = np.where(named, np.clip(near[np.arange(len(near)), best], 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found_langs, pa.string()), pa.array(score)], names=schema.names)

    return docs.select(*kept).mapInArrow(predict, schema)
