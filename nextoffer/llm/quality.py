"""Score the quality of texts with random-indexing word vectors and a small network.

Every word has a sparse random index vector; a word's vector sums the index vectors of the words
around it in all texts, so words used alike get vectors alike. A text is the mean of its words'
vectors and of its neighbouring words' products. A two-layer network learns labels from these,
and a temperature fitted on rows kept aside turns its output into a probability.

Words are filed in a fixed number of buckets, so the table of vectors has the same size for any
corpus and can go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.tokens import blocks

BUCKETS, DIMENSIONS = 1 << 14, 64
#: Non-zero entries of an index vector, and words to each side that make a word's surroundings.
ENTRIES, REACH = 4, 2
#: Labelled texts that the network learns from, at most about this many.
LABELLED_ROWS = 20_000
#: Bytes of text, and words, worked on at once.
_PORTION, _WORDS = 1_000_000, 65_536

#: What a byte belongs to: 0 white space, 1 letters, 2 digits, 3 all else. A word is a run of one kind.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[[32, *range(9, 14)]] = 0
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[48:58] = 2
_BYTES = np.random.default_rng(17).integers(1, 1 << 64, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the texts' words and the texts' numbers; a long text comes in several portions."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    start = 0
    while start < len(data):
        end = start + _PORTION
        if end < len(data):
            gaps = np.flatnonzero(_KINDS[data[start:end]] == 0)
            end = start + int(gaps[-1]) + 1 if len(gaps) else end
        part = data[start:end]
        kinds = _KINDS[part]
        begins = np.concatenate([[True], kinds[1:] != kinds[:-1]])
        borders = offsets[(offsets >= start) & (offsets < start + len(part))] - start
        begins[borders] = True
        begins = np.flatnonzero(begins)
        spans = np.diff(np.append(begins, len(part)))
        within = np.arange(len(part)) - np.repeat(begins, spans)
        powers = np.cumprod(np.full(int(spans.max()), _STEP))
        hashes = np.add.reduceat(_BYTES[part] * powers[within], begins)
        kept = kinds[begins] > 0
        hashes = hashes[kept] * np.uint64(0xD6E8FEB86659FD93)
        rows = np.searchsorted(offsets, begins[kept] + start, "right") - 1
        if len(rows):
            yield (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS, rows
        start = start + len(part)


def _index_vectors(seed: int = 23) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each bucket's index vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIMENSIONS, (ENTRIES, BUCKETS)), rng.integers(0, 2, (ENTRIES, BUCKETS)) * 2 - 1


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each bucket of words, from the text column of all rows.

    Buckets that no text has a word of are zero. Sums are whole numbers, so neither the order nor
    the partitions of the rows matter. What reaches the driver is one vector per bucket.
    """
    places, signs = _index_vectors()

    def table(sums: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(sums.any(axis=1))
        bounds = pa.array(np.arange(len(used) + 1) * DIMENSIONS, pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.ListArray.from_arrays(bounds, pa.array(sums[used].ravel()))], names=["word", "v"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS * DIMENSIONS)  # of whole numbers
        for batch in blocks(batches, 0, _PORTION):
            for words, rows in _words(batch.column(0)):
                at, by = [], []
                for away in range(1, REACH + 1):
                    together = np.flatnonzero(rows[away:] == rows[:-away])
                    left, right = words[together], words[together + away]
                    for place, sign in zip(places, signs, strict=True):
                        at += [left * DIMENSIONS + place[right], right * DIMENSIONS + place[left]]
                        by += [sign[right], sign[left]]
                sums += np.bincount(np.concatenate(at), np.concatenate(by), len(sums))
        yield table(sums.astype(np.int64).reshape(BUCKETS, DIMENSIONS))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, DIMENSIONS), np.int64)
        for batch in batches:
            np.add.at(sums, batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, DIMENSIONS))
        yield table(sums)

    kind = "word int, v array<long>"
    found = docs.select("text").mapInArrow(surroundings, kind).repartition("word").mapInArrow(total, kind).toArrow()
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    if len(found):
        vectors[found["word"].to_numpy()] = found["v"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    return _centred(vectors)


def _centred(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors without what all words have in common."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors / np.where(norms > 0, norms, 1)
    used = norms[:, 0] > 0
    if used.any():
        vectors[used] -= vectors[used].mean(axis=0)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean of its words' vectors and that of neighbouring words' products; zero without words."""
    sums = np.zeros((len(texts), 2 * DIMENSIONS))
    counts = np.zeros(len(texts))
    for words, rows in _words(texts):
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        for row, start, end in zip(rows[first].tolist(), first.tolist(), [*first[1:].tolist(), len(rows)], strict=True):
            counts[row] += end - start
            for at in range(start, end, _WORDS):
                found = vectors[words[at : min(at + _WORDS, end)]]
                sums[row, :DIMENSIONS] += np.ones(len(found), np.float32) @ found
                sums[row, DIMENSIONS:] += np.einsum("ij,ij->j", found[1:], found[:-1])
    return sums / np.maximum(counts, 1)[:, None]


@dataclass
class QualityModel:
    """A two-layer network over pooled vectors, and the temperature of its output."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def margin(self, pooled: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ w + b) @ v + c

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(pooled) / self.temperature, -30, 30)))


def _fit(model: QualityModel, x: np.ndarray, y: np.ndarray, epochs: int, penalty: float = 1e-4, seed: int = 3) -> None:
    """Adam on the mean log loss, in small batches."""
    rng = np.random.default_rng(seed)
    x = (x - model.mean) / model.scale
    first, second = ([np.zeros_like(p) for p in model.layers] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at : at + 256]
            w, b, v, c = model.layers
            hidden = np.tanh(x[rows] @ w + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ v + c, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * v * (1 - hidden**2)
            slopes = (x[rows].T @ back + penalty * w, back.sum(axis=0), hidden.T @ error + penalty * v, np.array(error.sum()))
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                model.layers[i][...] -= 0.003 * change


def _temperature(margin: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the smallest log loss on rows that the network didn't learn from."""
    choices = np.geomspace(0.1, 20, 200)
    z = margin[:, None] / choices
    return float(choices[np.argmin((np.logaddexp(0, z) - y[:, None] * z).mean(axis=0))])


def learn_quality(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, rows: int = LABELLED_ROWS, hidden: int = 24, epochs: int = 40
) -> QualityModel:
    """Learn to tell label 1 from 0 from docs (doc_id, text) and labels (doc_id, label).

    Learns from about `rows` labelled texts at most, chosen by a hash of doc_id; every fifth of
    them sets the temperature instead. Null labels are left out. Without both labels every text
    gets the labels' mean, or 0.5 if there are none.
    """
    labels = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1, _PORTION):
            found = pool(batch.column(1), vectors).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(list(found), pa.list_(pa.float32()))], names=["doc_id", "label", "v"])

    # The chosen labels are few, whatever the number of labels or texts.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("string").alias("doc_id"), "text", "label")
    found = texts.mapInArrow(pooled, "doc_id string, label double, v array<float>").toPandas().sort_values(["doc_id", "label"])
    y = found["label"].to_numpy(np.float64)
    x = np.stack(found["v"].to_list()).astype(np.float64) if len(found) else np.zeros((0, 2 * DIMENSIONS))
    rng = np.random.default_rng(5)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(2 * DIMENSIONS), np.ones(2 * DIMENSIONS))
    rate = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
    layers = (rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), np.zeros(hidden), np.array(np.log(rate / (1 - rate))))
    model = QualityModel(vectors, mean, scale, layers)
    if len(np.unique(y)) > 1:
        layers[2][:] = rng.standard_normal(hidden) / np.sqrt(hidden)
        aside = np.arange(len(y)) % 5 == 4
        _fit(model, x[~aside], y[~aside], epochs)
        if aside.any():
            model.temperature = _temperature(model.margin(x[aside]), y[aside])
    return model


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the probability, 0 to 1, that a text's label is 1.

    Null and empty texts are texts without words and get a probability, too. An empty table stays
    empty. A column that has the name already is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    schema = docs.select(*kept).schema.add(name, "double")
    text = kept.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text, _PORTION):
            found = model.probability(pool(batch.column(text), model.vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=schema.names)

    return docs.select(*kept).mapInArrow(score, schema)
