"""Quality scores on texts that are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nextoffer.llm import quality


@pytest.fixture(scope="module")
def rows():
    """Running text is good; shouted text, lists and stammered words are not."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 7))) for _ in range(400)]
    make = lambda: rng.choices(vocabulary, k=rng.randint(20, 80))
    spoilt = [
        lambda w: " ".join(x.upper() + "!!" for x in w), lambda w: " | ".join(w), lambda w: " ".join(x for x in w[:8] for _ in range(9)),
    ]
    out = []
    for i in range(900):
        good = i % 3 > 0
        out.append((i, " ".join(make()) + "." if good else spoilt[i // 3 % 3](make()), int(good)))
    return out


def test_scores_tell_held_out_texts_apart_with_fair_probabilities(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 4], "doc_id long, label int")
    vectors = quality.learn_word_vectors(docs)
    assert (vectors == quality.learn_word_vectors(docs.repartition(5))).all()
    model = quality.learn_quality(docs, labels, vectors)
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    held = [(got[i], y) for i, _, y in rows if i % 4 == 0]
    assert sum((s >= 0.5) == y for s, y in held) / len(held) >= 0.95
    assert abs(sum(s for s, _ in held) - sum(y for _, y in held)) / len(held) < 0.05


def test_odd_rows_and_few_labels(spark, rows):
    odd = [(1, None, 5), (2, "", 5), (3, "\n ", 5), (4, "word " * 300_000, 5), (None, "a b", 5), (4, "x", 5)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (4, 1), (77, 0)], "doc_id long, label int")
    vectors = quality.learn_word_vectors(docs)
    got = quality.score_quality(docs, quality.learn_quality(docs, labels, vectors))
    assert got.columns == ["doc_id", "text", "score"]
    assert all(r["score"] > 0.99 for r in got.collect())  # only label 1 was seen
    unlabelled = quality.learn_quality(docs, labels.limit(0), quality.learn_word_vectors(docs.limit(0)))
    assert {r["score"] for r in quality.score_quality(docs, unlabelled).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), unlabelled).where(F.lit(True)).count() == 0


def test_a_long_text_is_pooled_whole():
    vectors = np.random.default_rng(1).standard_normal((quality.BUCKETS, quality.DIMENSIONS)).astype(np.float32)
    short, long = "one two, three ", "one two, three " * 200_000
    a, b = quality.pool(pa.array([short]), vectors), quality.pool(pa.array([long]), vectors)
    d = quality.DIMENSIONS
    assert np.allclose(a[:, :d], b[:, :d], atol=1e-3)
