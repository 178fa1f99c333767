"""Periodic runs against brute force; all texts are made up for the tests."""

import random

import pyarrow as pa

from nextoffer.llm.periods import collapse_runs, text_runs


def _runs(words):
    """Start, length and smallest period of all runs, by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _text(rng):
    letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 2, 3, 26])]
    words = []
    for _ in range(rng.randint(0, 6)):
        part = rng.choices(letters, k=rng.randint(1, 20))
        words += [part[i % len(part)] for i in range(rng.randint(1, 60))]
    return words


def test_runs_match_brute_force():
    rng = random.Random(8)
    texts = [_text(rng) for _ in range(600)]
    row, start, length, period = text_runs(pa.array([" ".join(t) for t in texts]))
    got = {}
    for r, *run in zip(row.tolist(), start.tolist(), length.tolist(), period.tolist(), strict=True):
        got.setdefault(r, []).append(tuple(run))
    assert got == {i: _runs(t) for i, t in enumerate(texts) if _runs(t)}


def test_a_long_text_of_one_word():
    assert [x.tolist() for x in text_runs(pa.array(["x " * 50_000]))] == [[0], [0], [50_000], [1]]


def test_collapsed_texts_and_odd_rows(spark):
    words = ["u", "v"] + ["a", "b", "c"] * 5 + ["a", "d"]
    texts = {1: " \t".join(words), 2: None, 3: "", 4: "one  two\n", 5: "é  " * 12, 6: " \t".join(words)}
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts.items()] + [(None, "x " * 12, 9)], "doc_id long, text string, runs int")
    got = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_runs(docs).collect()}
    once = (19, [(2, 16, 3)], "u v a b c d")
    assert got == {1: once, 2: (0, [], ""), 3: (0, [], ""), 4: (2, [], "one two"), 5: (12, [(0, 12, 1)], "é "), 6: once, None: (12, [(0, 12, 1)], "x")}
    assert collapse_runs(docs.limit(0)).count() == 0
