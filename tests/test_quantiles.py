import random

from nextoffer.operators.quantiles import exact_percentiles


def interpolated(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_percentiles_match_sorting(spark):
    rng = random.Random(3)
    groups = {"a": [rng.choice([0.0, 95.0, -3.5, rng.uniform(-1e6, 1e6)]) for _ in range(2000)], "b": [42.0] * 10, "c": [1.0, 2.0, 3.0, 10.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    qs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = {r["g"]: r for r in exact_percentiles(df, "v", qs, keys=["g"]).collect()}
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        for i, q in enumerate(qs):
            assert abs(got[g][f"q_{i}"] - interpolated(vs, q)) < 1e-6 * max(1.0, abs(interpolated(vs, q))), (g, q)
    assert got["c"]["q_3"] == 2.5


def test_single_group(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 101)], "v double")
    r = exact_percentiles(df, "v", [0.5]).first()
    assert r["q_0"] == 50.5 and r["n"] == 100


def test_weighted_values_count_as_often_as_they_say(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 2.0, 2), ("a", 9.0, 1), ("a", None, 5)], "g string, v double, times long")
    r = exact_percentiles(df, "v", [0.5, 1.0], keys=["g"], weight="times").first()
    assert (r["n"], r["q_0"], r["q_1"]) == (6, 1.5, 9.0)
