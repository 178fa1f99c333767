import math
import random

import pytest
from pyspark.sql import functions as F

from nextoffer.functions.ranking import recommendation_list, top_k_indices


def _frame(spark, rows):
    return spark.createDataFrame(rows, "exp string, scores array<double>, owned array<tinyint>, targets array<tinyint>")


def brute_force(rows, k, n_items):
    """Plain-Python ranking metrics for small inputs."""
    aps, precs, recs, bought, covered = [], [], [], [], set()
    for _, scores, owned, targets in rows:
        cand = [i for i in range(n_items) if owned[i] != 1 and scores[i] is not None and math.isfinite(scores[i])]
        top = sorted(cand, key=lambda i: (-scores[i], i))[:k]
        covered.update(top)
        pos = sum(targets)
        hits, ap = 0, 0.0
        for r, i in enumerate(top, start=1):
            if targets[i] == 1:
                hits += 1
                ap += hits / r
        aps.append(ap / min(pos, k) if pos else 0.0)
        precs.append(hits / k)
        recs.append(hits / pos if pos else 0.0)
        bought.append(1.0 if pos else 0.0)
    per_item = []
    for j in range(n_items):
        ys = [t[j] for _, _, _, t in rows]
        if 0 < sum(ys) < len(ys):
            s = [sc[j] for _, sc, _, _ in rows]
            ap = 0.0
            for v in sorted(set(s), reverse=True):
                at = [y for y, x in zip(ys, s) if x == v]
                above = [y for y, x in zip(ys, s) if x >= v]
                ap += (sum(at) / sum(ys)) * (sum(above) / len(above))
            per_item.append(ap)
    n = len(rows)
    return {
        "map_at_7": sum(aps) / n, "precision_at_7": sum(precs) / n, "recall_at_7": sum(recs) / n,
        "coverage_at_7": len(covered) / n_items, "purchase_rate": sum(bought) / n,
        "macro_pr_auc": sum(per_item) / len(per_item) if per_item else 0.0,
    }


def test_ranking_ties_nan_and_padding(spark):
    df = spark.createDataFrame([([float("nan")] + [-1.0] * 23, [0] * 24), ([1.0] * 24, [1] + [0] * 23)], "s array<double>, o array<tinyint>")
    names = F.array(*[F.lit(f"p{i}") for i in range(24)])
    got = df.select(top_k_indices("s", "o", 7).alias("top"), recommendation_list("s", "o", names, 2).alias("rec")).collect()
    assert got[0]["top"] == [1, 2, 3, 4, 5, 6, 7]
    assert got[0]["rec"][0]["product"] == "p0" and got[0]["rec"][0]["score"] == 0.0
    assert [r["product"] for r in got[1]["rec"]] == ["p1", "p2"] and [r["rank"] for r in got[1]["rec"]] == [1, 2]
