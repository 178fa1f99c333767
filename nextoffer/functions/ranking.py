"""Per-row ranking of a score vector, as array expressions (no shuffle).

A row carries ``scores array<double>`` and ``owned array<tinyint>`` in catalog
order.  Ranking sorts an in-row array of (-score, item_idx) structs, so ties go
to the lower catalog position, and slices the first k.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def not_owned(owned: Column, idx: Column) -> Column:
    """True unless the flag at idx is 1 (an unknown flag counts as not owned)."""
    return F.coalesce(F.get(owned, idx), F.lit(0)) != 1


def ranked_candidates(scores, owned=None, nonfinite: str = "zero") -> Column:
    """All unowned products as structs (neg, item_idx, score), best first.

    ``nonfinite='zero'`` scores a NaN, infinite or null value as 0;
    ``'drop'`` leaves the product out.
    """
    scores = _c(scores)
    cand = F.transform(scores, lambda s, i: F.struct(s.alias("s"), i.alias("i")))
    drop = nonfinite == "drop"
    if drop:
        cand = F.filter(cand, lambda x: is_finite(x["s"]))

    def clean(s: Column) -> Column:
        return s if drop else F.when(is_finite(s), s).otherwise(F.lit(0.0))

    if owned is not None:
        owned_c = _c(owned)
        cand = F.filter(cand, lambda x: not_owned(owned_c, x["i"]))
    cand = F.transform(cand, lambda x: F.struct((-clean(x["s"])).alias("neg"), x["i"].alias("item_idx"), clean(x["s"]).alias("score")))
    return F.array_sort(cand)


def top_k_indices(scores, owned=None, k: int = 7, pad: bool = True) -> Column:
    """item_idx of the k best unowned products with finite scores, padded with -1."""
    best = F.transform(F.slice(ranked_candidates(scores, owned, nonfinite="drop"), 1, k), lambda x: x["item_idx"])
    if pad:
        best = F.slice(F.concat(best, F.array_repeat(F.lit(-1), k)), 1, k)
    return best


def recommendation_list(scores, owned, names: Column, k, digits: int | None = 8) -> Column:
    """array<struct<product, score, rank>> of the k best unowned products.

    Non-finite scores count as 0; scores are rounded to ``digits`` places after
    ranking.  ``k`` may be a column (a per-request top_k).
    """
    k = F.lit(k) if isinstance(k, int) else _c(k)
    best = F.slice(ranked_candidates(scores, owned, nonfinite="zero"), F.lit(1), k)
    return F.transform(
        best,
        lambda x, i: F.struct(
            F.get(names, x["item_idx"]).alias("product"),
            (F.round(x["score"], digits) if digits is not None else x["score"]).alias("score"),
            (i + 1).alias("rank"),
        ),
    )
