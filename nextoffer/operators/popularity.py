"""The popularity baseline: one smoothed acquisition rate per product.

The model is a single row: ``pairs`` and ``events``/``prior`` arrays in
catalog order.  It is computed with one global aggregate (24 sums, partial
aggregation on every map task) and joined to scored rows as a broadcast of
that one row, whose size is fixed by the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def popularity_model(pairs: DataFrame, n_items: int, group_cols=()) -> DataFrame:
    """(events + 1) / (pairs + 2) per product over the given pairs.

    With ``group_cols`` the prior is fitted per group (one row per group).
    """
    sums = [F.coalesce(F.sum(F.col("targets")[i]), F.lit(0)).cast("bigint").alias(f"_e{i}") for i in range(n_items)]
    agg = pairs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("pairs"), *sums)
    events = F.array(*[F.col(f"_e{i}") for i in range(n_items)])
    return agg.select(
        *group_cols,
        "pairs",
        events.alias("events"),
        F.transform(events, lambda e: (e + 1) / (F.col("pairs") + 2)).alias("prior"),
    )


def prior_table(model: DataFrame, items) -> DataFrame:
    """The model as one row per product: item_idx, product, events, pairs, prior."""
    names = F.array(*[F.lit(p) for p in items])
    return model.select(
        "pairs",
        F.posexplode(F.arrays_zip(names.alias("product"), F.col("events").alias("events"), F.col("prior").alias("prior"))).alias("item_idx", "z"),
    ).select(
        F.col("item_idx").cast("int"),
        F.col("z.product").alias("product"),
        F.col("z.events").alias("events"),
        F.col("pairs").cast("bigint"),
        F.col("z.prior").alias("prior"),
    )


def with_prior_scores(rows: DataFrame, model: DataFrame, score_col: str = "scores") -> DataFrame:
    """Attach the one-row prior to every row as its score vector."""
    return rows.crossJoin(F.broadcast(model.select(F.col("prior").alias(score_col))))
