"""Leakage-safe acquisition labels from adjacent customer months.

A pair links a customer's row in month t with the same customer's row in
month t + 1; the targets are the products added between them.  Pairs come
from one ``lead`` over a window partitioned by customer, which after
de-duplication holds at most one row per snapshot date, so no customer can
make a window partition large however skewed the raw lines are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.panel import complete_rows, flags_array
from nextoffer.spec import DEFAULT_SPEC, PanelSpec


def _month(col: str):
    return F.trunc(F.col(col), "month")


def training_pairs(
    panel: DataFrame,
    items,
    spec: PanelSpec = DEFAULT_SPEC,
    validation_period: str | None = None,
) -> DataFrame:
    """Pair complete rows of consecutive months and label the products added.

    Returns every month-t panel column plus ``period`` (first day of month t),
    ``split`` ('train' before the validation month, 'validation' on it; later
    pairs are left out), ``owned`` (month-t flags), ``targets`` and ``n_added``.
    Two complete rows of one customer in one month make the job fail.
    """
    vp = F.lit(validation_period or spec.validation_period).cast("date")
    rows = complete_rows(panel, spec).withColumn("period", _month(spec.date)).withColumn("owned", flags_array(spec, items))
    w = Window.partitionBy(spec.entity).orderBy("period")
    nxt = F.lead(F.struct(F.col("period").alias("p"), F.col("owned").alias("f"))).over(w)
    rows = rows.withColumn("_next", nxt)
    dup = F.col("_next.p") == F.col("period")
    rows = rows.withColumn(
        "_next",
        F.when(dup, F.raise_error(F.lit("a customer has two complete rows in one month")).cast(rows.schema["_next"].dataType)).otherwise(F.col("_next")),
    )
    pairs = rows.where(F.col("_next.p") == F.add_months(F.col("period"), 1)).where(F.col("period") <= vp)
    targets = F.zip_with(F.col("_next.f"), F.col("owned"), lambda n, c: F.greatest(n - c, F.lit(0)).cast("tinyint"))
    return (
        pairs.withColumn("targets", targets)
        .withColumn("n_added", F.aggregate("targets", F.lit(0), lambda acc, x: acc + x.cast("int")))
        .withColumn("split", F.when(F.col("period") < vp, F.lit("train")).otherwise(F.lit("validation")))
        .drop("_next")
    )


def require_both_splits(pairs: DataFrame) -> None:
    """Fail when the train or the validation split is empty (one small aggregate)."""
    row = pairs.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "validation").alias("validation"),
    ).first()
    if not row["train"] or not row["validation"]:
        raise ValueError(f"empty split: train={row['train']} validation={row['validation']}")


def month_pairs(panel: DataFrame, items, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per adjacent customer-month pair with ``flags``: each product's flag before (``a``) and after (``b``).

    A month is represented by the customer's row with the latest date in it.
    Incomplete rows are kept; ``complete_pair`` says whether all flags are known at both ends.
    """
    # The last row of each customer month: the next row (by date) is in another month.
    by_date = Window.partitionBy(spec.entity).orderBy(spec.date)
    months = (
        panel.select(spec.entity, spec.date, _month(spec.date).alias("month"), flags_array(spec, items).alias("f"))
        .withColumn("_next_month", F.lead("month").over(by_date))
        .where(F.col("_next_month").isNull() | (F.col("_next_month") != F.col("month")))
    )
    # One row per month is left, so the order by date is that by month, and the rows need no second sort.
    nxt = F.lead(F.struct(F.col("month").alias("m"), F.col("f").alias("f"))).over(by_date)
    pairs = months.withColumn("_n", nxt).where(F.col("_n.m") == F.add_months("month", 1))
    complete = F.forall(F.concat(F.col("f"), F.col("_n.f")), lambda x: x.isNotNull())
    return pairs.select(
        spec.entity,
        F.col("month").alias("source_month"),
        F.col("_n.m").alias("target_month"),
        complete.alias("complete_pair"),
        F.arrays_zip(F.col("f").alias("a"), F.col("_n.f").alias("b")).alias("flags"),
    )


def item_transitions(panel: DataFrame, items, spec: PanelSpec = DEFAULT_SPEC, validation_period: str | None = None) -> DataFrame:
    """One row per adjacent customer-month pair and product: valid, added, removed.

    A flag unknown at either end makes only that product's transition invalid.
    """
    vp = F.lit(validation_period or spec.validation_period).cast("date")
    pairs = month_pairs(panel, items, spec).select(
        spec.entity, "source_month", "target_month", "complete_pair", F.posexplode("flags").alias("item_idx", "t"))
    valid = F.col("t.a").isNotNull() & F.col("t.b").isNotNull()
    split = F.when(
        F.col("complete_pair"),
        F.when(F.col("source_month") < vp, "train").when(F.col("source_month") == vp, "validation"),
    )
    return pairs.select(
        spec.entity,
        "source_month",
        "target_month",
        F.col("item_idx").cast("int").alias("item_idx"),
        valid.alias("valid"),
        (valid & (F.col("t.a") == 0) & (F.col("t.b") == 1)).alias("added"),
        (valid & (F.col("t.a") == 1) & (F.col("t.b") == 0)).alias("removed"),
        "complete_pair",
        split.alias("split"),
    )
