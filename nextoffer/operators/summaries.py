"""Monthly summaries of a panel that add up: distinct customers and percentiles without rereading months.

A month's summary holds a sketch of its customers and, per numeric column, about `POINTS` values
with weights: the month's values in order are cut into stretches of equal size, and each stretch
is replaced by its largest value. Summaries of several months together place any value within
1 / POINTS of all values of its true rank, however many months are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.quantiles import value_bucket
from nextoffer.spec import DEFAULT_SPEC, PanelSpec

#: Values kept per month and column; the rank error is at most 1 / POINTS of the count.
POINTS = 2_000
#: Base-2 logarithm of the registers in a customer sketch: a standard error of about 0.8%.
REGISTERS = 14


def summarise_months(panel: DataFrame, columns, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """A row per calendar month and column: ``month``, ``column_name``, ``rows``, ``customers``, ``least`` and ``points``."""
    rows = panel.select(F.trunc(spec.date, "month").alias("month"), spec.entity, *[F.col(c).cast("double") for c in columns])
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(spec.entity, REGISTERS).alias("customers"))
    months = months.withColumn("column_name", F.explode(F.array(*map(F.lit, columns))))
    keys = ["month", "column_name"]
    values = rows.unpivot("month", list(columns), "column_name", "value").where(F.col("value").isNotNull())
    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("weight")).withColumn("bucket", value_bucket(F.col("value")))
    # Smaller values are counted within coarse buckets and over whole buckets, so no column is sorted in one task.
    lower = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy(*keys, "bucket").agg(F.sum("weight").alias("held")).select(
        *keys, "bucket", F.coalesce(F.sum("held").over(lower), F.lit(0)).alias("below"), F.sum("held").over(Window.partitionBy(*keys)).alias("n"))
    smaller = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("inside", F.coalesce(F.sum("weight").over(smaller), F.lit(0))).join(buckets, [*keys, "bucket"])
    stretch = F.floor((F.col("below") + F.col("inside")) * POINTS / F.col("n"))
    points = (
        placed.groupBy(*keys, stretch.alias("stretch")).agg(F.min("value").alias("least"), F.max("value").alias("value"), F.sum("weight").alias("weight"))
        .groupBy(*keys).agg(F.min("least").alias("least"), F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("points"))
    )
    return months.join(points, keys, "left").select(*keys, "rows", "customers", "least", "points")


def running_profile(summaries: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """For each month and column the profile of all months up to it, from summaries only.

    ``quantiles`` maps result columns to fractions; each gets a value that occurs.
    """
    keys = ["month", "column_name"]
    upto = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sketch = F.hll_union_agg("customers").over(upto)
    states = summaries.select(
        *keys, F.sum("rows").over(upto).alias("rows"), sketch.alias("sketch"), F.min("least").over(upto).alias("min"),
        F.flatten(F.collect_list("points").over(upto)).alias("points"),
    )
    # A sketch joined with itself is estimated from its registers alone, whatever order filled them.
    approx = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    base = states.select(*keys, "rows", approx.alias("approx_customers"), "min")
    points = states.select(*keys, F.inline("points")).groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    ranked = points.select(
        *keys, "value", F.sum("weight").over(Window.partitionBy(*keys).orderBy("value")).alias("rank"),
        F.sum("weight").over(Window.partitionBy(*keys)).alias("n"))
    found = ranked.groupBy(*keys).agg(
        F.first("n").alias("count"), F.max("value").alias("max"),
        *[F.min(F.when(F.col("rank") >= F.ceil(F.col("n") * q), F.col("value"))).alias(name) for name, q in quantiles.items()])
    return base.join(found, keys, "left").select(
        *keys, "rows", "approx_customers", F.coalesce("count", F.lit(0)).alias("count"), "min", *quantiles, "max")
