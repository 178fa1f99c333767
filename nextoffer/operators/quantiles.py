"""Exact percentiles that never gather a whole column into one task.

``percentile`` in Spark merges every distinct value of a group into a single
aggregation buffer.  Here the exact answer (linear interpolation at position
q x (n - 1) of the ascending values) is found in three distributed steps:

1. count rows per distinct value (partial aggregation; a hot value is one row);
2. sum those counts per coarse value bucket and take running totals over the
   buckets of each group (a few thousand buckets at most), which gives every
   bucket its rank range;
3. only the buckets that hold a wanted rank are sorted by value to find the
   values at those ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_bucket(v: Column) -> Column:
    """A coarse key that never decreases as v grows: 16 buckets per power of two."""
    pos = F.floor(F.log2(v) * 16)
    neg = F.lit(-100000) - F.floor(F.log2(-v) * 16)
    return F.when(v > 0, pos).when(v == 0, F.lit(-50000)).otherwise(neg).cast("long")


def exact_percentiles(df: DataFrame, value: str, qs, keys=(), weight: str | None = None) -> DataFrame:
    """One row per key group: ``n`` and one column ``q_<i>`` per wanted quantile.

    Nulls are ignored; a group without values gives no row.  A row counts as often as the
    column ``weight`` says, once without it.
    """
    qs = list(qs)
    if not keys:
        # A single group: give it a constant key so every step can join on it.
        out = exact_percentiles(df.withColumn("_all", F.lit(0)), value, qs, keys=["_all"], weight=weight)
        return out.drop("_all")
    keys = list(keys)
    times = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    v = df.select(*keys, F.col(value).cast("double").alias("v"), times.alias("c")).where(F.col("v").isNotNull())
    counts = v.groupBy(*keys, "v").agg(F.sum("c").alias("c")).withColumn("b", value_bucket(F.col("v")))
    buckets = counts.groupBy(*keys, "b").agg(F.sum("c").alias("bc"))
    w = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("hi", F.sum("bc").over(w))
        .withColumn("lo", F.col("hi") - F.col("bc"))
        .withColumn("n", F.sum("bc").over(Window.partitionBy(*keys)))
    )
    # Wanted ranks: floor and ceiling of q*(n-1) for each quantile.
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    wanted = (
        buckets.select(*keys, "n").distinct()
        .select(*keys, "n", F.posexplode(q_arr).alias("qi", "q"))
        .withColumn("pos", F.col("q") * (F.col("n") - 1))
        .withColumn("r0", F.floor("pos").cast("long"))
        .withColumn("r1", F.ceil("pos").cast("long"))
        .withColumn("frac", F.col("pos") - F.col("r0"))
    )
    ranks = wanted.select(*keys, F.explode(F.array("r0", "r1")).alias("r")).distinct()
    # Buckets holding a wanted rank (at most two per quantile and group).
    hit = ranks.join(buckets.select(*keys, "b", "lo", "hi"), keys, "inner").where(
        (F.col("r") >= F.col("lo")) & (F.col("r") < F.col("hi"))
    )
    needed = hit.select(*keys, "b", "lo").distinct()
    wv = Window.partitionBy(*keys, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (
        counts.join(needed, keys + ["b"], "inner")
        .withColumn("end", F.col("lo") + F.sum("c").over(wv))
        .withColumn("start", F.col("end") - F.col("c"))
    )
    at_rank = ranks.join(inside, keys, "inner").where((F.col("r") >= F.col("start")) & (F.col("r") < F.col("end"))).select(*keys, "r", "v")
    a = at_rank.select(*keys, F.col("r").alias("r0"), F.col("v").alias("v0"))
    b = at_rank.select(*keys, F.col("r").alias("r1"), F.col("v").alias("v1"))
    res = (
        wanted.join(a, keys + ["r0"], "left")
        .join(b, keys + ["r1"], "left")
        .withColumn("qv", F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0")))
    )
    out = res.groupBy(*keys, "n").pivot("qi", list(range(len(qs)))).agg(F.first("qv"))
    return out.select(*keys, "n", *[F.col(str(i)).alias(f"q_{i}") for i in range(len(qs))])
