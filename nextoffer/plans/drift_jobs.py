"""How far scored customers have drifted from the population that the model was trained on.

Both populations are reduced to counts of distinct values.  The two distributions are compared at
every single value by running totals in two levels, over coarse value buckets and within them, so
that no feature's values are sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextoffer.functions.ranking import is_finite
from nextoffer.operators import monitoring as mon
from nextoffer.operators.quantiles import value_bucket
from nextoffer.plans import inputs

#: Upper bounds of the bins of each feature; one more bin lies above the last.
BINS = {"age": mon.AGE_BOUNDS, "income": mon.INCOME_BOUNDS}
#: Shares below this are raised to it in the stability index.
LEAST_SHARE = 0.0001


def feature_counts(df: DataFrame, keys=()) -> DataFrame:
    """Count the finite values of ``age`` and ``renta`` (feature 'income') per key, feature and value."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(c).cast("double").alias("v")) for name, c in (("age", "age"), ("income", "renta"))])
    long = df.select(*keys, F.explode(pairs).alias("e")).select(*keys, "e.*").where(is_finite(F.col("v")))
    # -0.0 and 0.0 are one value.
    return long.groupBy(*keys, "feature", (F.col("v") + 0.0).alias("v")).agg(F.count(F.lit(1)).alias("n"))


def _binned(counts: DataFrame, keys, name: str) -> DataFrame:
    """Per key: all values, and the share of them in each bin."""
    bounds = F.when(F.col("feature") == "age", F.array(*map(F.lit, BINS["age"]))).otherwise(F.array(*map(F.lit, BINS["income"])))
    placed = counts.withColumn("bin", F.size(F.filter(bounds, lambda b: b < F.col("v"))))
    shares = F.array(*[F.coalesce(F.sum(F.when(F.col("bin") == i, F.col("n"))), F.lit(0)) / F.sum("n") for i in range(max(map(len, BINS.values())) + 1)])
    return placed.groupBy(*keys).agg(F.sum("n").alias(f"{name}_values"), shares.alias(name))


def _total(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)


def stability_index(p: Column, q: Column) -> Column:
    """Sum of (q - p) ln(q / p) over bins, with small shares raised."""
    up = lambda x: F.greatest(x, F.lit(LEAST_SHARE))
    return _total(F.zip_with(p, q, lambda a, b: (up(b) - up(a)) * F.log(up(b) / up(a))))


def shannon_divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence over bins; empty bins add nothing."""
    term = lambda x, y: F.when(x > 0, x * F.log(2 * x / (x + y))).otherwise(0.0)
    return _total(F.zip_with(p, q, lambda a, b: (term(a, b) + term(b, a)) / 2))


def _before(counts: DataFrame, keys, name: str) -> DataFrame:
    """Per key and value bucket: rows in lower buckets, and in all."""
    lower = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy(*keys, "b").agg(F.sum(name).alias("s"))
    return sums.select(*keys, "b", F.coalesce(F.sum("s").over(lower), F.lit(0)).alias(f"{name}_lower"), F.sum("s").over(Window.partitionBy(*keys)).alias(f"{name}_all"))


def largest_distance(baseline: DataFrame, current: DataFrame, keys) -> DataFrame:
    """Per key and feature the largest gap (``ks``) between both cumulative distributions.

    Between two values of a key only the baseline's distribution rises, so the gap is largest at
    one of the key's values or just below it.
    """
    zero = F.lit(0).cast("long")
    none = [F.lit(None).cast(current.schema[k].dataType).alias(k) for k in keys]
    both = baseline.select(*none, "feature", "v", F.col("n").alias("bn"), zero.alias("cn"), F.lit(False).alias("seen")).unionByName(
        current.select(*keys, "feature", "v", zero.alias("bn"), F.col("n").alias("cn"), F.lit(True).alias("seen"))
    ).withColumn("b", value_bucket(F.col("v")))
    by_value = Window.partitionBy("feature", "b").orderBy("v")
    own = Window.partitionBy(*keys, "feature", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.select(
        "*", F.sum("bn").over(by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("b_upto"),
        F.sum("bn").over(by_value.rangeBetween(Window.currentRow, Window.currentRow)).alias("b_at"),
    ).where("seen").withColumn("c_upto", F.sum("cn").over(own))
    placed = placed.join(_before(both, ["feature"], "bn"), ["feature", "b"]).join(_before(both.where("seen"), [*keys, "feature"], "cn"), [*keys, "feature", "b"])
    b, c = F.col("bn_lower") + F.col("b_upto"), F.col("cn_lower") + F.col("c_upto")
    gap = lambda x, y: F.abs(x / F.col("bn_all") - y / F.col("cn_all"))
    return placed.groupBy(*keys, "feature").agg(F.max(F.greatest(gap(b, c), gap(b - F.col("b_at"), c - F.col("cn")))).alias("ks"))


def drift(baseline: DataFrame, current: DataFrame, keys) -> DataFrame:
    """Compare counts of current values per key with the baseline's; features that either lacks give no row."""
    p, q = _binned(baseline, ["feature"], "baseline"), _binned(current, [*keys, "feature"], "current")
    both = q.join(F.broadcast(p), "feature").join(largest_distance(baseline, current, keys), [*keys, "feature"])  # p: a row per feature
    return both.select(
        *keys, "feature", "baseline_values", "current_values", stability_index(F.col("baseline"), F.col("current")).alias("psi"),
        shannon_divergence(F.col("baseline"), F.col("current")).alias("js"), "ks",
    )


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drift of scored ages and incomes from those of all training and validation pairs."""
    pairs, _ = inputs.pairs(spark, data_dir)
    scored = mon.unique_predictions(inputs.read_table(spark, data_dir, "prediction_log"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int")).alias("day")  # in UTC
    return drift(feature_counts(pairs), feature_counts(scored.select(day, "age", "renta"), ["day"]), ["day"])
