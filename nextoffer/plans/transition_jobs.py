"""Month-to-month product transitions and purchase rates by customer segment.

``item_transitions`` is the long table that reports by product aggregate: one
row per adjacent customer-month pair and product.  Reports on whole pairs count
changes within each pair's row; month reports are joined onto a month spine so
months without pairs still appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextoffer.operators.temporal import item_transitions as transitions_of
from nextoffer.operators.temporal import month_pairs
from nextoffer.plans import inputs
from nextoffer.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adjacent customer-month pair and product: known at both ends, added, removed."""
    cat = inputs.catalog(spark, data_dir)
    return transitions_of(inputs.panel(spark, data_dir), cat.products, SPEC)


def _changes_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adjacent customer-month pair the number of products added and removed, counted within the row."""

    def count(before: int, after: int):
        return F.size(F.filter("flags", lambda t: (t["a"] == before) & (t["b"] == after))).cast("long")

    pairs = month_pairs(inputs.panel(spark, data_dir), inputs.catalog(spark, data_dir).products, SPEC)
    return pairs.select("target_month", "complete_pair", count(0, 1).alias("adds"), count(1, 0).alias("removes"))


def pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent and complete pairs, additions under both validity rules, removals."""
    per_pair = _changes_per_pair(spark, data_dir)
    return per_pair.agg(
        F.count(F.lit(1)).alias("adjacent_pairs"),
        F.count_if("complete_pair").cast("bigint").alias("complete_pairs"),
        F.sum("adds").cast("bigint").alias("additions_valid"),
        F.coalesce(F.sum(F.when(F.col("complete_pair"), F.col("adds"))), F.lit(0)).cast("bigint").alias("additions_complete"),
        F.avg(F.when(F.col("complete_pair"), (F.col("adds") > 0).cast("double"))).alias("share_with_addition"),
        F.avg(F.when(F.col("complete_pair"), F.col("adds").cast("double"))).alias("mean_additions"),
        F.max(F.when(F.col("complete_pair"), F.col("adds"))).cast("int").alias("max_additions"),
        F.sum("removes").cast("bigint").alias("removals_valid"),
    )


def transition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: valid pairs, additions, removals, split additions, rates and active months."""
    cat = inputs.catalog(spark, data_dir)
    t = item_transitions(spark, data_dir)
    agg = t.groupBy("item_idx").agg(
        F.count_if("valid").alias("valid_pairs"),
        F.count_if("added").alias("additions"),
        F.count_if("removed").alias("removals"),
        F.count_if(F.col("added") & (F.col("split") == "train")).alias("train_additions"),
        F.count_if(F.col("added") & (F.col("split") == "validation")).alias("validation_additions"),
        F.count_distinct(F.when(F.col("added"), F.col("target_month"))).cast("int").alias("months_with_additions"),
    )
    products = spark.createDataFrame(list(enumerate(cat.products)), "item_idx int, product string")
    return products.join(agg, "item_idx", "left").select(
        "item_idx",
        "product",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("valid_pairs", "additions", "removals", "train_additions", "validation_additions")],
        F.try_divide(F.col("additions") * 1000.0, F.col("valid_pairs")).alias("additions_per_1000"),
        F.try_divide(F.col("removals") * 1000.0, F.col("valid_pairs")).alias("removals_per_1000"),
        F.coalesce("months_with_additions", F.lit(0)).cast("int").alias("months_with_additions"),
    )


def _month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """First days of the second to the last month of the panel."""
    rng = inputs.panel(spark, data_dir).agg(F.min(SPEC.date).alias("lo"), F.max(SPEC.date).alias("hi"))
    return rng.select(
        F.explode(F.sequence(F.add_months(F.trunc("lo", "month"), 1), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("target_month")
    )


def monthly_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target month: pairs, complete pairs, additions on complete pairs, removals."""
    per_pair = _changes_per_pair(spark, data_dir)
    per_month = per_pair.groupBy("target_month").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("complete_pair").alias("complete_pairs"),
        F.coalesce(F.sum(F.when(F.col("complete_pair"), F.col("adds"))), F.lit(0)).alias("additions"),
        F.sum("removes").alias("removals"),
    )
    out = _month_spine(spark, data_dir).join(per_month, "target_month", "left")
    return out.select(
        "target_month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pairs", "complete_pairs", "additions", "removals")],
        F.try_divide(F.coalesce("additions", F.lit(0)) * 1000.0, F.col("complete_pairs")).alias("additions_per_1000"),
    )


def monthly_addition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additions per thousand valid pairs for every target month and product; 0 without pairs."""
    cat = inputs.catalog(spark, data_dir)
    t = item_transitions(spark, data_dir)
    agg = t.groupBy("target_month", "item_idx").agg(F.count_if("valid").alias("valid_pairs"), F.count_if("added").alias("additions"))
    spine = _month_spine(spark, data_dir).crossJoin(spark.range(cat.size).select(F.col("id").cast("int").alias("item_idx")))
    out = spine.join(agg, ["target_month", "item_idx"], "left")
    vp = F.coalesce("valid_pairs", F.lit(0)).cast("bigint")
    ad = F.coalesce("additions", F.lit(0)).cast("bigint")
    return out.select(
        "target_month", "item_idx", vp.alias("valid_pairs"), ad.alias("additions"),
        F.coalesce(F.try_divide(ad * 1000.0, vp), F.lit(0.0)).alias("additions_per_1000"),
    )


# ---------------------------------------------------------------- purchase rates

# Left-closed bin edges of month-t values; the last edge of each is open-ended.
AGE_EDGES = (0, 18, 25, 35, 45, 55, 65, 100, float("inf"))
TENURE_EDGES = (float("-inf"), 0, 6, 12, 36, 60, 120, 240, float("inf"))
INCOME_EDGES = (float("-inf"), 0, 50000, 100000, 150000, 300000, 1000000, float("inf"))


def _edge_text(x: float) -> str:
    if x == float("inf"):
        return "inf"
    if x == float("-inf"):
        return "-inf"
    return str(int(x))


def _bin(col: str, edges):
    idx = F.lit(None).cast("int")
    label = F.lit(None).cast("string")
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))
        idx = F.when(cond, F.lit(i)).otherwise(idx)
        label = F.when(cond, F.lit(f"[{_edge_text(lo)}, {_edge_text(hi)})")).otherwise(label)
    return F.struct(F.coalesce(idx, F.lit(-1)).alias("bin_idx"), F.coalesce(label, F.lit("missing")).alias("bin_label"))


def _rate(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("n_added") > 0).cast("bigint").alias("pairs_with_addition")
    ).withColumn("rate_per_1000", F.lit(1000.0) * F.col("pairs_with_addition") / F.col("pairs"))


def target_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate of all pairs by left-closed bins of month-t age, tenure and income."""
    pairs, _ = inputs.pairs(spark, data_dir)
    bins = [("age", AGE_EDGES), ("antiguedad", TENURE_EDGES), ("renta", INCOME_EDGES)]
    entries = [F.struct(F.lit(c).alias("feature"), _bin(c, e).alias("b")) for c, e in bins]
    long = pairs.select("n_added", F.explode(F.array(*entries)).alias("e")).select(
        "n_added", F.col("e.feature").alias("feature"), F.col("e.b.bin_idx").alias("bin_idx"), F.col("e.b.bin_label").alias("bin_label")
    )
    return _rate(long, ["feature", "bin_idx", "bin_label"]).select("feature", F.col("bin_idx").cast("int"), "bin_label", "pairs", "pairs_with_addition", "rate_per_1000")


CATEGORY_RATE_FEATURES = ("sexo", "segmento", "ind_actividad_cliente", "tiprel_1mes", "canal_entrada", "cod_prov")
# Features with many groups keep only their largest ones.
CATEGORY_RATE_TOP = {"canal_entrada": 15, "cod_prov": 15}


def target_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate of all pairs by month-t sex, segment, activity, relation type, channel and province."""
    pairs, _ = inputs.pairs(spark, data_dir)

    def as_group(c):
        if c == "ind_actividad_cliente":
            v = F.col(c).cast("int").cast("string")
        else:
            v = F.col(c)
        return F.coalesce(v, F.lit("missing"))

    entries = [F.struct(F.lit(c).alias("feature"), as_group(c).alias("group_value")) for c in CATEGORY_RATE_FEATURES]
    long = pairs.select("n_added", F.explode(F.array(*entries)).alias("e")).select("n_added", "e.feature", "e.group_value")
    rates = _rate(long, ["feature", "group_value"])
    # One row per feature and group: ranking this small result is cheap.
    w = Window.partitionBy("feature").orderBy(F.desc("pairs"), F.asc("group_value"))
    limit = F.lit(None).cast("int")
    for f, n in CATEGORY_RATE_TOP.items():
        limit = F.when(F.col("feature") == f, F.lit(n)).otherwise(limit)
    return rates.withColumn("_pos", F.row_number().over(w)).where(limit.isNull() | (F.col("_pos") <= limit)).drop("_pos")
