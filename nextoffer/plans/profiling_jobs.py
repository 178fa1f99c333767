"""Data-quality and profiling reports over the snapshot extract.

Inputs are the cleaned lines ("profiling rows": every line with a valid key
and date, repeated lines kept), the latest profile of each customer, the
final-month panel rows, or the raw text where a report is about raw values.
Every report is one or a few grouped aggregates; only report-sized results
(one row per column, date or product) are ever sorted or windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextoffer.functions import cleaning as cl
from nextoffer.operators.panel import complete_rows, final_month, latest_per_customer, text_values
from nextoffer.operators.profile import ranked_values, top_by_count, value_counts
from nextoffer.operators.quantiles import exact_percentiles
from nextoffer.plans import inputs
from nextoffer.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def _month_number(c: str):
    return F.year(c) * 12 + F.month(c)


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent cleaned line (one row per customer)."""
    return latest_per_customer(inputs.profiling_rows(spark, data_dir), SPEC)


def latest_per_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profiles with the 45 panel columns and the three profiled-only columns."""
    return latest_profiles(spark, data_dir).select(*SPEC.profile_columns)


def _raw_valid_lines(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    """Trimmed raw text of the listed columns on lines with a valid key and date."""
    cols = list(dict.fromkeys([SPEC.entity, SPEC.date, *columns]))
    t = text_values(inputs.raw_snapshots(spark, data_dir), cols, SPEC)
    return t.where(cl.parse_key(F.col(SPEC.entity)).isNotNull() & cl.parse_date(F.col(SPEC.date)).isNotNull())


# ---------------------------------------------------------------- raw text


def raw_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and raw missing count (null, blank or a missing token) per raw column."""
    raw = inputs.raw_snapshots(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(cl.is_raw_missing(c)).alias(f"_m{i}") for i, c in enumerate(SPEC.raw_columns)]
    row = raw.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_position"), F.col(f"_m{i}").alias("m")) for i, c in enumerate(SPEC.raw_columns)]
    return row.select(F.col("_rows").alias("total_rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.column_position", "total_rows", F.col("e.m").cast("bigint").alias("raw_missing_count")
    )


def normalisation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the '.0'-normalised code columns before and after normalising."""
    t = _raw_valid_lines(spark, data_dir, SPEC.point_zero_codes)
    entries = []
    for c in SPEC.point_zero_codes:
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit("raw").alias("kind"), F.col(c).alias("value")))
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit("clean").alias("kind"), cl.strip_point_zero(F.col(c)).alias("value")))
    long = t.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long.groupBy("column_name", "value").agg(
        F.count_if(F.col("kind") == "raw").cast("bigint").alias("raw_count"),
        F.count_if(F.col("kind") == "clean").cast("bigint").alias("clean_count"),
    )


def column_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, raw and cleaned missing counts, distinct values and top value per column."""
    lines = inputs.profiling_rows(spark, data_dir).select(*SPEC.raw_columns)
    types = dict(lines.dtypes)
    raw = _raw_valid_lines(spark, data_dir, SPEC.raw_columns)
    raw_missing = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in SPEC.raw_columns])
    raw_long = raw_missing.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("raw_missing")) for c in SPEC.raw_columns])).alias("e")
    ).select("e.*")
    counts = value_counts(lines, SPEC.raw_columns)
    no_top = {"ncodpers", "age", "antiguedad", "renta", "fecha_alta"}
    stats = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("clean_missing"),
        F.count("value").alias("distinct_values"),
    )
    top = top_by_count(counts.where(~F.col("column_name").isin(*no_top)))
    meta = spark.createDataFrame([(c, types[c], i) for i, c in enumerate(SPEC.raw_columns)], "column_name string, spark_type string, pos int")
    out = meta.join(raw_long, "column_name").join(stats, "column_name").join(top, "column_name", "left")
    return out.select(
        "column_name",
        "spark_type",
        "raw_missing",
        "clean_missing",
        "distinct_values",
        "top_value",
        (F.col("top_count") / F.col("rows")).alias("top_share"),
    )


def product_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown and invalid flags, ownership, prevalence, ever-owners and final-month owners per product."""
    cat = inputs.catalog(spark, data_dir)
    items = cat.products
    lines = inputs.profiling_rows(spark, data_dir)
    raw = _raw_valid_lines(spark, data_dir, items)
    invalid = raw.agg(*[F.count_if(F.col(c).isNotNull() & cl.parse_flag(F.col(c)).isNull()).alias(f"i{i}") for i, c in enumerate(items)])
    per_line = lines.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(items)],
        *[F.count_if(F.col(c) == 1).alias(f"o{i}") for i, c in enumerate(items)],
        *[F.count(c).alias(f"k{i}") for i, c in enumerate(items)],
    )
    # Ever owned: one row per customer first (partial aggregation), then a global sum.
    ever = lines.groupBy(SPEC.entity).agg(*[F.max(F.col(c)).alias(c) for c in items]).agg(
        *[F.count_if(F.col(c) == 1).alias(f"e{i}") for i, c in enumerate(items)]
    )
    fin = final_month(inputs.latest_month(spark, data_dir), SPEC).agg(
        *[F.count_if(F.col(c) == 1).alias(f"f{i}") for i, c in enumerate(items)],
        *[F.count(c).alias(f"fk{i}") for i, c in enumerate(items)],
    )
    row = per_line.crossJoin(invalid).crossJoin(ever).crossJoin(fin)
    entries = [
        F.struct(
            F.lit(i).alias("item_idx"),
            F.lit(p).alias("product"),
            F.col(f"m{i}").cast("bigint").alias("missing"),
            F.col(f"i{i}").cast("bigint").alias("invalid"),
            F.col(f"o{i}").cast("bigint").alias("owned_months"),
            F.try_divide(F.col(f"o{i}"), F.col(f"k{i}")).cast("double").alias("prevalence"),
            F.col(f"e{i}").cast("bigint").alias("ever_owned"),
            F.col(f"f{i}").cast("bigint").alias("final_owners"),
            F.try_divide(F.col(f"f{i}"), F.col(f"fk{i}")).cast("double").alias("final_prevalence"),
        )
        for i, p in enumerate(items)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# ---------------------------------------------------------------- profiling rows


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, customers, dates, date range and surplus rows per customer and date."""
    lines = inputs.profiling_rows(spark, data_dir)
    keys = lines.select(SPEC.entity, SPEC.date).distinct().agg(F.count(F.lit(1)).alias("_keys"))
    base = lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(SPEC.entity).alias("customers"),
        F.count_distinct(SPEC.date).cast("int").alias("dates"),
        F.min(SPEC.date).alias("first_date"),
        F.max(SPEC.date).alias("last_date"),
    )
    return base.crossJoin(keys).select(
        "rows", F.lit(len(SPEC.raw_columns)).alias("columns"), "customers", "dates", "first_date", "last_date",
        (F.col("rows") - F.col("_keys")).alias("surplus_rows"),
    )


def date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, missing percentage, distinct dates and range of the three date columns."""
    lines = inputs.profiling_rows(spark, data_dir)
    cols = [SPEC.date, *SPEC.extra_dates]
    row = lines.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(c).alias(f"nn_{c}") for c in cols],
        *[F.count_distinct(c).alias(f"d_{c}") for c in cols],
        *[F.min(c).alias(f"min_{c}") for c in cols],
        *[F.max(c).alias(f"max_{c}") for c in cols],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nn_{c}").alias("non_null"),
            (F.lit(100.0) * (F.col("_rows") - F.col(f"nn_{c}")) / F.col("_rows")).alias("missing_pct"),
            F.col(f"d_{c}").alias("distinct_dates"),
            F.col(f"min_{c}").alias("min_date"),
            F.col(f"max_{c}").alias("max_date"),
        )
        for c in cols
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct customers per snapshot date, with row growth over the previous date."""
    lines = inputs.profiling_rows(spark, data_dir)
    per_date = lines.groupBy(SPEC.date).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(SPEC.entity).alias("customers"))
    # One row per date: ordering this small result needs no partitioning.
    prev = F.lag("rows").over(Window.orderBy(SPEC.date))
    return per_date.select(SPEC.date, "rows", "customers", (F.lit(100.0) * (F.col("rows") - prev) / prev).alias("row_growth_pct"))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct customers per snapshot date (1% target error)."""
    lines = inputs.profiling_rows(spark, data_dir)
    return lines.groupBy(SPEC.date).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(SPEC.entity, 0.01).alias("approx_customers")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates seen, first and last date, calendar span and missing months per customer."""
    lines = inputs.profiling_rows(spark, data_dir)
    h = lines.groupBy(SPEC.entity).agg(
        F.count_distinct(SPEC.date).cast("int").alias("n_dates"),
        F.min(SPEC.date).alias("first_date"),
        F.max(SPEC.date).alias("last_date"),
        F.count_distinct(_month_number(SPEC.date)).cast("int").alias("_months"),
    )
    span = (_month_number("last_date") - _month_number("first_date") + 1).cast("int")
    return h.select(SPEC.entity, "n_dates", "first_date", "last_date", span.alias("span_months"), (span - F.col("_months")).cast("int").alias("missing_months"))


HISTORY_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Snapshot dates of a complete history: the 28th of each month, 2015-01 to 2016-05.
FULL_HISTORY_DATES = 17


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of history length over customers; full-history and gap counts."""
    h = customer_history(spark, data_dir)
    base = h.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("n_dates").alias("mean_dates"),
        F.stddev_samp("n_dates").alias("std_dates"),
        F.min("n_dates").alias("min_dates"),
        F.max("n_dates").alias("max_dates"),
        F.count_if(F.col("n_dates") == FULL_HISTORY_DATES).alias("full_history"),
        F.count_if(F.col("missing_months") > 0).alias("with_gaps"),
    )
    q = exact_percentiles(h, "n_dates", HISTORY_QUANTILES)
    return base.crossJoin(q).select(
        "customers", "mean_dates", "std_dates", "min_dates",
        F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"), F.col("q_3").alias("p90"), F.col("q_4").alias("p99"),
        "max_dates", F.col("full_history").cast("bigint"), F.col("with_gaps").cast("bigint"),
    )


def lifecycle_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups after the snapshot, end dates without code 99, reported versus calendar tenure."""
    lines = inputs.profiling_rows(spark, data_dir)
    counts = lines.agg(
        F.count_if(F.col("fecha_alta") > F.col(SPEC.date)).cast("bigint").alias("signup_after_snapshot"),
        F.count_if(F.col("ult_fec_cli_1t").isNotNull() & ~F.coalesce(F.col("indrel") == 99, F.lit(False))).cast("bigint").alias("end_date_not_99"),
    )
    prof = latest_per_customer(lines, SPEC).where((F.col("antiguedad") >= 0) & F.col("fecha_alta").isNotNull())
    gap = F.abs(F.col("antiguedad") - (_month_number(SPEC.date) - _month_number("fecha_alta")))
    g = prof.select(gap.alias("gap"))
    share = g.agg(F.count(F.lit(1)).alias("checked_profiles"), F.avg((F.col("gap") <= 1).cast("double")).alias("share_gap_le_1"))
    med = exact_percentiles(g, "gap", [0.5]).select(F.col("q_0").alias("median_tenure_gap"))
    return counts.crossJoin(share).join(med, how="left").select(
        "signup_after_snapshot", "end_date_not_99", "checked_profiles", "median_tenure_gap", "share_gap_le_1"
    )


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose new-customer flag, tenure, country and residence disagree; distinct address types."""
    lines = inputs.profiling_rows(spark, data_dir)
    return lines.agg(
        F.count_if((F.col("ind_nuevo") == 1) & (F.col("antiguedad") > 6)).cast("bigint").alias("new_with_tenure_over_6"),
        F.count_if((F.col("ind_nuevo") == 0) & F.col("antiguedad").between(0, 6)).cast("bigint").alias("not_new_with_tenure_0_6"),
        F.count_if((F.col("pais_residencia") == "ES") != (F.col("indresi") == "S")).cast("bigint").alias("country_residence_mismatch"),
        F.count_distinct("tipodom").alias("tipodom_distinct"),
    )


def monthly_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership rate of each product per snapshot date over known flags."""
    cat = inputs.catalog(spark, data_dir)
    lines = inputs.profiling_rows(spark, data_dir)
    per_date = lines.groupBy(SPEC.date).agg(
        *[F.count(c).alias(f"k{i}") for i, c in enumerate(cat.products)],
        *[F.avg(F.col(c).cast("double")).alias(f"p{i}") for i, c in enumerate(cat.products)],
    )
    entries = [F.struct(F.lit(i).alias("item_idx"), F.col(f"k{i}").alias("known"), F.col(f"p{i}").alias("prevalence")) for i in range(cat.size)]
    return per_date.select(SPEC.date, F.explode(F.array(*entries)).alias("e")).select(SPEC.date, "e.*")


MISSING_RATE_COLUMNS = SPEC.numeric + SPEC.categorical + SPEC.extra_dates + SPEC.extra_text


def monthly_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per snapshot date for the profile columns that are ever missing."""
    lines = inputs.profiling_rows(spark, data_dir)
    per_date = lines.groupBy(SPEC.date).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in MISSING_RATE_COLUMNS]
    )
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls")) for c in MISSING_RATE_COLUMNS]
    long = per_date.select(SPEC.date, "_rows", F.explode(F.array(*entries)).alias("e")).select(SPEC.date, "_rows", "e.*")
    # One row per column and date: the per-column total is a small window.
    ever = F.sum("nulls").over(Window.partitionBy("column_name"))
    return long.withColumn("_ever", ever).where(F.col("_ever") > 0).select(
        "column_name", SPEC.date, (F.col("nulls") / F.col("_rows")).alias("missing_share")
    )


# ---------------------------------------------------------------- coded columns


NUMERIC_CODES = {"ind_nuevo", "indrel", "tipodom", "ind_actividad_cliente"}


def _code_text(c, dtype):
    """Numbers as whole numbers when integral ('1', '99'), text as is."""
    col = F.col(c)
    if dtype == "double":
        return F.when(col == F.floor(col), F.floor(col).cast("bigint").cast("string")).otherwise(col.cast("string"))
    return col.cast("string")


def domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, missing and unexpected values and the top value of each coded column."""
    lines = inputs.profiling_rows(spark, data_dir)
    domains = inputs.read_table(spark, data_dir, "code_domains").select("column_name", "allowed_value").distinct()
    columns = sorted({r["column_name"] for r in domains.select("column_name").distinct().collect()})
    types = dict(lines.dtypes)
    counts = value_counts(lines, columns, render=_code_text)
    numeric = [c for c in columns if types[c] == "double"]
    # Allowed values in the same text form as the counted values.
    allowed_num = F.col("allowed_value").try_cast("double")
    allowed_text = F.when(
        F.col("column_name").isin(*numeric) if numeric else F.lit(False),
        F.when(allowed_num == F.floor(allowed_num), F.floor(allowed_num).cast("bigint").cast("string")).otherwise(allowed_num.cast("string")),
    ).otherwise(F.col("allowed_value"))
    allowed = domains.select("column_name", allowed_text.alias("value")).distinct().withColumn("_ok", F.lit(True))
    flagged = counts.join(allowed, ["column_name", "value"], "left")
    stats = flagged.groupBy("column_name").agg(
        F.sum("cnt").alias("_rows"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & F.col("_ok").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("unexpected"),
    )
    top = top_by_count(counts)
    return stats.join(top, "column_name").select(
        "column_name", "distinct_values", "missing", "unexpected", "top_value", (F.col("top_count") / F.col("_rows")).alias("top_share")
    )


# ---------------------------------------------------------------- latest profiles


CATEGORY_COLUMNS = SPEC.categorical + SPEC.extra_text


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, missing, rare categories and top value per categorical column of latest profiles."""
    prof = latest_profiles(spark, data_dir)
    counts = value_counts(prof, CATEGORY_COLUMNS)
    nonnull = counts.where(F.col("value").isNotNull())
    totals = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("_profiles"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("missing"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("cnt"))), F.lit(0)).alias("_nonnull"),
    )
    rare = nonnull.join(totals.select("column_name", "_nonnull"), "column_name").groupBy("column_name").agg(
        F.count_if(F.col("cnt") < F.lit(0.001) * F.col("_nonnull")).cast("bigint").alias("rare_categories")
    )
    top = top_by_count(nonnull)
    return (
        totals.join(rare, "column_name", "left")
        .join(top, "column_name", "left")
        .select(
            "column_name",
            "distinct_values",
            "missing",
            (F.lit(100.0) * F.col("missing") / F.col("_profiles")).alias("missing_pct"),
            F.coalesce("rare_categories", F.lit(0)).cast("bigint").alias("rare_categories"),
            "top_value",
            (F.col("top_count") / F.col("_profiles")).alias("top_share"),
        )
    )


def category_top_other(spark: SparkSession, data_dir: str, top_n: int = 12) -> DataFrame:
    """Top values of each categorical column of latest profiles plus one remainder row."""
    prof = latest_profiles(spark, data_dir)
    ranked = ranked_values(value_counts(prof, CATEGORY_COLUMNS))
    total = F.sum("cnt").over(Window.partitionBy("column_name"))
    ranked = ranked.withColumn("_profiles", total)
    head = ranked.where(F.col("position") <= top_n).select("column_name", "position", "value", F.col("cnt").alias("customers"), "_profiles")
    other = (
        ranked.where(F.col("position") > top_n)
        .groupBy("column_name")
        .agg(F.sum("cnt").alias("customers"), F.first("_profiles").alias("_profiles"))
        .select("column_name", F.lit(top_n + 1).alias("position"), F.lit("__other__").alias("value"), "customers", "_profiles")
    )
    out = head.unionByName(other)
    return out.select("column_name", F.col("position").cast("int"), "value", F.col("customers").cast("bigint"), (F.col("customers") / F.col("_profiles")).alias("share"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest acquisition channels and fifteen largest provinces by customers."""
    prof = latest_profiles(spark, data_dir)
    counts = value_counts(prof, ["canal_entrada", "nomprov"]).where(F.col("value").isNotNull())
    ranked = ranked_values(counts).withColumnRenamed("position", "rank")
    limit = F.when(F.col("column_name") == "canal_entrada", 5).otherwise(15)
    return ranked.where(F.col("rank") <= limit).select("column_name", F.col("rank").cast("int"), "value", F.col("cnt").alias("customers"))


def dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province codes with several names and names with several codes, in latest profiles."""
    prof = latest_profiles(spark, data_dir)
    pairs = prof.select("cod_prov", "nomprov").where(F.col("cod_prov").isNotNull() & F.col("nomprov").isNotNull()).distinct()
    codes = pairs.groupBy("cod_prov").count().agg(F.count_if(F.col("count") > 1).cast("bigint").alias("codes_with_several_names"))
    names = pairs.groupBy("nomprov").count().agg(F.count_if(F.col("count") > 1).cast("bigint").alias("names_with_several_codes"))
    return codes.crossJoin(names)


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by signup year, from each customer's latest profile."""
    prof = latest_profiles(spark, data_dir)
    return prof.where(F.col("fecha_alta").isNotNull()).groupBy(F.year("fecha_alta").alias("signup_year")).agg(F.count(F.lit(1)).alias("customers"))


NUMERIC_PROFILE = ("age", "antiguedad", "renta")
SUMMARY_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999)
SUMMARY_NAMES = ("p01", "p05", "p25", "p50", "p75", "p95", "p99", "p999")


def _numeric_long(prof: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in NUMERIC_PROFILE]
    return prof.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.v").where(F.col("v").isNotNull())


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, range and exact percentiles of age, tenure and income over latest profiles."""
    long = _numeric_long(latest_profiles(spark, data_dir))
    q = exact_percentiles(long, "v", SUMMARY_QUANTILES, keys=["column_name"])
    return _moments(long).join(q, "column_name").select(
        "column_name", "count", "mean", "std", "min", *[F.col(f"q_{i}").alias(n) for i, n in enumerate(SUMMARY_NAMES)], "max"
    )


def numeric_summary_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As numeric_summary with Greenwald-Khanna percentiles (rank error below n/accuracy)."""
    long = _numeric_long(latest_profiles(spark, data_dir))
    q = long.groupBy("column_name").agg(F.percentile_approx("v", list(SUMMARY_QUANTILES), accuracy).alias("_q"))
    return _moments(long).join(q, "column_name").select(
        "column_name", "count", "mean", "std", "min", *[F.col("_q")[i].alias(n) for i, n in enumerate(SUMMARY_NAMES)], "max"
    )


def numeric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, implausibly low and implausibly high age, tenure and income over latest profiles."""
    prof = latest_profiles(spark, data_dir)
    p999 = exact_percentiles(prof, "renta", [0.999]).select(F.col("q_0").alias("_p999"))
    # The threshold is a one-row aggregate joined to every profile.
    row = prof.join(F.broadcast(p999), how="left")
    agg = row.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in NUMERIC_PROFILE],
        F.count_if(F.col("age") < 18).alias("l_age"),
        F.count_if(F.col("age") > 100).alias("h_age"),
        F.count_if(F.col("antiguedad") < 0).alias("l_antiguedad"),
        F.count_if(F.col("antiguedad") > 300).alias("h_antiguedad"),
        F.count_if(F.col("renta") <= 0).alias("l_renta"),
        F.count_if(F.col("renta") > F.col("_p999")).alias("h_renta"),
        F.first("_p999").alias("_p999"),
    )
    thresholds = {"age": F.lit(100.0), "antiguedad": F.lit(300.0), "renta": F.col("_p999")}
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"m_{c}").cast("bigint").alias("missing"),
            F.col(f"l_{c}").cast("bigint").alias("low"),
            F.col(f"h_{c}").cast("bigint").alias("high"),
            thresholds[c].cast("double").alias("high_threshold"),
        )
        for c in NUMERIC_PROFILE
    ]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _histograms():
    """(name, value, kept rows, bins) of each histogram."""
    return (
        ("age", F.col("age"), F.col("age").between(18, 100), 40),
        ("antiguedad", F.col("antiguedad"), F.col("antiguedad").between(0, 300), 40),
        ("log10_renta", F.log10(F.col("renta")), F.col("renta") > 0, 45),
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of age, tenure and log10 income over latest profiles; empty bins kept."""
    prof = latest_profiles(spark, data_dir)
    entries = [F.when(keep, F.struct(F.lit(name).alias("column_name"), value.alias("x"), F.lit(bins).alias("bins"))) for name, value, keep, bins in _histograms()]
    long = prof.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    ranges = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.first("bins").alias("bins"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    binned = long.drop("bins").join(F.broadcast(ranges.select("column_name", "lo", "hi", "bins")), "column_name").select(
        "column_name",
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / ((F.col("hi") - F.col("lo")) / F.col("bins"))), F.col("bins") - 1))
        .cast("int")
        .alias("bin_idx"),
    )
    counts = binned.groupBy("column_name", "bin_idx").agg(F.count(F.lit(1)).alias("count"))
    spine = ranges.select("column_name", "lo", "hi", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin_idx"))
    start = F.col("lo") + F.col("bin_idx") * width
    end = F.col("lo") + (F.col("bin_idx") + 1) * width
    return spine.join(counts, ["column_name", "bin_idx"], "left").select(
        "column_name", F.col("bin_idx").cast("int"), start.alias("bin_start"), end.alias("bin_end"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


# ---------------------------------------------------------------- final month


def portfolio_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the number of products held by complete final-month customers."""
    cat = inputs.catalog(spark, data_dir)
    fin = final_month(inputs.latest_month(spark, data_dir), SPEC)
    complete = F.lit(True)
    for c in cat.products:
        complete = complete & F.col(c).isNotNull()
    n = sum((F.col(c).cast("int") for c in cat.products[1:]), F.col(cat.products[0]).cast("int"))
    rows = fin.select(complete.alias("_complete"), n.alias("n_products"))
    totals = rows.agg(F.count(F.lit(1)).alias("_all"), F.count_if("_complete").alias("_complete_rows"))
    dist = rows.where("_complete").groupBy("n_products").agg(F.count(F.lit(1)).alias("customers"))
    return dist.crossJoin(totals).select(
        F.col("n_products").cast("int"),
        "customers",
        (F.col("customers") / F.col("_complete_rows")).alias("share"),
        (F.col("_complete_rows") / F.col("_all")).alias("complete_share"),
    )


def coownership_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of owner sets for every ordered pair of products (complete final month)."""
    cat = inputs.catalog(spark, data_dir)
    fin = complete_rows(final_month(inputs.latest_month(spark, data_dir), SPEC), SPEC)
    # Each portfolio as a bit mask; identical portfolios are counted together first.
    mask = sum((F.col(c).cast("long") * F.lit(1 << i) for i, c in enumerate(cat.products[1:], start=1)), F.col(cat.products[0]).cast("long"))
    portfolios = fin.groupBy(mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    idx = F.sequence(F.lit(0), F.lit(cat.size - 1))
    held = F.filter(idx, lambda i: F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0)
    owned = portfolios.select("n", held.alias("held"))
    singles = owned.select("n", F.explode("held").alias("a")).groupBy("a").agg(F.sum("n").alias("owners"))
    both = owned.select("n", F.explode("held").alias("a"), "held").select("n", "a", F.explode("held").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("both"))
    grid = spark.range(cat.size).select(F.col("id").cast("int").alias("a")).crossJoin(spark.range(cat.size).select(F.col("id").cast("int").alias("b")))
    sa = singles.select(F.col("a").cast("int").alias("a"), F.col("owners").alias("na"))
    sb = singles.select(F.col("a").cast("int").alias("b"), F.col("owners").alias("nb"))
    out = (
        grid.join(both.select(F.col("a").cast("int"), F.col("b").cast("int"), "both"), ["a", "b"], "left")
        .join(sa, "a", "left")
        .join(sb, "b", "left")
        .select("a", "b", F.coalesce("both", F.lit(0)).alias("both"), F.coalesce("na", F.lit(0)).alias("na"), F.coalesce("nb", F.lit(0)).alias("nb"))
    )
    either = F.col("na") + F.col("nb") - F.col("both")
    return out.select(
        F.col("a").alias("item_a"),
        F.col("b").alias("item_b"),
        F.col("both").cast("bigint"),
        either.cast("bigint").alias("either"),
        F.when(either == 0, F.lit(0.0)).otherwise(F.col("both") / either).alias("jaccard"),
    )

