"""Ingest, labelling and popularity-baseline jobs.

Each public function with the signature ``(spark, data_dir)`` runs one job over
the tables of a data folder and returns its result as a DataFrame.  Jobs that
publish a table write it under a fresh run folder of the session's shared
checkpoint directory and return the table read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.functions.cleaning import date_value
from nextoffer.functions.ranking import recommendation_list
from nextoffer.operators.evaluation import evaluate_ranking, ranking_metrics
from nextoffer.operators.panel import clean_lines, final_month, flags_array, latest_of_stored_lines, snapshot_panel
from nextoffer.operators.popularity import popularity_model, prior_table, with_prior_scores
from nextoffer.operators.temporal import require_both_splits, training_pairs
from nextoffer.plans import inputs
from nextoffer.sources.snapshots import read_csv_extract
from nextoffer.sources.store import StoredTable, replace_table
from nextoffer.spec import DEFAULT_SPEC, PanelSpec
from nextoffer.workspace import compilable_stages, lasting_dir, run_dir

# ---------------------------------------------------------------- ingest


def date_key(spec: PanelSpec = DEFAULT_SPEC):
    """The stored panel's parts: one for each snapshot date."""
    return F.date_format(spec.date, "yyyy-MM-dd")


def store_panel(panel: DataFrame, panel_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Store a panel in place of an earlier one at the same path, which stays if no row survived cleaning."""
    stored = StoredTable(panel.sparkSession, panel_path)
    try:
        with compilable_stages(panel.sparkSession):
            stored.replace(panel.select(*spec.panel_columns), date_key(spec), parts="*")
    except ValueError:
        raise ValueError("no snapshot row survived cleaning") from None
    return stored.read().select(*spec.panel_columns)


def run_ingest(raw: DataFrame, panel_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean raw lines, keep the last one per customer and date, and store the panel."""
    return store_panel(snapshot_panel(raw, spec), panel_path, spec)


def run_csv_ingest(spark: SparkSession, csv_path: str, panel_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """As :func:`run_ingest` for an extract delivered as CSV files.

    The cleaned lines are written once, so that text is parsed once and a line's position can't
    differ between finding the last line and taking it.
    """
    folder = run_dir(spark, "csv-lines")
    with compilable_stages(spark):
        clean_lines(read_csv_extract(spark, csv_path, spec), spec).write.parquet(f"{folder}/lines")
    latest = latest_of_stored_lines(spark.read.parquet(f"{folder}/lines"), f"{folder}/repeated", spec)
    return store_panel(latest, panel_path, spec)


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel of the folder's snapshot extract, written and read back."""
    return run_ingest(inputs.raw_snapshots(spark, data_dir), lasting_dir(spark, "panel", data_dir))


def backfill_dates(raw: DataFrame, panel_path: str, dates, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Reload chosen snapshot dates (yyyy-mm-dd) from raw lines into a stored panel.

    Each chosen date is replaced as a whole by what :func:`run_ingest` gives for it; all others,
    also of the same months, keep their files.  Lines of other dates are left out before anything
    else is parsed.  Fails, leaving the panel as it is, when no line has a chosen date.
    """
    dates = sorted({str(d) for d in dates})
    chosen = raw.where(date_value(spec.date).isin([date.fromisoformat(d) for d in dates]))
    stored = StoredTable(raw.sparkSession, panel_path)
    try:
        with compilable_stages(raw.sparkSession):
            stored.replace(snapshot_panel(chosen, spec), date_key(spec), parts=dates)
    except ValueError:
        raise ValueError(f"the extract has no valid line dated {', '.join(dates)}") from None
    return stored.read().select(*spec.panel_columns)


# ---------------------------------------------------------------- pairs


def build_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent complete customer months with acquisition targets, written and read back."""
    pairs, _ = inputs.pairs(spark, data_dir)
    out = run_dir(spark, "pairs") + "/pairs"
    pairs.drop("owned").write.mode("overwrite").partitionBy("split").parquet(out)
    written = spark.read.parquet(out)
    require_both_splits(written)
    return written.select("ncodpers", "period", "split", "targets", "n_added")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, customers, month range, additions and purchase share per split."""
    pairs, _ = inputs.pairs(spark, data_dir)
    return pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("ncodpers").alias("customers"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.sum("n_added").cast("bigint").alias("additions"),
        F.avg((F.col("n_added") > 0).cast("double")).alias("purchase_share"),
    )


def target_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisitions and rates per product in train and validation pairs."""
    pairs, cat = inputs.pairs(spark, data_dir)
    m = popularity_model(pairs, cat.size, group_cols=["split"])
    t = prior_table(m.where(F.col("split") == "train"), cat.products).select(
        "item_idx", "product", F.col("events").alias("train_events"), (F.col("events") / F.col("pairs")).alias("train_rate")
    )
    v = prior_table(m.where(F.col("split") == "validation"), cat.products).select(
        "item_idx", F.col("events").alias("validation_events"), (F.col("events") / F.col("pairs")).alias("validation_rate")
    )
    return t.join(v, "item_idx", "full").select(
        "item_idx", "product", "train_events", "train_rate", "validation_events", "validation_rate"
    )


# ---------------------------------------------------------------- popularity


def popularity_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoothed acquisition rate per product over training pairs."""
    pairs, cat = inputs.pairs(spark, data_dir)
    return prior_table(popularity_model(pairs.where(F.col("split") == "train"), cat.size), cat.products)


def popularity_holdout_scores(pairs: DataFrame, n_items: int) -> DataFrame:
    """Validation pairs scored by the prior fitted on train pairs."""
    model = popularity_model(pairs.where(F.col("split") == "train"), n_items)
    return with_prior_scores(pairs.where(F.col("split") == "validation"), model)


def evaluate_popularity_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-7 metrics of the popularity baseline on validation pairs."""
    pairs, cat = inputs.pairs(spark, data_dir)
    scored = popularity_holdout_scores(pairs, cat.size).withColumn("experiment", F.lit("popularity"))
    return evaluate_ranking(scored, ["experiment"], cat.size, k=7).select(*METRIC_COLUMNS)


METRIC_COLUMNS = ["experiment", "rows", "map_at_7", "precision_at_7", "recall_at_7", "coverage_at_7", "purchase_rate", "macro_pr_auc"]


def popularity_by_segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@7 of a per-segment popularity ranking, per validation segment and overall."""
    pairs, cat = inputs.pairs(spark, data_dir)
    seg = F.coalesce(F.col("segmento"), F.lit("missing"))
    pairs = pairs.withColumn("segment", seg)
    model = popularity_model(pairs.where(F.col("split") == "train"), cat.size, group_cols=["segment"])
    valid = pairs.where(F.col("split") == "validation")
    # One prior row per segment.  Adaptive execution broadcasts it when its measured size is under the
    # broadcast threshold (the usual case: a handful of segments) and otherwise shuffles both sides.
    scored = valid.join(model.select("segment", F.col("prior").alias("scores")), "segment", "left")
    default = F.array_repeat(F.lit(0.5), cat.size)
    scored = scored.withColumn("scores", F.coalesce("scores", default))
    per_seg = ranking_metrics(scored, ["segment"], cat.size).select("segment", "rows", "map_at_7")
    overall = ranking_metrics(scored.withColumn("segment", F.lit("__all__")), ["segment"], cat.size).select("segment", "rows", "map_at_7")
    return per_seg.unionByName(overall)


# ---------------------------------------------------------------- recommend


def recommend_for_final_month(
    panel: DataFrame, items, spec: PanelSpec = DEFAULT_SPEC, k: int = 7, latest: DataFrame | None = None
) -> DataFrame:
    """(ncodpers, rank, product, score) for every customer on the latest date.

    Scores are the prior over all pairs (both splits); owned products are left
    out and a null flag counts as not owned.  ``latest`` may give the panel's
    latest month where that can be read without the others.
    """
    pairs = training_pairs(panel, items, spec)
    model = popularity_model(pairs, len(items))
    names = F.array(*[F.lit(p) for p in items])
    rows = final_month(panel if latest is None else latest, spec).select(spec.entity, flags_array(spec, items).alias("owned"))
    rec = with_prior_scores(rows, model).select(spec.entity, F.explode(recommendation_list("scores", "owned", names, k)).alias("r"))
    return rec.select(spec.entity, F.col("r.rank").alias("rank"), F.col("r.product").alias("product"), F.col("r.score").alias("score"))


def recommend_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven most popular unowned products for every customer on the latest date, written and read back."""
    return replace_table(recommend_next_month_plan(spark, data_dir), lasting_dir(spark, "recommendations", data_dir))


def recommend_next_month_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same recommendations as a lazy plan, without writing a table."""
    cat = inputs.catalog(spark, data_dir)
    return recommend_for_final_month(inputs.panel(spark, data_dir), cat.products, latest=inputs.latest_month(spark, data_dir))
