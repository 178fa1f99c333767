"""Jobs over the panel's history: features of earlier months, stored profiles of requests, running summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.operators import history
from nextoffer.operators import requests as rq
from nextoffer.operators.summaries import running_profile, summarise_months
from nextoffer.plans import inputs
from nextoffer.plans.popularity_jobs import store_panel
from nextoffer.plans.scoring_jobs import validated_items
from nextoffer.plans.staging import panel_of_lines, staging_key
from nextoffer.sources.store import StoredTable
from nextoffer.spec import DEFAULT_SPEC
from nextoffer.workspace import lasting_dir, run_dir, table_path

SPEC = DEFAULT_SPEC
PROFILED = ("age", "antiguedad", "renta")
QUANTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99, "p999": 0.999}


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how often each customer has held, bought or changed each product, up to each month."""
    return history.history_features(inputs.panel(spark, data_dir), inputs.catalog(spark, data_dir).products, SPEC)


def match_requests_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's customer as stored on its date, and where the request disagrees.

    The parsed requests are written first, as both finding the snapshots and comparing read them.
    """
    products = inputs.catalog(spark, data_dir).products
    valid = validated_items(spark, data_dir).where(F.size("errors") == 0)
    path = f"{run_dir(spark, 'request-profiles')}/requests"
    rq.panel_rows(valid, products, SPEC, keep=["req_id", "item_pos"]).where(F.col(SPEC.entity).isNotNull()).write.parquet(path)
    return history.compare_with_stored(spark.read.parquet(path), inputs.panel(spark, data_dir), ["req_id", "item_pos"], SPEC)


def refresh_profile(spark: SparkSession, panel_path: str, profile_path: str, columns=PROFILED) -> list[str]:
    """Summarise the months of a stored panel that are new or were replaced since; returns them (yyyy-mm).

    Other months are not read.  A month's summary replaces its earlier one.
    """
    versions: dict[str, list[str]] = {}
    for day, folder in sorted(StoredTable(spark, panel_path).parts().items()):
        versions.setdefault(day[:7], []).append(folder)
    marks = {month: " ".join(folders) for month, folders in versions.items()}
    stored = StoredTable(spark, profile_path)
    held = stored.read()
    known = {r["source"] for r in held.select("source").distinct().collect()} if held else set()
    changed = sorted(m for m, mark in marks.items() if mark not in known)
    if changed:
        rows = spark.read.parquet(*[folder for m in changed for folder in versions[m]])
        month = F.date_format("month", "yyyy-MM")
        source = F.create_map(*[F.lit(x) for m in changed for x in (m, marks[m])])[month]
        stored.replace(summarise_months(rows, columns, SPEC).withColumn("source", source), month)
    return changed


def update_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and percentiles of the panel as of each month, kept current by monthly summaries.

    The panel is stored once per extract; a repeated call finds all its months summarised.
    """
    extract_path = table_path(data_dir, "customer_snapshots")
    _, *extract = staging_key(spark, extract_path, SPEC)
    panel_path, profile_path = (lasting_dir(spark, name, *map(str, extract)) for name in ("profiled-panel", "panel-profile"))
    if not StoredTable(spark, panel_path).parts():
        store_panel(panel_of_lines(spark, extract_path, SPEC), panel_path, SPEC)
    refresh_profile(spark, panel_path, profile_path)
    return running_profile(StoredTable(spark, profile_path).read(), QUANTILES)
