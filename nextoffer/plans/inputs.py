"""Shared inputs of the jobs: reading the tables of one data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
The helpers here only build lazy plans; nothing is read until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators.temporal import training_pairs
from nextoffer.plans.staging import staged_latest_month, staged_lines, staged_panel
from nextoffer.sources.snapshots import Catalog, load_catalog, read_snapshot_extract
from nextoffer.spec import DEFAULT_SPEC, PanelSpec
from nextoffer.workspace import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_snapshots(spark: SparkSession, folder: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The raw text lines."""
    return read_snapshot_extract(spark, table_path(folder, "customer_snapshots"), spec)


def profiling_rows(spark: SparkSession, folder: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Cleaned lines with a valid key and date, repeated lines kept (staged once per extract)."""
    return staged_lines(spark, table_path(folder, "customer_snapshots"), spec)


def panel(spark: SparkSession, folder: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The de-duplicated panel: one row per customer and date (staged once per extract)."""
    return staged_panel(spark, table_path(folder, "customer_snapshots"), spec)


def latest_month(spark: SparkSession, folder: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The panel's rows of its latest month."""
    return staged_latest_month(spark, table_path(folder, "customer_snapshots"), spec)


def catalog(spark: SparkSession, folder: str, spec: PanelSpec = DEFAULT_SPEC) -> Catalog:
    return load_catalog(spark, table_path(folder, "products"), spec)


def pairs(spark: SparkSession, folder: str, spec: PanelSpec = DEFAULT_SPEC) -> tuple[DataFrame, Catalog]:
    """Training and validation pairs of the panel, with month-t columns."""
    cat = catalog(spark, folder, spec)
    return training_pairs(panel(spark, folder, spec), cat.products, spec), cat
