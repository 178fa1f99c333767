"""Stage the cleaned snapshot lines and the panel once per input extract.

Profiling, labelling and modelling jobs all start from the same two tables:
the cleaned lines (every line with a valid key and date, repeated lines kept)
and the de-duplicated panel.  Cleaning parses 48 text columns per line, so it
runs once per extract: both tables are written as Parquet under the session's
shared checkpoint directory and later jobs read the typed columns, where
filters on flags and dates become Parquet pushdown filters instead of being
re-evaluated on raw text.  The panel is made when a job first asks for it.

A staged copy is reused only within the same Spark application and only while
the extract's files are unchanged (same paths, sizes and modification times).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.operators.panel import clean_lines, latest_of_stored_lines
from nextoffer.sources.snapshots import read_snapshot_extract
from nextoffer.spec import DEFAULT_SPEC, PanelSpec
from nextoffer.workspace import compilable_stages, run_dir

MONTH = "snapshot_month"
_LOCK = threading.RLock()
_LINES: dict[tuple, str] = {}
_PANELS: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Paths, sizes and modification times of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def write_by_month(panel: DataFrame, path: str, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Write the panel partitioned by snapshot month, replacing any earlier output.

    Rebalancing brings a month's rows together and splits a large month by size, so
    that a month has a few full files instead of one from every task.
    """
    by_month = panel.withColumn(MONTH, F.date_format(spec.date, "yyyy-MM")).hint("rebalance", F.col(MONTH))
    by_month.write.mode("overwrite").partitionBy(MONTH).parquet(path)


def staging_key(spark: SparkSession, extract_path: str, spec: PanelSpec = DEFAULT_SPEC) -> tuple:
    """What a table derived from an extract depends on: this application and the extract's files."""
    return (spark.sparkContext.applicationId, extract_path, spec, _fingerprint(spark, extract_path))


def stage_lines(spark: SparkSession, extract_path: str, spec: PanelSpec = DEFAULT_SPEC) -> str:
    """Write the cleaned lines of an extract (or find this application's copy); returns their folder."""
    key = staging_key(spark, extract_path, spec)
    with _LOCK:
        if key not in _LINES:
            path = f"{run_dir(spark, 'staged-snapshots')}/lines"
            with compilable_stages(spark):
                clean_lines(read_snapshot_extract(spark, extract_path, spec), spec, extras=True).write.parquet(path)
            _LINES[key] = path
        return _LINES[key]


def panel_of_lines(spark: SparkSession, extract_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The panel taken from the cleaned lines, for jobs that write it themselves."""
    lines = spark.read.parquet(stage_lines(spark, extract_path, spec))
    return latest_of_stored_lines(lines, f"{run_dir(spark, 'repeated-lines')}/last", spec).select(*spec.panel_columns)


def stage_panel(spark: SparkSession, extract_path: str, spec: PanelSpec = DEFAULT_SPEC) -> str:
    """Write the panel of an extract (or find this application's copy); returns its folder."""
    key = staging_key(spark, extract_path, spec)
    with _LOCK:
        if key not in _PANELS:
            path = f"{run_dir(spark, 'staged-panel')}/panel"
            write_by_month(panel_of_lines(spark, extract_path, spec), path, spec)
            _PANELS[key] = path
        return _PANELS[key]


def staged_lines(spark: SparkSession, extract_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Cleaned lines (profiling rows) with the order column and profiled-only columns."""
    return spark.read.parquet(stage_lines(spark, extract_path, spec))


def staged_panel(spark: SparkSession, extract_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The de-duplicated panel (45 columns)."""
    return spark.read.parquet(stage_panel(spark, extract_path, spec)).select(*spec.panel_columns)


def staged_latest_month(spark: SparkSession, extract_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The panel's rows of its latest month; the scan opens no other month's files."""
    panel = spark.read.parquet(stage_panel(spark, extract_path, spec))
    last = panel.agg(F.max(MONTH)).first()[0]
    return panel.where(F.col(MONTH) == F.lit(last)).select(*spec.panel_columns)
