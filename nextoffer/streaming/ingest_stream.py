"""Streaming snapshot ingest: upsert each (customer, date) so the panel holds the latest line.

Every micro-batch is cleaned like the batch ingest, reduced to its own latest
line per key, and merged into the stored panel with the line of larger
``line_no`` winning.  Only the months that the batch touches are written anew,
beside the old ones, and take their place all at once: a crash midway loses
nothing.  The merge is idempotent, so a micro-batch replayed after a restart
from the checkpoint changes nothing; a smaller ``line_no`` never replaces a
larger one whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.operators.panel import clean_lines, dedup_latest_line, latest_of_stored_lines
from nextoffer.sources.snapshots import require_columns
from nextoffer.spec import DEFAULT_SPEC, PanelSpec
from nextoffer.sources.store import StoredTable
from nextoffer.streaming.common import run_to_end, stream_source
from nextoffer.workspace import compilable_stages, run_dir, table_path


def merge_batch(spark: SparkSession, batch: DataFrame, panel_path: str, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Merge one micro-batch of raw lines into the stored panel.

    The cleaned lines are written once, as finding the months, the last lines and their rows all read them.
    """
    folder = run_dir(spark, "stream-lines")
    with compilable_stages(batch.sparkSession):
        clean_lines(require_columns(batch, (spec.order,) + spec.raw_columns), spec).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    month = F.date_format(spec.date, "yyyy-MM")
    months = [r[0] for r in lines.select(spec.date).distinct().select(month).distinct().collect()]
    if not months:
        return
    latest = latest_of_stored_lines(lines, f"{folder}/repeated", spec).select(spec.order, *spec.panel_columns)
    panel = StoredTable(spark, panel_path)
    stored = panel.read(months)
    if stored is not None:
        # A replayed micro-batch brings lines that are stored already: each line counts once.
        latest = dedup_latest_line(stored.unionByName(latest), spec).dropDuplicates([spec.entity, spec.date, spec.order])
    panel.replace(latest, month)


def run_ingest_stream(spark: SparkSession, source_path: str, panel_path: str, checkpoint: str, max_files: int | None = None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Process every available file of the extract, then return the stored panel."""
    src = stream_source(spark, source_path, max_files)
    query = (
        src.writeStream.foreachBatch(lambda df, _id: merge_batch(spark, df, panel_path, spec))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return StoredTable(spark, panel_path).read().select(*spec.panel_columns)


def ingest_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel built by streaming the extract (same rows and values as the batch ingest)."""
    out = run_dir(spark, "panel-stream")
    return run_ingest_stream(spark, table_path(data_dir, "customer_snapshots"), f"{out}/panel", f"{out}/checkpoint")
