"""Continuous alerting over the request and prediction logs read as streams.

A row is late when it was shipped more than ten minutes after its event time, in whatever order
files arrive.  Late rows are counted per table and excluded from every rule.  A call shipped again
counts once: each micro-batch stores the ids it has counted by hour of event time, and looks only
into the hours that its own rows touch.  What is left adds five-minute partial aggregates to a
small step table.

When a run has read all files there are, the alert state machine goes over the summed steps (one
row per five minutes) and appends the state changes that are settled: files that come later were
shipped later, so their on-time rows can't have an event time before (latest shipping time - 10
minutes), where the log that lags behind the other decides.  The remaining evaluation times are
written once the caller declares the logs closed.

Every file a micro-batch writes is named by its batch id and replaced on replay, and changes
already written are never written again, so a stop and restart from the checkpoint neither loses
nor repeats a state change.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.operators import monitoring as mon
from nextoffer.plans import monitoring_jobs as mj
from nextoffer.streaming.common import exists, run_to_end, stream_source
from nextoffer.workspace import run_dir, table_path

LATENESS = timedelta(minutes=10)
API, PREDICTIONS = "api_requests", "prediction_log"
#: Columns of either log that the rules need.
RULE_COLUMNS = {"event_id": "long", "item_pos": "int", "ts": "timestamp", "logged_at": "timestamp", "status_code": "int", "endpoint": "string", "duration_s": "double", "age": "int"}
TRANSITIONS_SCHEMA = "rule string, ts timestamp, state string"


def _late():
    """Shipped more than ten minutes after the event."""
    return F.col("logged_at") > F.col("ts") + F.expr("INTERVAL 10 MINUTES")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    if not exists(spark, path):
        return None
    return spark.read.parquet(path)


def _summed_steps(steps: DataFrame) -> DataFrame:
    n_lat, n_age = len(mon.LATENCY_BOUNDS) + 1, len(mon.AGE_BOUNDS) + 1
    return steps.groupBy("w").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.sum("predict_requests").alias("predict_requests"),
        F.sum("profiles").alias("profiles"),
        mj._sum_arrays("lat_cum", n_lat).alias("lat_cum"),
        mj._sum_arrays("age_cum", n_age).alias("age_cum"),
    )


def emit_transitions(spark: SparkSession, out_dir: str, tag: str, closed: bool) -> None:
    """Append the state changes that are settled and not yet written; all are if the logs are closed."""
    steps, bounds = _read(spark, f"{out_dir}/steps"), _read(spark, f"{out_dir}/bounds")
    if steps is None or bounds is None:
        return
    logs = bounds.groupBy("src").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("shipped").alias("shipped"))
    b = logs.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.min("shipped").alias("shipped"), F.count("*").alias("logs")).first()
    if not b["logs"] or not closed and b["logs"] < 2:
        return
    changes = mj.alert_transitions(mj.alert_conditions(_summed_steps(steps), b["lo"], b["hi"]))
    if not closed:
        changes = changes.where(F.col("ts") <= F.lit(b["shipped"] - LATENESS))
    written = _read(spark, f"{out_dir}/transitions")
    if written is not None:
        changes = changes.join(written.select("rule", "ts"), ["rule", "ts"], "left_anti")
    changes.write.mode("overwrite").parquet(f"{out_dir}/transitions/part={tag}")


def _not_counted_yet(spark: SparkSession, rows: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """On-time rows whose call no earlier micro-batch has counted, once each; stores their ids."""
    rows = rows.withColumn("hour", F.floor(F.unix_seconds("ts") / 3_600)).dropDuplicates(["src", "event_id", "item_pos"])
    counted = _read(spark, f"{out_dir}/counted")
    if counted is not None:
        hours = [r["hour"] for r in rows.select("hour").distinct().collect()]
        earlier = counted.where((F.col("batch") < batch_id) & F.col("hour").isin(hours)).select("src", "event_id", "item_pos")
        rows = rows.join(earlier, ["src", "event_id", "item_pos"], "left_anti")
    rows = rows.persist()
    rows.select("src", "event_id", "item_pos", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{out_dir}/counted/batch={batch_id}")
    return rows


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Count rows and late rows, add step aggregates and event-time bounds."""
    part = f"batch={batch_id}"
    late = F.coalesce(_late(), F.lit(False))
    batch.groupBy("src").agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(late).alias("late_rows")).write.mode("overwrite").parquet(f"{out_dir}/late_counts/{part}")
    kept = _not_counted_yet(spark, batch.where(~late), batch_id, out_dir)
    try:
        steps = mj.step_aggregates(kept.where(F.col("src") == API), kept.where(F.col("src") == PREDICTIONS))
        steps.write.mode("overwrite").parquet(f"{out_dir}/steps/{part}")
        kept.groupBy("src").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.max("logged_at").alias("shipped")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/bounds/{part}")
    finally:
        kept.unpersist()


def _log_rows(log: DataFrame, name: str) -> DataFrame:
    """A log's rows with the columns that the rules need."""
    columns = [F.col(c) if c in log.columns else F.lit(None).cast(t).alias(c) for c, t in RULE_COLUMNS.items()]
    return log.select(F.lit(name).alias("src"), *columns)


def run_alert_stream(
    spark: SparkSession, api_path: str, pred_path: str, out_dir: str, max_files: int | None = None, closed: bool = False
) -> DataFrame:
    """Run the alert rules over what both logs hold now; return every state change written.

    Run again with the same ``out_dir`` to go on where the last run stopped.  ``closed`` says
    that neither log will grow any more, so that the last evaluation times are written too.
    """
    api = stream_source(spark, api_path, max_files).withColumn("endpoint", mon.endpoint(F.col("path")))
    pred = stream_source(spark, pred_path, max_files)
    rows = _log_rows(api, API).unionByName(_log_rows(pred, PREDICTIONS)).fillna(0, ["item_pos"])

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process_batch(spark, batch, batch_id, out_dir)
        finally:
            batch.unpersist()

    query = rows.writeStream.foreachBatch(each).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()
    run_to_end(query)
    emit_transitions(spark, out_dir, uuid.uuid4().hex, closed)
    written = _read(spark, f"{out_dir}/transitions")
    if written is None:
        return spark.createDataFrame([], TRANSITIONS_SCHEMA)
    return written.select("rule", "ts", "state")


def late_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows and late rows per table over all micro-batches; a log without rows has zeros."""
    found = spark.read.parquet(f"{out_dir}/late_counts").groupBy("src").agg(F.sum("total_rows").alias("total_rows"), F.sum("late_rows").alias("late_rows"))
    names = spark.createDataFrame([(API,), (PREDICTIONS,)], "src string")
    return names.join(found, "src", "left").fillna(0).select(F.col("src").alias("table_name"), "total_rows", "late_rows")


def late_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each service log, and those that the alert stream excludes as late."""
    out = run_dir(spark, "late-rows")
    run_alert_stream(spark, table_path(data_dir, "api_requests"), table_path(data_dir, "prediction_log"), out)
    return late_counts(spark, out)


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert state changes of the streaming rules over the folder's logs."""
    out = run_dir(spark, "alert-stream")
    return run_alert_stream(spark, table_path(data_dir, "api_requests"), table_path(data_dir, "prediction_log"), out, closed=True)
