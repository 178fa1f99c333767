"""Streaming request scoring with the same output as the batch job.

The model is fitted when the job first starts, and reloaded and checked at
every start.  Each micro-batch of request bodies is parsed, validated and scored
as in the batch job, and its responses, quarantined items and failed bodies are
written under the micro-batch id, replacing whatever an interrupted attempt of
the same micro-batch left behind.  Restarting from the checkpoint therefore
neither loses nor duplicates a body, and a body that arrives late is scored like
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.operators import requests as rq
from nextoffer.plans import inputs
from nextoffer.plans.scoring_jobs import load_popularity_model, request_items, save_popularity_model, score_items
from nextoffer.streaming.common import exists, run_to_end, stream_source
from nextoffer.workspace import run_dir, table_path


def score_batch(batch: DataFrame, batch_id: int, model: DataFrame, catalog, out_dir: str) -> None:
    env = rq.envelopes(batch)
    v = request_items(env).withColumn("errors", rq.error_codes(catalog.products))
    part = f"batch={batch_id}"
    score_items(v.where(F.size("errors") == 0), model).write.mode("overwrite").parquet(f"{out_dir}/responses/{part}")
    v.where(F.size("errors") > 0).select("req_id", "item_pos", "received_at", "errors").write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}")
    rq.failed_bodies(env).select("req_id", "received_at", "envelope", "batch_size", "batch_error").write.mode("overwrite").parquet(
        f"{out_dir}/failed_bodies/{part}"
    )


def run_score_stream(spark: SparkSession, data_dir: str, source_path: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Score every available request body; return all responses written so far."""
    cat = inputs.catalog(spark, data_dir)
    model_path = f"{out_dir}/model"
    if not exists(spark, f"{model_path}/_SUCCESS"):  # a restart goes on with the same model
        save_popularity_model(spark, data_dir, model_path)
    model = load_popularity_model(spark, model_path, cat)
    src = stream_source(spark, source_path, max_files)
    query = (
        src.writeStream.foreachBatch(lambda df, bid: score_batch(df, bid, model, cat, out_dir))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{out_dir}/responses").select("req_id", "item_pos", "customer_id", "model_version", "recommendations")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses of the streaming scorer over the folder's request bodies."""
    out = run_dir(spark, "score-stream")
    return run_score_stream(spark, data_dir, table_path(data_dir, "score_requests"), out)
