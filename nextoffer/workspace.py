"""Session helpers: where jobs write intermediate and output tables.

Jobs that materialise a table (the panel, training pairs, model tables,
stream checkpoints) write under the session's shared checkpoint directory
(``spark.checkpoint.dir``), which on a cluster must be a shared filesystem.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, creating one locally if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="nextoffer-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else root


def run_dir(spark: SparkSession, name: str) -> str:
    """Full URI of a fresh folder for one run of a job, under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """A folder that keeps its name from run to run, for tables that a later run goes on with or replaces.

    Each combination of inputs has a folder of its own.
    """
    checkpoint_root(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    mark = f"-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]}" if inputs else ""
    return f"{root.rstrip('/')}/tables/{name}{mark}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    """Give a setting of the session another value while the block runs."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def compilable_stages(spark: SparkSession):
    """Write wide text-cleaning projections as many small methods while the block runs.

    The JVM never compiles a method beyond 8000 bytes of code, which the one method that Spark
    makes of such a stage exceeds; it then runs interpreted, several times slower.
    """
    return session_setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
