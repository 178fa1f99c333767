"""A key for each row of a table whose doc_id may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.workspace import checkpoint_root


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each row as `doc`, which holds all its columns, with a `key` of its own.

    The key is doc_id if that is filled and unique. Otherwise rows are numbered as they are read,
    and the numbered rows are written once, so that a repeated task can't number them anew.
    """
    doc_id = F.col("doc_id").cast("long")
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    if docs.groupBy(doc_id.alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.select(doc_id.alias("key"), doc)
    checkpoint_root(docs.sparkSession)
    return docs.select(F.monotonically_increasing_id().alias("key"), doc).checkpoint()
