"""Building blocks for column profiles: long value counts and top values.

Profiles unpivot the wanted columns into (column_name, value) rows and count
them with one grouped aggregate; map-side partial aggregation collapses a
value that fills a third of all rows into one row per task before the
shuffle.  Top values are picked with ``min_by`` over an ordering struct, so
no per-column sort of all distinct values is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(c: Column, dtype: str) -> Column:
    """Render a cleaned value as text: dates yyyy-mm-dd, doubles 1.0, integers 0."""
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def long_values(df: DataFrame, columns, render=None) -> DataFrame:
    """(column_name, value) rows for the listed columns, values as text."""
    types = dict(df.dtypes)
    render = render or (lambda c, t: as_text(F.col(c), t))
    entries = [F.struct(F.lit(c).alias("column_name"), render(c, types[c]).alias("value")) for c in columns]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.value")


def value_counts(df: DataFrame, columns, render=None) -> DataFrame:
    """(column_name, value, cnt) with null as a value of its own."""
    return long_values(df, columns, render).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def top_by_count(counts: DataFrame, keys=("column_name",), include_null: bool = True) -> DataFrame:
    """Per key: the most frequent value (ties: value ascending, null last) and its count."""
    c = counts if include_null else counts.where(F.col("value").isNotNull())
    order = F.struct((-F.col("cnt")).alias("neg"), F.col("value").isNull().alias("is_null"), F.col("value").alias("v"))
    return c.groupBy(*keys).agg(
        F.min_by(F.col("value"), order).alias("top_value"),
        F.min_by(F.col("cnt"), order).alias("top_count"),
    )


def ranked_values(counts: DataFrame, keys=("column_name",)) -> DataFrame:
    """Add ``position`` (1-based): count descending, value ascending, null last."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.desc("cnt"), F.asc_nulls_last("value"))
    return counts.withColumn("position", F.row_number().over(w))
