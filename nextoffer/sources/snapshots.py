"""Readers for the raw snapshot extract and the product catalog."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextoffer.spec import DEFAULT_SPEC, PanelSpec


def raw_text_schema(spec: PanelSpec = DEFAULT_SPEC) -> T.StructType:
    """The fixed text schema of the extract: an order column and 48 text columns."""
    fields = [T.StructField(spec.order, T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in spec.raw_columns]
    return T.StructType(fields)


def read_snapshot_extract(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Read the raw monthly extract as text columns plus its line order.

    Parquet input keeps its own ``line_no``; a path that ends in .csv or .csv.gz is read by
    :func:`read_csv_extract`.
    """
    if path.endswith((".csv", ".csv.gz")):
        return read_csv_extract(spark, path, spec)
    return require_columns(spark.read.parquet(path), (spec.order,) + spec.raw_columns)


def read_csv_extract(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Read an extract delivered as CSV files with headers: one file, a folder or a pattern.

    The order column holds a line's position: the place of its file among all files by name, then
    its place in the file.  An order column in the files is ignored, as are all other extra columns;
    the order of columns may differ from file to file, and values may hold line breaks within
    quotes (quotes inside are doubled).  A file is read by one task, so large deliveries should come in many files.
    """
    heads = _csv_headers(spark, path)
    if not heads:
        raise ValueError(f"no CSV file with a header at {path}")
    by_header: dict[str, list[str]] = {}
    for file, header in heads:
        by_header.setdefault(header, []).append(file)
    numbers = spark.createDataFrame([(file, i) for i, (file, _) in enumerate(heads)], "_file string, _number long")
    parts = []
    for header, files in by_header.items():
        names = next(csv.reader([header]))
        lines = _csv_lines(spark, names, [unquote(f) for f in files])
        try:
            lines = require_columns(lines, (*spec.raw_columns, "_file", "_line"))
        except ValueError as missing:
            raise ValueError(f"{unquote(files[0])}: {missing}") from None
        parts.append(lines)
    lines = reduce(DataFrame.unionByName, parts)
    # Lines of a file are numbered upwards within the task that reads it.
    position = F.shiftleft("_number", 33) + F.col("_line").bitwiseAND((1 << 33) - 1)
    # The list of files goes to every task: joined by file, the lines of a large file would meet in one task.
    return lines.join(F.broadcast(numbers), "_file").select(position.alias(spec.order), *spec.raw_columns)


def _csv_headers(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Name and first line of each file, by name; the driver lists all files of a scan in any case."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value", F.monotonically_increasing_id().alias("i")
    )
    first = lines.where("at = 0").groupBy("file").agg(F.min_by("value", "i").alias("header")).collect()
    return sorted((r["file"], r["header"].removesuffix("\r").removeprefix("\ufeff")) for r in first)


def _csv_lines(spark: SparkSession, names: list[str], files: list[str]) -> DataFrame:
    """All columns of files with the same header as text, with each line's file and number."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    read = spark.read.schema(schema).csv(files, header=True, multiLine=True, quote='"', escape='"')
    return read.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_line"))


def require_columns(df: DataFrame, columns) -> DataFrame:
    """Fail when a required column is absent; project the required ones as text."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"snapshot extract lacks required columns: {missing}")
    return df.select(*columns)


@dataclass(frozen=True)
class Catalog:
    """The ordered product catalog: position i is item_idx i."""

    products: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.products)

    def index(self, name: str) -> int:
        return self.products.index(name)


def load_catalog(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC) -> Catalog:
    """Load the product catalog (a 24-row table) and check it against the panel's flag columns.

    The catalog is the only table collected to the driver; its size is fixed by
    the panel layout.
    """
    rows = spark.read.parquet(path).select("item_idx", "product").orderBy("item_idx").limit(spec.n_items + 1).collect()
    return check_catalog([(r["item_idx"], r["product"]) for r in rows], spec)


def check_catalog(entries, spec: PanelSpec = DEFAULT_SPEC) -> Catalog:
    """Demand exactly the panel's products, each once, at positions 0..n-1."""
    names = [name for _, name in sorted(entries)]
    idx = sorted(i for i, _ in entries)
    if idx != list(range(len(entries))):
        raise ValueError("catalog positions must run 0..n-1")
    if len(set(names)) != len(names):
        raise ValueError("catalog repeats a product")
    if set(names) != set(spec.items) or len(names) != spec.n_items:
        raise ValueError("catalog does not hold exactly the panel's products")
    return Catalog(tuple(names))
