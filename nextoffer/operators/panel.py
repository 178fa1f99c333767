"""Cleaning, de-duplication and population selection for the snapshot panel.

* :func:`clean_lines` types every raw line and drops lines without a valid
  customer key or snapshot date ("profiling rows": repeated lines kept).
* :func:`dedup_latest_line` keeps the last line per customer and date.  It is a
  hash aggregate with map-side partial aggregation, so a key that repeats many
  times (copies of one line) is collapsed before the shuffle.
* :func:`latest_per_customer` keeps each customer's own most recent row.
* :func:`final_month` keeps the rows on the panel's single latest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.functions import cleaning as cl
from nextoffer.spec import DEFAULT_SPEC, PanelSpec


def text_values(raw: DataFrame, columns, spec: PanelSpec = DEFAULT_SPEC, keep=()) -> DataFrame:
    """Trim every listed raw column and null the missing-value tokens, once per column.

    Trimming is its own projection: the token test reads the trimmed value
    twice, and the optimizer does not merge a projection whose non-trivial
    expressions would then be computed twice, so each value is trimmed once.
    """
    trimmed = raw.select(*keep, *[cl.trimmed(c).alias(c) for c in columns])
    return trimmed.select(*keep, *[cl.null_tokens_to_null(F.col(c), spec.null_tokens).alias(c) for c in columns])


def clean_lines(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC, extras: bool = False) -> DataFrame:
    """Type the raw text lines; keep the order column; drop bad keys and dates.

    With ``extras`` the profiled-only columns (signup and end dates, spouse flag)
    are cleaned too.  Trimming runs in its own projection so each value is
    trimmed once and the parsing projection stays small enough for code
    generation.  Flags, half of all columns, are read from the text as it is, and
    at once, so that no later projection copies their text.
    """
    columns = [spec.entity, spec.date, *spec.numeric, *spec.categorical]
    if extras:
        columns += [*spec.extra_dates, *spec.extra_text]
    flags = [cl.flag_value(c, spec.null_tokens).alias(c) for c in spec.items]
    first = raw.select(spec.order, *flags, *[cl.trimmed(c).alias(c) for c in columns])
    t = first.select(spec.order, *spec.items, *[cl.null_tokens_to_null(F.col(c), spec.null_tokens).alias(c) for c in columns])
    return typed_lines(t, spec, extras)


def typed_profile(spec: PanelSpec = DEFAULT_SPEC) -> list:
    """The panel's numeric and text columns, parsed from trimmed text columns of the same names."""
    numeric = [cl.parse_number(F.col(c)).alias(c) for c in spec.numeric]
    return numeric + [(cl.strip_point_zero(F.col(c)) if c in spec.point_zero_codes else F.col(c)).alias(c) for c in spec.categorical]


def typed_lines(t: DataFrame, spec: PanelSpec = DEFAULT_SPEC, extras: bool = False) -> DataFrame:
    """Parse trimmed text columns into the panel types, beside flags that are typed already; drop bad keys and dates."""
    cols = [F.col(spec.order), cl.parse_key(F.col(spec.entity)).alias(spec.entity), cl.parse_date(F.col(spec.date)).alias(spec.date)]
    cols += typed_profile(spec)
    cols += [F.col(c) for c in spec.items]
    if extras:
        cols += [cl.parse_date(F.col(c)).alias(c) for c in spec.extra_dates]
        cols += [F.col(c) for c in spec.extra_text]
    return t.select(*cols).where(F.col(spec.entity).isNotNull() & F.col(spec.date).isNotNull())


def dedup_latest_line(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC, keys=None) -> DataFrame:
    """One row per (customer, date): the line with the largest order value wins.

    The winning order value per key comes from a hash aggregate of three
    fixed-width columns, which combines repeated copies map-side; the lines
    are then semi-joined on (key, order value), a unique join key, so a key
    repeated millions of times neither skews a task nor a join partition.
    """
    keys = list(keys or (spec.entity, spec.date))
    winners = lines.groupBy(*keys).agg(F.max(spec.order).alias(spec.order))
    return lines.join(winners, keys + [spec.order], "left_semi")


def latest_of_stored_lines(lines: DataFrame, scratch: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """As :func:`dedup_latest_line` for lines that are read from files: only replaced lines are looked for.

    The keys that have several lines are written to the new folder ``scratch`` first, so their true size
    decides the join: while they are few, they go to every task and the lines are not shuffled.
    """
    keys = [spec.entity, spec.date]
    repeated = lines.groupBy(*keys).agg(F.max(spec.order).alias("_last"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated.drop("_n").write.parquet(scratch)
    last = lines.sparkSession.read.parquet(scratch).withColumnsRenamed({k: f"_{k}" for k in keys})
    replaced = (F.col(spec.order) < F.col("_last")) & (F.col(spec.entity) == F.col(f"_{spec.entity}")) & (F.col(spec.date) == F.col(f"_{spec.date}"))
    return lines.where(F.col(spec.order).isNotNull()).join(last, replaced, "left_anti")


def snapshot_panel(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The cleaned, de-duplicated panel with the 45 panel columns."""
    return dedup_latest_line(clean_lines(raw, spec), spec).select(*spec.panel_columns)


def latest_per_customer(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each customer's row with the greatest date, then the largest order value.

    Customers who left before the panel's last date are kept.  ``lines`` are
    cleaned (not de-duplicated) lines.  As in :func:`dedup_latest_line`, the
    winner per customer is found on two narrow columns with map-side partial
    aggregation and the full lines are semi-joined on the unique order value.
    """
    best = F.max(F.struct(F.col(spec.date).alias("d"), F.col(spec.order).alias("o")))
    winners = lines.groupBy(spec.entity).agg(best["o"].alias(spec.order))
    return lines.join(winners, [spec.entity, spec.order], "left_semi")


def final_month(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows on the panel's single latest date: the population scored next month.

    The latest date is a one-row aggregate, so the semi join broadcasts a
    single value.
    """
    last = panel.agg(F.max(spec.date).alias("_last"))
    return panel.join(F.broadcast(last), F.col(spec.date) == F.col("_last"), "left_semi")


def complete_rows(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose product flags are all known."""
    cond = F.lit(True)
    for c in spec.items:
        cond = cond & F.col(c).isNotNull()
    return panel.where(cond)


def flags_array(spec: PanelSpec = DEFAULT_SPEC, items=None):
    """The product flags as one array column in catalog order."""
    return F.array(*[F.col(c) for c in (items or spec.items)])
