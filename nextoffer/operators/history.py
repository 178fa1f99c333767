"""A customer's own past: features from earlier months, and snapshots as of a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.operators.panel import complete_rows
from nextoffer.spec import DEFAULT_SPEC, PanelSpec


def history_features(panel: DataFrame, items, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each complete customer month described by the customer's complete months up to it.

    Columns: the customer, ``period`` (first day of the month), ``months_seen``,
    ``months_since_purchase`` and, per product in the order of ``items``, ``months_owned``,
    ``purchases`` and ``months_since_other`` (months since the flag last had its other value).
    A purchase is a flag going from 0 to 1 between neighbouring calendar months.  Two complete
    rows of one customer in one month make the job fail.
    """
    places = range(len(items))
    in_order = Window.partitionBy(spec.entity).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    period = F.trunc(spec.date, "month")
    rows = complete_rows(panel, spec).select(
        spec.entity, period.alias("period"), (F.year(period) * 12 + F.month(period)).alias("month"), F.array(*items).alias("flags"),
    ).withColumn("before", F.lag(F.struct("month", "flags")).over(in_order))
    twice = F.raise_error(F.lit("a customer has two complete rows in one month")).cast("boolean")
    rows = rows.where(F.when(F.col("before.month") == F.col("month"), twice).otherwise(F.lit(True)))
    bought = F.when(
        F.col("before.month") == F.col("month") - 1, F.zip_with("flags", "before.flags", lambda now, then: (now > then).cast("int"))
    ).otherwise(F.array_repeat(F.lit(0), len(items)))
    rows = rows.withColumn("bought", bought)

    def running(aggregate):
        return F.array(*[aggregate(i).over(so_far) for i in places])

    def last_with(flag: int):
        return running(lambda i: F.max(F.when(F.col("flags")[i] == flag, F.col("month"))))

    seen = rows.select(
        spec.entity, "period", "month", "flags",
        F.count(F.lit(1)).over(so_far).cast("int").alias("months_seen"),
        F.max(F.when(F.array_max("bought") == 1, F.col("month"))).over(so_far).alias("last_purchase"),
        running(lambda i: F.sum(F.col("flags")[i])).cast("array<int>").alias("months_owned"),
        running(lambda i: F.sum(F.col("bought")[i])).cast("array<int>").alias("purchases"),
        last_with(0).alias("last_without"), last_with(1).alias("last_with"),
    )
    other = F.transform("flags", lambda flag, i: F.col("month") - F.when(flag == 1, F.get("last_without", i)).otherwise(F.get("last_with", i)))
    return seen.select(
        spec.entity, "period", "months_seen", (F.col("month") - F.col("last_purchase")).alias("months_since_purchase"),
        "months_owned", "purchases", other.alias("months_since_other"),
    )


def snapshots_as_of(asked: DataFrame, panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The customer's latest panel row not after a date, for each distinct customer and date asked for.

    Returns the customer, the date asked for and ``stored`` (the panel row); nothing where no row
    is early enough.  Only keys and dates are compared; whole rows are fetched once per match.
    """
    wanted = asked.select(spec.entity, F.col(spec.date).alias("as_of")).distinct()
    dates = panel.select(spec.entity, spec.date)
    found = wanted.join(dates, spec.entity).where(F.col(spec.date) <= F.col("as_of")).groupBy(spec.entity, "as_of").agg(F.max(spec.date).alias(spec.date))
    rows = panel.select(spec.entity, spec.date, F.struct(*spec.panel_columns).alias("stored"))
    return found.join(rows, [spec.entity, spec.date]).select(spec.entity, F.col("as_of").alias(spec.date), "stored")


def compare_with_stored(rows: DataFrame, panel: DataFrame, keep, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows in the panel's layout against the stored panel as of their dates.

    Returns the columns to keep, the customer, the stored row's date and age in days, and the names
    of columns that differ, are known in the store only, or in the given row only.
    """
    columns = sorted(set(spec.panel_columns) - {spec.entity, spec.date})
    both = rows.join(snapshots_as_of(rows, panel, spec), [spec.entity, spec.date], "left")

    def named(test):
        found = F.array_compact(F.array(*[F.when(test(F.col(c), F.col(f"stored.{c}")), F.lit(c)) for c in columns]))
        return F.when(F.col("stored").isNotNull(), found)

    return both.select(
        *keep, spec.entity, F.col(f"stored.{spec.date}").alias("snapshot_date"), F.date_diff(spec.date, f"stored.{spec.date}").alias("age_days"),
        named(lambda given, held: given != held).alias("differing"),
        named(lambda given, held: given.isNull() & held.isNotNull()).alias("only_stored"),
        named(lambda given, held: given.isNotNull() & held.isNull()).alias("only_requested"),
    )
