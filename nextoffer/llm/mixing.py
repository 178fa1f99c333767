"""Mix documents of several sources so that their words meet target shares.

Documents get a hash-random order within their source. A running total of their sizes,
built from totals of hash ranges and then within each range, is cut at the source's exact
budget; a budget above the source's size first takes whole passes over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.llm.rows import keyed_rows

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents expected in one hash range, within which a single task sums up.
RANGE_ROWS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Share all words among sources by weight, none above `most` times its size.

    Takes source and size per document. Sources in order of code point, null last, get the
    weights in turn. With each source's limit divided by its weight as its level, the sources
    at their limit are those whose level is below what the others get per unit of weight; so
    running totals over the sources in order of level settle every share in one step.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    by_level = Window.orderBy("level", "place")
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(below), F.lit(0))
    rest_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(below), F.lit(0))
    return (
        totals.select("*", place.alias("place"), weight.alias("weight"), limit.alias("limit"))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("share", rest / rest_weight)
        .withColumn("open_share", F.min(F.when(F.col("level") >= F.col("share"), F.struct("level", "place", "share"))).over(whole)["share"])
        .select("source", "source_size", "source_rows",
                F.when(F.col("level") < F.col("open_share"), F.col("limit").cast("double"))
                .otherwise(F.col("open_share") * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """How many words a mix takes of each document.

    Returns doc_id, source, size, source_size, target and taken; `taken` counts repeated
    passes, and each source's total is its target to the nearest word. Only the document at
    the cut is taken in part. A null text has size 0 and is taken 0 times; sources without
    words have target 0; an empty table gives no rows; rows that repeat a doc_id are taken
    each on their own; other columns are ignored. The same rows always give the same mix.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    targets = source_targets(sized, weights, most)
    # A source of r rows has about r / RANGE_ROWS hash ranges, so no task sums a whole source.
    ranges = F.greatest(F.lit(1), F.ceil(F.col("source_rows") / RANGE_ROWS))
    keyed = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("range", F.pmod(F.shiftrightunsigned("key", 16), ranges))
    )
    in_range = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_range.select(
        F.col("source").alias("_source"), F.col("range").alias("_range"),
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"),
    )
    before = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (
        keyed.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .withColumn("passes", passes)
        .withColumn("part", budget - F.col("passes") * F.col("source_size") - F.col("range_start") - F.col("within"))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", "part"))).alias("taken"),
        )
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mix, with their own columns: a row per pass over a document.

    A document taken in part keeps its first words; one that is not taken is left out, also
    one without words. Rows without a doc_id or with a repeated one are taken each on their own.
    """
    keyed = keyed_rows(docs)
    taken = mix(keyed.select(F.col("key").alias("doc_id"), "doc.source", "doc.text"), **options).where("taken > 0")
    whole = F.expr("array_repeat(size, int(taken div size))")
    part = F.when(F.col("taken") % F.col("size") > 0, F.array(F.col("taken") % F.col("size"))).otherwise(F.array().cast("array<long>"))
    rows = keyed.join(taken.select(F.col("doc_id").alias("key"), "size", "taken"), "key").select("doc", "size", F.explode(F.concat(whole, part)).alias("words"))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("doc.text"), F.col("words"))).otherwise(F.col("doc.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
