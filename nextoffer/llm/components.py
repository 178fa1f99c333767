"""Connected components of a table of links, found by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id and component_id.

    Takes two columns of whole numbers. Each round ties every id's larger neighbours to its
    smallest one, then every id and its smaller neighbours to the smallest of these, until
    nothing changes and all ids hang on their component's smallest. Only minima are gathered
    per id, never its neighbours. Rounds are cut off by reliable checkpoints. Links with a
    null and links of an id with itself count for nothing.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("ok")).where("ok").select("u", "v").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m")).distinct().checkpoint()
        )
