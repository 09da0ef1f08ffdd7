"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundsweep.sources.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of a link.

    Each step hangs the neighbours of a node on the smallest of them, so long
    chains shorten by half and nothing is gathered per component. Minima are
    combined before the shuffle; the joins can be split where one node has most
    links. Every step is a stored table, so a lost executor costs one step.
    Nodes may be of any type that can be ordered.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v"), "components")
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        # Larger neighbours move to the smallest node around, then smaller ones join them there.
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "components")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").selectExpr("inline(array(struct(u, m AS v), struct(v AS u, m AS v)))")
        edges = stored(small.where("u <> v").distinct(), "components")
        # Done when every node hangs on one root that hangs on none.
        unsettled = edges.select("u").union(edges.select(F.col("v").alias("u")).distinct()).groupBy("u").count().where("count > 1")
        if unsettled.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
