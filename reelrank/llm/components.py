"""Connected components of a table of links, by alternating stars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.workspace import materialise


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _unfinished(links: DataFrame) -> int:
    """How many nodes hang on more than one node, or on one while others hang on them."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 0 and up + down > 1").count()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Each step hangs the larger neighbours of every node on its smallest one,
    then the smaller ones likewise, until only stars are left. Every step is
    written to the shared folder, so its lineage stays short. Links to oneself
    and repeated links do no harm; rows with a null are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialise(links.distinct(), "links")
    while _unfinished(links):
        both = links.union(links.select("b", "a"))
        large = both.join(_least(both), "a").where("b > a")
        large = large.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = large.join(_least(large), "a")
        down = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialise(down.union(small.select("a", "least")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
