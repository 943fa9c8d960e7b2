"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labqc.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node reachable from it.

    Each pass links the neighbours of a node to the smallest of them, first the larger ones,
    then the smaller ones, until every component is one star around its smallest node. Passes
    grow with the logarithm of the longest path. Links with a null end and self links are
    ignored; an empty table gives an empty result.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    while not _all_stars(stars):
        stars = materialize(_small_stars(_large_stars(stars)))
    centres = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(centres)


def _all_stars(stars: DataFrame) -> bool:
    """True when each upper node has one link and is never a centre itself."""
    ends = stars.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        stars.select("lo", F.lit(0), F.lit(1))
    )
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def _large_stars(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(stars.select("lo", "hi"))
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return (
        both.where("other > node").join(lowest, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct()
    )


def _small_stars(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = stars.join(lowest, "hi").where("lo <> low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.union(lowest).distinct()
