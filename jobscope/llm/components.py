"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import materialize


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id of ``edges(a, b)`` either hangs on one other id or has others hanging on it."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Each round hangs the neighbours of every id on the smallest of them, first
    those above it and then those below.  Chains shorten by half or more in each
    round, no id's neighbours are ever gathered in one row, and the links stay on
    the executors.  The rounds end when each component is a star around its
    smallest id.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(root, "a")
        edges = materialize(below.select("a", F.col("m").alias("b")).union(below.where("b > m").select("b", "m")).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
