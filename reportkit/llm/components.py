"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.llm.stored import release_unused, stored


def _star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    return edges.join(lowest, "u").where("v <> m")


def connected(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node reachable.  Each round hangs the
    neighbours of every node onto the smallest of them, first the larger
    neighbours, then the smaller; the rounds end when nothing changes.  Edges
    are only aggregated and joined, so a node with very many links is shared
    between tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(edges.select("v", "v")).distinct()
        state = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = _star(both.where("v > u"), lowest).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = _star(larger, lowest).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.union(lowest).distinct(), "edges")
        release_unused(links.sparkSession)
