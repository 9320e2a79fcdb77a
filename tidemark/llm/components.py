"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """(node, near) rows with ``least``, the smallest id near the node or itself.

    Aggregation and join instead of a window: a hub with very many links is
    reduced before the shuffle and its rows may be split over tasks.
    """
    least = edges.groupBy("node").agg(F.min("near").alias("low"))
    return edges.join(least, "node").withColumn("least", F.least("node", "low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in the two columns of ``links``.

    ``component`` is the smallest id that the node reaches. Alternates two
    steps until nothing changes: each node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. The table never grows
    beyond the number of links, and the number of steps grows with the
    logarithm of the longest path. Links of a node with itself add nothing.
    """
    edges = stored(
        links.toDF("a", "b").where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(),
        "links")
    before = None
    while True:
        both = edges.union(edges.select("near", "node"))
        larger = (_with_least(both).where("near > node")
                  .select(F.col("near").alias("node"), F.col("least").alias("near"))
                  .distinct())
        smaller = _with_least(larger)
        edges = stored(
            smaller.select("node", F.col("least").alias("near"))
            .union(smaller.where("near > least").select("near", "least")).distinct(),
            "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select("node", "near").union(edges.select("near", "near")).toDF("node", "component")
    return nodes.groupBy("node").agg(F.min("component").alias("component"))
