"""Connected parts of a table of links, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.session import save


def _contract(links: DataFrame) -> DataFrame:
    """Hang every node on the least node it can see, first from above and then from below; links go from high to low."""
    seen = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = seen.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    up = seen.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    least = up.groupBy("high").agg(F.min("low").alias("least"))
    down = up.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return down.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_parts(links: DataFrame) -> DataFrame:
    """``node, part`` for every node of ``links`` (``a``, ``b``): ``part`` is the least node connected with it.

    Minima are combined before the shuffle, so a node with very many links is no burden to one task.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = save(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        edges, before = save(_contract(edges), "links"), state
    tops = edges.select(F.col("low").alias("node"), F.col("low").alias("part")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("part")).unionByName(tops)
