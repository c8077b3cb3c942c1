"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: ``id, component_id``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self-links
    do not matter. Each round points every id, and all its larger neighbours, at
    the smallest id among them, and then the smaller neighbours too. The number
    of rounds grows with the logarithm of a component's size, and minima are
    taken with partial aggregation, so an id with very many links is no hot spot.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # every larger neighbour of an id is linked to the smallest id around it
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # then every smaller neighbour, and the id itself
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        following = saved(small, "links")
        changed = following.exceptAll(edges).limit(1).count()
        edges = following
        if not changed:
            break
    roots = edges.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
