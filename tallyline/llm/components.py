"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import working_dir


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` can reach.

    ``links`` has columns ``a`` and ``b``; nodes without links are not
    returned.  Each round hangs all neighbours of a node below the smallest one
    (large-star, then small-star), so chains shorten by a constant factor and
    a node with many links only ever adds a minimum per task.  A round's links
    are checkpointed; the rounds end when nothing changes.
    """
    working_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("root"))
        edges = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("node"), "root").distinct())
        least = edges.groupBy("node").agg(F.min("root").alias("m"))
        edges = (edges.join(least, "node").where("root <> m")
                 .select(F.col("root").alias("node"), F.col("m").alias("root"))
                 .union(least).distinct().checkpoint())
