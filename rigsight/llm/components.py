"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for edges of ``node`` and ``other``.

    Roots are listed too. Nodes are longs; edges of a node to itself are ignored. The
    number of rounds grows with the logarithm of the longest path.
    """
    # every edge leads from its larger to its smaller node
    pairs = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("root")).where("node <> root").distinct()
    pairs, before = written(pairs, "edges"), None
    while True:
        # larger neighbours move to the smallest neighbour of each node
        both = pairs.union(pairs.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("least", "node"))
        pairs = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("root")).distinct()
        # then so do smaller ones
        least = pairs.groupBy("node").agg(F.min("root").alias("least"))
        moved = pairs.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        pairs = written(moved.where("node <> root").distinct(), "edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()
        if state == before:
            return pairs.union(pairs.select("root", "root").distinct())
        before = state
