"""Connected components of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest reachable id, of every linked id that is not its own smallest.

    ``links`` has two id columns, in any order and with repeats; pairs of one
    id, or with a NULL, are ignored.  Each step hangs every node under the
    smallest id it can see, which at least squares the reach, so the number of
    steps grows with the logarithm of the longest chain.  No neighbourhood is
    ever collected: hubs are reduced by a partial minimum.
    """
    a, b = (F.col(c) for c in links.columns)
    tree = saved(
        links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct(), "links"
    )
    while not _is_flat(tree):
        both = tree.unionByName(tree.select(F.col("to").alias("id"), F.col("id").alias("to")))
        lowest = both.groupBy("id").agg(F.min("to").alias("low")).withColumn("low", F.least("id", "low"))
        large = both.join(lowest, "id").where("to > id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        large = large.distinct()
        lowest = large.groupBy("id").agg(F.min("to").alias("low"))
        small = large.join(lowest, "id").where("to <> low").select(F.col("to").alias("id"), F.col("low").alias("to"))
        tree = saved(small.unionByName(lowest.withColumnRenamed("low", "to")).distinct(), "links")
    return tree.withColumnRenamed("to", "component")


def _is_flat(tree: DataFrame) -> bool:
    """Whether every node has one parent, and no parent has one of its own."""
    parents = tree.groupBy("id").agg(F.count("*").alias("n"))
    roots = tree.select(F.col("to").alias("id")).distinct()
    return parents.where("n > 1").isEmpty() and roots.join(parents, "id", "left_semi").isEmpty()
