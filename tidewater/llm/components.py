"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import shared_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links(a, b)``.

    Each round merges every node into the neighbour that comes first in a
    random order, which is another one in every round. Whatever the shape of
    the links, long chains included, about half of the nodes go, so the rounds
    grow with the logarithm of their number. Nothing is collected, and each
    round is checkpointed, so a lost executor repeats at most one round. Links
    with a NULL end or to the node itself are ignored.
    """
    shared_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b")
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    labels, round_ = links.select(F.col("a").alias("node"), F.col("a").alias("merged")).distinct(), 0
    while not links.isEmpty():
        ranked = lambda name: F.struct(F.xxhash64(F.lit(round_), name).alias("rank"), F.col(name).alias("id"))
        to = links.groupBy("a").agg(F.min(ranked("b")).alias("b")).select("a", F.least(ranked("a"), "b")["id"].alias("to")).checkpoint()
        labels = labels.join(to, F.col("merged") == F.col("a"), "left").select("node", F.coalesce("to", "merged").alias("merged")).checkpoint()
        ends = to.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = (
            links.join(to, "a").join(ends, "b").where("to <> to_b")
            .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct().checkpoint()
        )
        round_ += 1
    least = labels.groupBy("merged").agg(F.min("node").alias("component"))
    return labels.join(least, "merged").select("node", "component")
