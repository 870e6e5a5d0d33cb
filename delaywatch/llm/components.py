"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaywatch.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component``, the smallest node that links reach.
    Nodes without a link are not in the result; links of a node to itself and
    repeated links are harmless.

    Union-find by stars: in turn every node links its larger neighbours, then
    its smaller ones, to the smallest of them. Each round halves the paths at
    least, and a node's neighbours are only ever reduced to their minimum, so
    a component of any size is spread over all tasks. Between rounds the links
    are written to the shared folder.
    """

    def pairs(df: DataFrame) -> DataFrame:
        return df.where("a > b").distinct()

    def to_smallest(df: DataFrame) -> DataFrame:
        """Links of ``df`` from ``a`` to ``b`` turned into links of ``b``, and of ``a``, to the smallest of all."""
        least = df.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return df.join(least, "a")

    now, done, step = scratch.write(pairs(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), f"{name}-0"), None, 0
    while True:
        both = now.union(now.select("b", "a"))
        large = pairs(to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = to_smallest(large)
        small = pairs(small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least")))
        step += 1
        after = scratch.write(small, f"{name}-{step}")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(f"{name}-{step - 1}")
        now = after
        if state == done:
            break
        done = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
