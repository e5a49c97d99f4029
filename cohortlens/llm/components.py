"""Connected components of a link table, without collecting links or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its links reach, for every node of ``links``
    (``a``, ``b``). Nodes that nothing links are absent; loops, repeats and nulls are ignored.

    Each round ties the larger neighbours of every node, then the smaller ones, to its smallest
    neighbour. The number of rounds grows with the logarithm of the longest chain. Every round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    tied = _written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := tied.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()) != before:
        before = state
        both = tied.union(tied.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        tied = _written(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                        .union(least.select("a", F.col("m").alias("b"))))
    return tied.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        tied.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _written(links: DataFrame) -> DataFrame:
    return materialize(links.distinct(), "links")
