"""Sharding by sampled splitters: shards of nearly equal bytes, in the order of a hash of the text.

Rows are ordered by (hash of the text, hash of the row), so copies of a text lie together. Splitters from a
weighted sample cut this order into small ranges, and ranges that are still overfull are sampled and cut again.
Counts and bytes per range, summed in order, then give every row its place in the whole table, and the place in
bytes decides the shard. No task sees more than one range, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize


def _hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def _range_of(key: Column, cuts: list[str]) -> Column:
    """How many of the sorted ``cuts`` lie below ``key``, by binary search."""
    if not cuts:
        return F.lit(0)
    bounds = F.split(F.lit(",".join(cuts)), ",")
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < key, at + step).otherwise(at))


def _splitters(rows: DataFrame, rate: float, per_range: int, seed: int) -> list[str]:
    """Every ``per_range``-th key of a sample of each range; ``rate`` rows are drawn per unit of load."""
    drawn = F.col("load") * rate
    dice = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(dice < drawn).select("range", "key", F.greatest(drawn, F.lit(1.0)).alias("weight"))
    upto = F.sum("weight").over(Window.partitionBy("range").orderBy("key"))
    cuts = sample.select("range", "key", F.floor(upto / per_range).alias("part")).groupBy("range", "part").agg(F.max("key"))
    return [r[2] for r in cuts.collect()]


def _in_ranges(rows: DataFrame, ranges: int, per_range: int) -> DataFrame:
    """``rows`` with ``range``, numbered in the order of their keys. Loads add up to 2; unless one row is to
    blame, no range has over twice its part of that. The driver holds about one key per range."""
    fair, cuts, seed = 2.0 / ranges, [], 0
    while True:
        ranged = rows.withColumn("range", _range_of(F.col("key"), cuts))
        overfull = [r["range"] for r in ranged.groupBy("range").agg((F.sum("load") - F.max("load")).alias("rest"))
                    .where(F.col("rest") > 2 * fair).collect()]
        if not overfull:
            return ranged
        cuts = sorted({*cuts, *_splitters(ranged.where(F.col("range").isin(overfull)), per_range / fair, per_range, seed)})
        seed += 1


def shard_by_bytes(docs: DataFrame, shards: int = 8, ranges_per_shard: int = 16, range_rows: int = 500_000,
                   per_range: int = 32, together: float = 0.01) -> DataFrame:
    """Every row's ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``law``
    ("bytes"), ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Shards differ by about one row in bytes. Copies of a text share a shard unless a border between shards
    falls among them and together they exceed the share ``together`` of a shard. A null text counts as empty.
    Repeated rows each get a slot. Null ids are allowed. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # the row number tells repeated rows apart; once written, it stays
    rows = materialize(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), _hex(F.xxhash64(text)).alias("hash"), F.monotonically_increasing_id().alias("row"))
        .withColumn("key", F.concat("hash", _hex(F.xxhash64("doc_id", "row")))).drop("row"), "shard-rows")
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    n, total = max(n, 1), total or 1
    # a range is small both in bytes and in rows, also where many texts are empty
    loaded = rows.withColumn("load", F.col("size") / float(total) + 1.0 / n)
    ranged = _in_ranges(loaded, max(shards * ranges_per_shard, -(-n // range_rows)), per_range).drop("load")

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
               .select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range").orderBy("key")

    def shard_at(at: Column) -> Column:
        return F.least(F.floor(at * shards / total), F.lit(shards - 1)).cast("int")

    placed = materialize(
        ranged.withColumns({"nth": F.row_number().over(inside),
                            "upto": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))})
        .join(F.broadcast(offsets), "range")
        .select("doc_id", "size", "text_crc32", "hash", (F.col("rows_before") + F.col("nth") - 1).alias("place"),
                (F.col("bytes_before") + F.col("upto") - F.col("size")).alias("at")), "shard-places")
    # Only a text that ends one shard and begins the next can be split: at most one per border.
    ends = placed.groupBy(shard_at(F.col("at")).alias("shard")).agg(F.min("hash").alias("first"), F.max("hash").alias("last"))
    split = ends.select(F.col("first").alias("hash")).intersect(ends.select("last"))
    moved = (placed.join(F.broadcast(split), "hash").groupBy("hash").agg(F.min("at").alias("group_at"), F.max("at").alias("group_end"))
             .where(F.col("group_end") - F.col("group_at") <= together * total / shards).select("hash", "group_at"))
    sharded = placed.join(F.broadcast(moved), "hash", "left").withColumn("shard", shard_at(F.coalesce("group_at", "at")))
    # a shard is a stretch of places, so its slots have no gaps
    first = sharded.groupBy("shard").agg(F.min("place").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
