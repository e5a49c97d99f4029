"""Join and deduplication helpers that stay linear when one key holds a large share of the rows.

A registry extract has hot keys (a placeholder patient can hold a tenth of all visits or more). A plain
hash join sends every row of a key to one task, so the join helper salts the few heavy keys across
several tasks and repeats their few partner rows, leaving every other key on the ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def heavy_keys(df: DataFrame, on: list[str], min_rows: int) -> DataFrame:
    """Keys of ``df`` holding at least ``min_rows`` rows, with the number of salts each needs.

    The result has at most ``rows(df) / min_rows`` rows, which is what makes broadcasting it safe.
    The count is a partial (map-side) aggregation over the key columns only, so the hot key itself
    is cheap to find. A null key counts as a key here: its rows never match but would still
    share one shuffle partition.
    """
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(min_rows)).select(
        *on, F.ceil(F.col("_n") / F.lit(min_rows)).cast("int").alias("_salts"))


def hot_keys(df: DataFrame, on: list[str], min_rows: int, groups: int = 65_536) -> list[Row]:
    """The rows of :func:`heavy_keys`. Counting a few groups of keys first shows where a heavy one can be, so the
    usual table without any is never grouped by its keys."""
    group = F.pmod(F.xxhash64(*on), F.lit(groups))
    sizes = df.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    full = [r["_group"] for r in sizes.where(F.col("_n") >= F.lit(min_rows)).collect()]
    return heavy_keys(df.where(group.isin(*full)), on, min_rows).collect() if full else []


def skew_safe_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                   min_rows: int | None = 1_000_000) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` so that no key sends more than about ``min_rows`` rows of
    ``big`` to one task.

    Rows of a hot key get a salt from a hash of the row, spread over ceil(rows / min_rows) values;
    the ``small`` rows of that key are repeated once per salt. Every ``big`` row still meets every
    ``small`` row of its key exactly once, so inner, left, left_semi and left_anti joins keep their
    meaning, and ``big`` is scanned once for the join. With ``min_rows=None`` this is a plain join
    left to adaptive execution.

    ``small`` holds a row or so per key, so each task looks its part up in a hash table: sorting both sides by ids
    that start alike is slow, and what follows per key needs no further shuffle.
    """
    on = [on] if isinstance(on, str) else list(on)
    small = small.hint("shuffle_hash")
    if min_rows is None:
        return big.join(small, on, how)
    # The hot keys are found first (a pass over the key columns). There are at most
    # rows(big) / min_rows of them, so they are brought back and broadcast as a literal table;
    # with none, the join is a plain shuffle join.
    hot_rows = hot_keys(big, on, min_rows)
    if not hot_rows:
        return big.join(small, on, how)
    spark = big.sparkSession
    key_fields = [f for f in big.schema.fields if f.name in on]
    hot = spark.createDataFrame([tuple(r[k] for k in on) + (r["_salts"],) for r in hot_rows],
                                StructType([*key_fields, StructField("_salts", IntegerType())]))
    hot_b = F.broadcast(hot.select(*[F.col(k).alias(f"_hot_{k}") for k in on], "_salts"))
    match = None
    for k in on:
        c = big[k].eqNullSafe(F.col(f"_hot_{k}"))
        match = c if match is None else match & c
    salted = big.join(hot_b, match, "left")
    spread = [F.col(c) for c in ("row_no", *on) if c in big.columns] if "row_no" in big.columns \
        else [F.col(c) for c in big.columns]
    salt = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*spread), F.col("_salts")).cast("int"))
    big_s = salted.withColumn("_salt", salt).drop("_salts", *[f"_hot_{k}" for k in on])
    small_s = (small.join(F.broadcast(hot), on, "left")
               .withColumn("_salt", F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                                              .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))))
               .drop("_salts"))
    return big_s.join(small_s.hint("shuffle_hash"), [*on, "_salt"], how).drop("_salt")


def keep_first(df: DataFrame, keys: list[str], order_col: str = "row_no", valid: Column | None = None) -> DataFrame:
    """One row per ``keys`` (nulls equal), the row with the smallest ``order_col`` among those that are ``valid``.

    Written as ``row_number() = 1``, which Spark plans as a top-1 per key inside every input
    partition before the shuffle and again after it: a key with millions of copies sends one row
    per input partition, never all of them to one task. Rows sharing the smallest ordinal are
    copies, so which of them is kept does not matter.

    Rows are sorted by a hash of the keys first: ids that start alike are slow to compare as text. Rows that aren't
    valid come last and go at the end. A filter before would make Spark work out the parsed columns twice.
    """
    keep = F.lit(True) if valid is None else F.coalesce(valid, F.lit(False))
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*([] if valid is None else [(~F.col("_valid")).asc()]), F.col(order_col))
    ranked = (df if valid is None else df.withColumn("_valid", keep)).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 1)
    if valid is not None:  # tied to the rank, so it stays behind the ranking
        ranked = ranked.where(F.when(F.col("_valid"), F.col("_rn")) <= 1)
    return ranked.drop("_rn", "_valid")


def null_safe_key(*cols: str) -> list[Column]:
    return [F.col(c) for c in cols]
