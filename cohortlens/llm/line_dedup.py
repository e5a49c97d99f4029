"""Removal of repeated passages of lines across documents.

Windows of three consecutive non-blank lines overlap by two. A window that also occurs earlier (in a
document with a smaller id, or higher up in the same document) is a repeat, and every line that some
repeat covers is removed. The earliest copy of any line is never covered, so no text is lost from
the table as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lines(text: str = "text"):
    return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id`` and the sorted positions (from 0) of its lines that repeated windows cover."""
    numbered = docs.select("doc_id", F.transform(_lines(), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line"))).alias("l"))
    filled = numbered.select("doc_id", F.filter("l", lambda x: x["line"] != "").alias("l"))
    windows = (filled.where(F.size("l") >= size)
               .select("doc_id", F.col("l.at").alias("at"), F.transform("l.line", lambda x: F.xxhash64(x)).alias("h"))
               .select("doc_id", "at", F.posexplode(F.expr(
                   f"transform(sequence(0, size(h) - {size}), i -> xxhash64(slice(h, i + 1, {size})))")).alias("k", "hash"))
               .select("doc_id", "hash", F.slice("at", F.col("k") + 1, size).alias("lines")))
    place = F.struct("doc_id", F.col("lines")[0].alias("line"))
    first = (windows.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("hash", "first"))
    later = windows.join(first, "hash").where(place != F.col("first"))
    return (later.select("doc_id", F.explode("lines").alias("line")).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("line")).alias("repeated")))


def drop_repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """All rows and columns of ``docs``, ``text`` without repeated passages, plus ``n_lines`` and
    ``n_removed``.

    Lines part at line feeds and compare without outer spaces; blank lines are neither compared nor
    removed on their own. A null text stays null and has no lines; a text of fewer than ``size``
    non-blank lines stays as it is. ``doc_id`` must be unique and not null to be cleaned: rows with
    a null id are kept unchanged. An empty table stays empty.
    """
    found = repeated_lines(docs.where(F.col("doc_id").isNotNull()), size).withColumnRenamed("repeated", "_repeated")
    gone = F.coalesce(F.col("_repeated"), F.expr("array()").cast("array<int>"))
    kept = F.array_join(F.filter(_lines(), lambda x, i: ~F.array_contains(gone, i)), "\n")
    return (docs.join(found, "doc_id", "left")
            .withColumns({"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines())).cast("long"),
                          "n_removed": F.size(gone).cast("long"),
                          "text": F.when(F.size(gone) == 0, F.col("text")).otherwise(kept)})
            .drop("_repeated"))
