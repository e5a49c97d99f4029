"""Reading delivered extracts and landing them unchanged as headered CSV (the raw layer)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.study import DECLARED_COLUMNS, PROVENANCE_COLUMNS, TABLES

# CSV options that keep text exactly: no whitespace trimming, empty strings distinct from nulls.
CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "emptyValue": '""', "escapeQuotes": "true"}
CSV_READ = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One delivered table from ``folder/<table>.parquet``; every clinical column is text."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_extract(spark: SparkSession, folder: str, tables=TABLES) -> dict[str, DataFrame]:
    """The five clinical tables of a delivered extract, every column kept (drifted ones included)."""
    return {t: read_table(spark, folder, t) for t in tables}


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a raw table without the provenance columns."""
    return [c for c in df.columns if c not in PROVENANCE_COLUMNS]


def schema_fingerprint(columns) -> str:
    """First 12 hex digits of SHA-256 over the sorted column names joined by a vertical bar."""
    return hashlib.sha256("|".join(sorted(columns)).encode()).hexdigest()[:12]


def profile_extract(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column read: rows, nulls and blank values (empty after stripping).

    One aggregation per table; the per-column counts are unpivoted with ``stack``.
    """
    parts = []
    for name, df in tables.items():
        cols = data_columns(df)
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            aggs.append(F.count_if(F.regexp_replace(F.col(c).cast("string"), r"^\s+|\s+$", "") == "").alias(f"b{i}"))
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.lit(name).alias("table_name"), "n_rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"),
                                         F.col(f"b{i}").alias("n_blank")) for i, c in enumerate(cols)])).alias("c"))
        parts.append(stacked.select("table_name", "c.column_name", "n_rows", "c.n_null", "c.n_blank"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_raw_csv(df: DataFrame, path: str) -> str:
    """Write a table as a new headered-CSV version at ``path``, values unchanged (white space kept,
    empty strings quoted). Returns the version folder."""
    from cohortlens.sources.versions import write_version
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    # Quoted line breaks keep Spark from splitting a file among readers, so files stay small enough for one.
    return write_version(text, path, fmt="csv", options={**CSV_WRITE, "maxRecordsPerFile": "1000000"})


def read_raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a raw-layer CSV folder with every column as text, keeping empty strings and white space."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def land_raw(spark: SparkSession, tables: dict[str, DataFrame], raw_root: str) -> DataFrame:
    """Write each table under ``raw_root/<table>/`` and prove the copy exact.

    rows_equal matches landed rows one to one with input rows (multiset difference), compared as
    text with white space significant.
    """
    rows = []
    for name, df in tables.items():
        path = write_raw_csv(df, f"{raw_root.rstrip('/')}/{name}")
        text_in = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
        landed = read_raw_csv(spark, path, df.columns)
        # Equal rows of both copies meet in one group, so each copy is read once.
        both = (text_in.withColumns({"_in": F.lit(1), "_landed": F.lit(0)})
                .unionByName(landed.withColumns({"_in": F.lit(0), "_landed": F.lit(1)})))
        matched = both.groupBy(*df.columns).agg(F.sum("_in").alias("_in"), F.sum("_landed").alias("_landed"))
        stats = matched.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for n, name in (
            (F.col("_in"), "rows_in"), (F.col("_landed"), "rows_landed"), (F.least("_in", "_landed"), "rows_equal"))])
        rows.append(stats.select(F.lit(name).alias("table_name"), "rows_in", "rows_landed", "rows_equal"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def declared(table: str) -> tuple[str, ...]:
    return DECLARED_COLUMNS[table]
