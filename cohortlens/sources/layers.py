"""The storage layers of a study run under one root: raw, curated, analytics, results, metadata.

raw        headered CSV per table, values unchanged (see ``extract.land_raw``)
builds     one folder per rebuild: curated/<table>/ in it is plain Parquet, partitioned by site_id
published  one folder per publication of a study version: analytics/<study id>/<version>/ in it has the
           cohort as Parquet and as sorted CSV

A rebuild never deletes. It goes to a new folder, recorded in an append-only ``_versions`` log once all its
tables are complete, so readers get all tables of the latest rebuild or all of the one before, and each
folder can be read as it is by any tool. Earlier ones stay on storage.
results    per-run reports, one folder per run id, never rewritten
metadata   the append-only run audit, quarantined rows and the latest-run pointer
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from cohortlens.sources.extract import CSV_READ, CSV_WRITE, schema_fingerprint
from cohortlens.sources.versions import current_version, new_version, record_version
from cohortlens.study import DATE_COLUMNS, PROVENANCE_COLUMNS, Study

# Curated schemas, declared so partition values such as "01" stay text and dates stay dates.
CURATED_SCHEMAS: dict[str, StructType] = {
    "patients": StructType([StructField("patient_id", StringType()), StructField("birth_date", DateType()),
                            StructField("sex", StringType()), StructField("race", StringType()),
                            StructField("site_id", StringType())]),
    "encounters": StructType([StructField("encounter_id", StringType()), StructField("patient_id", StringType()),
                              StructField("encounter_date", DateType()), StructField("encounter_type", StringType()),
                              StructField("site_id", StringType())]),
    "diagnoses": StructType([StructField("patient_id", StringType()), StructField("diagnosis_code", StringType()),
                             StructField("diagnosis_date", DateType()), StructField("site_id", StringType())]),
    "injections": StructType([StructField("patient_id", StringType()), StructField("medication", StringType()),
                              StructField("injection_date", DateType()), StructField("eye", StringType()),
                              StructField("site_id", StringType()), StructField("lot_number", StringType())]),
    "visual_acuity": StructType([StructField("patient_id", StringType()), StructField("measurement_date", DateType()),
                                 StructField("eye", StringType()), StructField("va_snellen", StringType()),
                                 StructField("logmar", DoubleType()), StructField("site_id", StringType())]),
}


def layer(root: str, name: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), name, *parts])


def write_curated(curated: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the curated tables as Parquet partitioned by site_id, replacing all of an earlier build.

    A blank site becomes null so it lands in the null partition rather than disappearing.
    Returns rows written per table and site, counted from what was written.
    """
    spark = next(iter(curated.values())).sparkSession
    counts, folder = None, new_version(layer(root, "builds"))
    for name, df in curated.items():
        site = F.when(F.regexp_replace(F.col("site_id"), r"^\s+|\s+$", "") != "", F.col("site_id"))
        path = f"{folder}/curated/{name}"
        df.withColumn("site_id", site).write.partitionBy("site_id").parquet(path)
        c = (spark.read.schema(CURATED_SCHEMAS[name]).parquet(path).groupBy("site_id").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "site_id", "n_rows"))
        counts = c if counts is None else counts.unionByName(c)
    record_version(spark, layer(root, "builds"), folder)
    return counts


def read_curated_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(CURATED_SCHEMAS[name]).parquet(
        f"{current_version(spark, layer(root, 'builds'))}/curated/{name}")


def read_curated(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The curated layer with declared types; a filter on site_id prunes partitions."""
    return {t: read_curated_table(spark, root, t) for t in CURATED_SCHEMAS}


def profile_curated(curated: dict[str, DataFrame]) -> DataFrame:
    """Per table and site: rows and the range of the table's own date column."""
    out = None
    for name, df in curated.items():
        d = DATE_COLUMNS[name]
        p = df.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min(d).alias("min_date"),
                                      F.max(d).alias("max_date")).select(F.lit(name).alias("table_name"), "site_id",
                                                                          "n_rows", "min_date", "max_date")
        out = p if out is None else out.unionByName(p)
    return out


def publish_cohort(cohort: DataFrame, root: str, study: Study) -> DataFrame:
    """Save the enriched cohort for one study id and version as Parquet and as sorted headered CSV.

    Both copies are written from the saved Parquet, so they hold the same rows, and replace an earlier publication
    of that study version together. Returns the rows read back from the Parquet copy.
    """
    spark, log = cohort.sparkSession, _publications(root, study)
    folder = new_version(log)
    cohort.write.parquet(_analytics(folder, study, "parquet"))
    saved = spark.read.parquet(_analytics(folder, study, "parquet"))
    saved.orderBy("patient_id").write.options(**CSV_WRITE).csv(_analytics(folder, study, "csv"))
    record_version(spark, log, folder)
    return saved


def _publications(root: str, study: Study) -> str:
    return layer(root, "published", study.study_id, study.version)


def _analytics(folder: str, study: Study, fmt: str) -> str:
    return f"{folder}/analytics/{study.study_id}/{study.version}/{fmt}"


def read_published_csv(spark: SparkSession, root: str, study: Study, schema: StructType) -> DataFrame:
    folder = current_version(spark, _publications(root, study))
    return spark.read.schema(schema).options(**CSV_READ).csv(_analytics(folder, study, "csv"))


def write_report(df: DataFrame, root: str, run_id: str, report: str, fmt: str = "json") -> int:
    """Write one report of a run under results/<run_id>/<report>; fails rather than overwrite."""
    path = layer(root, "results", run_id, report)
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        flat = df.select([F.to_json(F.col(c)).alias(c) if str(t).startswith("array") else F.col(c)
                          for c, t in df.dtypes])
        flat.write.mode("errorifexists").options(**CSV_WRITE).csv(path)
    else:
        writer.json(path)
    return df.sparkSession.read.json(path).count() if fmt == "json" else \
        df.sparkSession.read.option("header", "true").csv(path).count()


def write_metadata(df: DataFrame, root: str, run_id: str, name: str) -> None:
    """Write a table about a run under metadata/<name>/<run_id>: quarantined rows as CSV, others as JSON."""
    path = layer(root, "metadata", name, run_id)
    if name == "quarantine":
        df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)
    else:
        df.write.mode("errorifexists").json(path)


def audit_rows(spark: SparkSession, run_id: str, stage: str, frames: dict[str, DataFrame], counts: dict[str, int],
               study: Study) -> DataFrame:
    rows = [(run_id, stage, name, int(counts[name]),
             schema_fingerprint([c for c in df.columns if c not in PROVENANCE_COLUMNS]), study.config_sha256())
            for name, df in frames.items()]
    schema = "run_id string, stage string, table_name string, n_rows bigint, fingerprint string, config_sha256 string"
    return spark.createDataFrame(rows, schema)


def append_audit(rows: DataFrame, root: str) -> None:
    """Append to the run audit; earlier runs' rows are never rewritten."""
    rows.write.mode("append").parquet(layer(root, "metadata", "run_audit"))


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(layer(root, "metadata", "run_audit"))


def write_latest_run(spark: SparkSession, root: str, run_id: str, summary: dict) -> None:
    """Append this run to metadata/runs; the latest run is the one with the latest time."""
    doc = json.dumps({"run_id": run_id, **summary}, sort_keys=True, default=str)
    spark.createDataFrame([(time.time_ns(), run_id, doc)], "at bigint, run_id string, summary string").write.mode(
        "append").parquet(layer(root, "metadata", "runs"))


def latest_run(spark: SparkSession, root: str) -> str | None:
    row = spark.read.parquet(layer(root, "metadata", "runs")).agg(F.max_by("run_id", "at").alias("r")).first()
    return row["r"] if row else None
