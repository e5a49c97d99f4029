"""Jobs over a folder of tables: each reads ``<table>.parquet`` and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, jaccard_join, line_dedup, packing, personal_data, quality_gam, sharding, simhash, substring_dedup

MODEL_ROWS = 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and where."""
    return decontamination.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages of three or more lines kept only where they first occur."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of equal bytes."""
    return sharding.shard_by_bytes(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document. Labels of a quarter of the documents are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = quality_gam.fit(*quality_gam.labelled_sample(docs, labels.where(~held_out), "quality", MODEL_ROWS))
    return quality_gam.with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document, with its sequence and a checksum of its token ids. The
    tokenizer defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: sets of four-word n-grams that are 85% alike."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), shingle=4, percent=85)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of what fixed patterns find, and all
    spans, with those that context adds."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    counts = [personal_data.count_of(kind, F.col("base")).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
                        F.size("added").cast("long").alias("n_added"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one repeats, and a checksum of the rest."""
    return substring_dedup.drop_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and its group of near copies, at most 2 bits apart."""
    return simhash.near_copies(_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
