"""From raw documents to training sequences: filter, clean, deduplicate, decontaminate and pack.

Every stage takes all documents that the one before kept. ``run`` writes each stage's result as
Parquet in the shared folder and goes on from there, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.jaccard_join import drop_near_copies
from cohortlens.llm.line_dedup import drop_repeated_lines
from cohortlens.llm.packing import pack
from cohortlens.llm.quality_gam import fit, labelled_sample, with_score
from cohortlens.session import materialize

LABELLED_ROWS = 20_000
LEAST_QUALITY = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on ``labels``, doesn't take for junk."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit(*labelled_sample(docs, labels, "quality", LABELLED_ROWS))
    return with_score(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of lines that earlier ones have; texts with nothing left go."""
    cleaned = drop_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is 80% alike in five-word sequences."""
    return drop_near_copies(docs).select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training, with the tokenizer in the folder that TOKENIZER_DIR names."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
