"""Prepares a corpus for training: clean, deduplicate, decontaminate, then pack.

Each stage takes (spark, docs, source_dir) and works on everything the stage
before it kept; its result is stored before the next one starts. All but the
last return the columns of `docs`, whatever these are called, and treat a
null text as an empty one. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import decontaminate, line_dedup, packing, quality, simhash
from cumulus.llm.common import read_documents, saved, unused_name


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject.

    Each row is judged by its text alone, so repeated rows stay or go
    together. Without labels of both kinds nothing is rejected.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has.

    Rows without a doc_id keep all their lines. An `n_chars` column follows the text.
    """
    own = {c: unused_name(docs, f"own_{c}") for c in docs.columns if c.lower() in ("n_lines", "n_dropped")}
    kept = line_dedup.dedup_lines(docs.withColumnsRenamed(own)).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows that share this id all stay, and so do rows without an id.
    """
    copies = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; rows without an id stay."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    leaks = decontaminate.benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of all remaining documents, repeated rows and those without an id included."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
