"""Streaming jobs over a stored feed, with their state kept per source.

State, stream progress and output live under the shared folder in a
location derived from the source path, so running a job again resumes
from its progress instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import correction_volume
from cumulus.plans.jobs import source_key
from cumulus.plans.revisions import REVISIONS_TABLE
from cumulus.session import work_path
from cumulus.sources.feed import read_parquet_feed
from cumulus.streaming import revisions as streaming
from cumulus.streaming.correction_volume import run_cell_sketches


def revisions_source(source_dir: str) -> str:
    """Stream source of the stored corrections table.

    A file stream reads a folder or a glob; the stored table is one file
    beside other tables, so it is named through a glob that matches only it.
    """
    return f"{source_dir.rstrip('/')}/{{{REVISIONS_TABLE}.parquet}}"


def stream_state(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder of a job's state: one for each source and version of its corrections file.

    A replaced file is a new feed, which the old progress says nothing about.
    """
    version = (spark.read.parquet(revisions_source(source_dir))
               .select(F.col("_metadata.file_modification_time").alias("at"), F.col("_metadata.file_size").alias("size"))
               .agg(F.max("at").cast("string"), F.max("size")).first())
    return work_path(spark, job, source_key(f"{source_dir.rstrip('/')} {version[0]} {version[1]}"))


def stream_revisions_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the corrections feed into a table of current winners per cell."""
    base = stream_state(spark, "revision_upsert", source_dir)
    source = revisions_source(source_dir)
    return streaming.run_revision_upsert(spark, source, f"{base}/winner_batches", f"{base}/batch_progress")


def stream_latest_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the corrected latest-day country table current from the corrections stream."""
    base = stream_state(spark, "latest_totals_stream", source_dir)
    source = revisions_source(source_dir)
    feed = read_parquet_feed(spark, source_dir)
    return streaming.run_latest_totals_stream(spark, feed, source, f"{base}/state_batches",
                                              f"{base}/country_versions", f"{base}/batch_progress")


def cell_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored sketches of corrected cells, after adding what the feed has new."""
    base = stream_state(spark, "cell_sketches", source_dir)
    return run_cell_sketches(spark, revisions_source(source_dir), f"{base}/sketch_batches", f"{base}/batch_progress")


def correction_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert on weeks in which a country's history was corrected far more than usual."""
    return correction_volume.correction_bursts(cell_sketches(spark, source_dir))


def corrected_cells_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each outcome's history was corrected in the four weeks up to every day."""
    return correction_volume.trailing_cells(cell_sketches(spark, source_dir))
