"""Data-quality jobs over a stored feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import crosswalk, quality, series
from cumulus.operators.revisions import revision_cells
from cumulus.operators.snapshots import latest_snapshot
from cumulus.plans.jobs import source_key, write_days
from cumulus.plans.revisions import REVISIONS_TABLE, read_revisions
from cumulus.session import work_path
from cumulus.sources.feed import WIDE_TABLES, read_parquet_feed


def wide_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column header of both wide tables, classified.

    Reads only the Parquet footers, so it also reports on tables whose
    headers would make ingest fail.
    """
    base = source_dir.rstrip("/")
    headers = {o: spark.read.parquet(f"{base}/{name}.parquet").columns
               for o, name in WIDE_TABLES.items()}
    return quality.header_report(spark, headers)


def coverage_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-outcome profile: rows, places, countries, day range, missing and negative cells."""
    return quality.coverage_by_outcome(read_parquet_feed(spark, source_dir))


def location_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per place with its rows in each table and coordinate agreement."""
    return quality.location_catalog(read_parquet_feed(spark, source_dir))


def unmatched_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places reported in only one of the two wide tables."""
    return quality.unmatched_locations(read_parquet_feed(spark, source_dir))


def duplicate_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places listed more than once per table: exact copies versus conflicting rows."""
    return quality.duplicate_locations(read_parquet_feed(spark, source_dir))


def name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings equal up to white space, case or Unicode form."""
    return quality.name_variants(read_parquet_feed(spark, source_dir))


def place_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Misspelt places of the deaths table and the corrections, with their spelling in the confirmed table."""
    feed, place = read_parquet_feed(spark, source_dir), ["country", "province"]
    corrections = revision_cells(read_revisions(spark, source_dir)).select(F.lit(REVISIONS_TABLE).alias("source"), *place)
    used = feed.tables["deaths"].keys().select(F.lit(WIDE_TABLES["deaths"]).alias("source"), *place).unionByName(corrections)
    return crosswalk.place_crosswalk(feed.tables["confirmed"].keys(), used)


def downward_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days where a place's cumulative count falls below the day before."""
    return quality.downward_corrections_of_feed(read_parquet_feed(spark, source_dir))


def feed_day_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places that start reporting late, stop early or never report, per outcome."""
    return quality.feed_day_gaps_of_feed(read_parquet_feed(spark, source_dir))


def repaired_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each place's daily counts beside the closest series that never falls."""
    return series.repaired_feed(read_parquet_feed(spark, source_dir))


def quarantine_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and negative cells of the case facts, with the reason."""
    return quality.quarantine_cells(read_parquet_feed(spark, source_dir).facts())


def approx_distinct_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct places per country of the confirmed table."""
    return quality.approx_distinct_locations(read_parquet_feed(spark, source_dir).tables["confirmed"])


def location_ratio_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of the per-place death rate on the latest day."""
    feed = read_parquet_feed(spark, source_dir)
    days = [feed.last_day] if feed.last_day else []
    return quality.location_ratio_quantiles(latest_snapshot(feed.facts(days=days)))


def write_quarantine(spark: SparkSession, source_dir: str, quarantine_path: str,
                     clean_path: str) -> dict[str, int]:
    """Split the facts into a quarantine table and clean facts partitioned by date.

    The facts are reshaped once per table written; both outputs together
    hold every fact exactly once. Returns the row count of each table,
    read back from storage.
    """
    feed = read_parquet_feed(spark, source_dir)
    quality.quarantine_cells(feed.facts()).write.mode("overwrite").parquet(quarantine_path)
    write_days(quality.clean_cells(feed.facts_by_day()), clean_path)
    return {"quarantine": spark.read.parquet(quarantine_path).count(),
            "clean": spark.read.parquet(clean_path).count()}


def store_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store quarantined cells and clean facts in tables kept per source; returns the quarantined cells."""
    base = work_path(spark, "quarantine", source_key(source_dir))
    write_quarantine(spark, source_dir, f"{base}/cells", f"{base}/clean_facts")
    return spark.read.parquet(f"{base}/cells")
