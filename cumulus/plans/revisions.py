"""Jobs over the corrections feed, alone or merged into the case facts.

Merged outputs that concern one day or one country ask the feed only for
those facts and keep only the winners of the same cells: the merge works
cell by cell, so restricting both sides first gives the same rows as
restricting the full merge afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import revisions as rv
from cumulus.operators import summaries, totals
from cumulus.operators.joins import sized
from cumulus.operators.snapshots import as_date, filter_date_range, filter_equals
from cumulus.sources.feed import CaseFeed, read_parquet_feed

REVISIONS_TABLE = "case_revisions"

DEFAULT_COUNTRY = "Mirovia"
DEFAULT_OUTCOME = "confirmed"


def read_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{REVISIONS_TABLE}.parquet")


def _cutoff(value: dt.datetime | str | None) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def latest_revision_per_key(spark: SparkSession, source_dir: str,
                            cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Winning revision of every corrected cell, with its number of revisions."""
    return rv.latest_revision_per_key(read_revisions(spark, source_dir), _cutoff(cutoff))


def revision_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells whose winner rests on the revision-id tie-break."""
    return rv.revision_ties(read_revisions(spark, source_dir))


def revision_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct revisions per outcome by days of lateness."""
    return rv.revision_lag_profile(read_revisions(spark, source_dir))


def revision_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volume of published corrections per outcome."""
    return rv.revision_volume_by_day(read_revisions(spark, source_dir))


def _winners(spark, source_dir, cutoff=None) -> DataFrame:
    return rv.latest_revision_per_key(read_revisions(spark, source_dir), _cutoff(cutoff))


def orphan_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning corrections whose cell matches no case fact: the rows a merge inserts."""
    feed = read_parquet_feed(spark, source_dir)
    return rv.unmatched_winners(_winners(spark, source_dir), feed.keys(), feed.days)


def merged_facts(feed: CaseFeed, winners: DataFrame, days: list[dt.date] | None = None,
                 outcomes: list[str] | None = None, country: str | None = None) -> DataFrame:
    """Case facts of the feed with `winners` merged, restricted alike on both sides.

    The winners are materialized once and serve both the update of matching
    facts and the inserts of unmatched cells.
    """
    facts = feed.facts(days=days, outcomes=outcomes, country=country)
    winners, _ = sized(winners)
    unmatched = rv.unmatched_winners(winners, feed.keys(), feed.days)
    return rv.merge_revisions(facts, winners, unmatched)


def apply_revisions(spark: SparkSession, source_dir: str,
                    cutoff: dt.datetime | str | None = None) -> DataFrame:
    """All case facts with the winners of revisions released up to `cutoff` merged in."""
    feed = read_parquet_feed(spark, source_dir)
    return merged_facts(feed, _winners(spark, source_dir, cutoff))


def revised_latest_facts(feed: CaseFeed, winners: DataFrame) -> DataFrame:
    """Merged facts from the feed's last day on; they include the merged latest day.

    When the wide tables have rows, no merged fact predates the last day
    and is latest, so earlier days are never read. Without rows, every
    winner is an insert and all of them are kept.
    """
    if feed.last_day is None or not feed.has_rows():
        return merged_facts(feed, winners, days=[])
    recent = winners.filter(F.col("report_date") >= F.lit(feed.last_day))
    return merged_facts(feed, recent, days=[feed.last_day])


def revised_latest_totals(spark: SparkSession, source_dir: str,
                          cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Latest-day country table after merging all corrections."""
    feed = read_parquet_feed(spark, source_dir)
    merged = revised_latest_facts(feed, _winners(spark, source_dir, cutoff))
    return summaries.latest_totals(merged)


def revised_country_series(spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY,
                           outcome: str = DEFAULT_OUTCOME, start: dt.date | str | None = None,
                           end: dt.date | str | None = None,
                           cutoff: dt.datetime | str | None = None) -> DataFrame:
    """A country's daily strict series on the merged facts."""
    feed = read_parquet_feed(spark, source_dir)
    start, end = as_date(start), as_date(end)
    winners = filter_date_range(
        filter_equals(_winners(spark, source_dir, cutoff), country=country, outcome=outcome)
        .withColumnRenamed("report_date", "date"), start, end).withColumnRenamed("date", "report_date")
    merged = merged_facts(feed, winners, days=feed.days_between(start, end),
                          outcomes=[outcome], country=country)
    merged = filter_equals(filter_date_range(merged, start, end), country=country, outcome=outcome)
    return totals.country_daily_series(merged).select("country", "date", "total_cases")


def revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose latest-day totals change once all corrections are merged."""
    feed = read_parquet_feed(spark, source_dir)
    days = [feed.last_day] if feed.last_day else []
    before = summaries.latest_totals(feed.facts(days=days)).select(
        "country", F.col("confirmed").alias("confirmed_before"),
        F.col("deaths").alias("deaths_before"))
    after = summaries.latest_totals(revised_latest_facts(feed, _winners(spark, source_dir))).select(
        "country", F.col("confirmed").alias("confirmed_after"), F.col("deaths").alias("deaths_after"))
    both = before.join(after, "country", "full")
    changed = (~F.col("confirmed_before").eqNullSafe(F.col("confirmed_after"))
               | ~F.col("deaths_before").eqNullSafe(F.col("deaths_after")))
    return (both.filter(changed)
            .select("country", "confirmed_before", "confirmed_after", "deaths_before", "deaths_after")
            .orderBy("country"))
