"""Dashboard queries over a stored feed, one job per dashboard output.

Each job opens the feed at `source_dir`, asks it only for the days,
outcomes and country the output depends on, and applies the operators.
Latest-day outputs read one day column of each wide table; series read
the requested range; whole-table outputs read everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import browse, maps, series, summaries, totals
from cumulus.operators.snapshots import (as_date, filter_date_range, filter_equals,
                                         latest_snapshot, previous_day_snapshot)
from cumulus.sources.feed import DAYS_PER_BLOCK, CaseFeed, read_parquet_feed
from cumulus.session import today

DEFAULT_COUNTRY = "Mirovia"
DEFAULT_OUTCOME = "confirmed"


def _latest(feed: CaseFeed, **restrict) -> DataFrame:
    """Facts of the feed's last day: every other day column is pruned.

    Every wide row yields a fact for every day of the feed, so the greatest
    date of the facts is the feed's last day whenever there are facts.
    """
    days = [feed.last_day] if feed.last_day else []
    return feed.facts(days=days, **restrict)


def load_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """All case facts of the feed: one row per wide row, day and outcome."""
    return read_parquet_feed(spark, source_dir).facts()


def latest_snapshot_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All case facts of the latest day, unchanged."""
    return latest_snapshot(_latest(read_parquet_feed(spark, source_dir)))


def previous_day_facts(spark: SparkSession, source_dir: str,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """Case facts of the day before `as_of` (default today)."""
    feed = read_parquet_feed(spark, source_dir)
    as_of = as_date(as_of) or today(spark)
    day = as_of - dt.timedelta(days=1)
    return previous_day_snapshot(feed.facts(days=[day]), as_of)


def country_series(spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY,
                   outcome: str = DEFAULT_OUTCOME, start: dt.date | str | None = None,
                   end: dt.date | str | None = None) -> DataFrame:
    """Daily strict total of one country and outcome over a date range."""
    feed = read_parquet_feed(spark, source_dir)
    start, end = as_date(start), as_date(end)
    facts = feed.facts(days=feed.days_between(start, end), outcomes=[outcome], country=country)
    facts = filter_equals(filter_date_range(facts, start, end), country=country, outcome=outcome)
    return totals.country_daily_series(facts).select("country", "date", "total_cases")


def country_profile(spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY,
                    outcome: str = DEFAULT_OUTCOME, start: dt.date | str | None = None,
                    end: dt.date | str | None = None, lead_in_days: int = 15) -> DataFrame:
    """Country series with a month label, hiding the first `lead_in_days` days."""
    feed = read_parquet_feed(spark, source_dir)
    start = as_date(start) or feed.first_day
    end = as_date(end) or feed.last_day
    if start is None or end is None:
        shown_from = None
    else:
        shown_from = start + dt.timedelta(days=lead_in_days)
    shown = country_series(spark, source_dir, country, outcome,
                           shown_from if shown_from is not None else start, end)
    return (shown.select("date", "total_cases",
                         F.date_format("date", "MMM").alias("month"))
            .orderBy("date"))


def latest_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-day strict confirmed and deaths per country."""
    return summaries.latest_totals(_latest(read_parquet_feed(spark, source_dir)))


def latest_totals_search(spark: SparkSession, source_dir: str, query: str | None = None) -> DataFrame:
    """Latest-day country table filtered by a free-text search."""
    return browse.search_rows(latest_totals(spark, source_dir), query).orderBy("country")


def latest_totals_page(spark: SparkSession, source_dir: str, sort_by: str = "country",
                       ascending: bool = True, page: int = 0, size: int = 8) -> DataFrame:
    """One sorted page of the latest-day country table."""
    if sort_by not in ("country", "confirmed", "deaths"):
        raise ValueError(f"cannot sort by {sort_by!r}")
    return browse.table_page(latest_totals(spark, source_dir), sort_by, ascending,
                             page, size, tie_break="country")


def all_dates_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-country case-days over all dates, as right-aligned text."""
    return summaries.all_dates_totals(read_parquet_feed(spark, source_dir).facts())


def bubble_points(spark: SparkSession, source_dir: str, outcome: str = DEFAULT_OUTCOME,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Previous-day total per place with tooltip and bubble size."""
    feed = read_parquet_feed(spark, source_dir)
    as_of = as_date(as_of) or today(spark)
    day = as_of - dt.timedelta(days=1)
    snapshot = previous_day_snapshot(feed.facts(days=[day], outcomes=[outcome]), as_of)
    return maps.bubble_points(snapshot, outcome)


def marker_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest positive total per place and outcome, ready for map layers."""
    return maps.marker_layers(latest_snapshot(_latest(read_parquet_feed(spark, source_dir))))


def marker_layer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of markers and total count per map layer."""
    return maps.marker_layer_summary(marker_layers(spark, source_dir))


def marker_tiles(spark: SparkSession, source_dir: str, max_zoom: int = 10) -> DataFrame:
    """Markers of the latest day combined per map tile at every zoom level."""
    return maps.marker_tiles(marker_layers(spark, source_dir), max_zoom)


def doubling_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, outcome and day: the days in which the cumulative total last doubled."""
    return series.doubling_times(read_parquet_feed(spark, source_dir).facts())


def date_sequence(spark: SparkSession, source_dir: str, start: dt.date | str | None = None,
                  end: dt.date | str | None = None) -> DataFrame:
    """Every country's daily totals on an unbroken calendar, so that days without data show as gaps.

    The range may reach beyond the feed's days, which are the default.
    """
    feed = read_parquet_feed(spark, source_dir)
    start, end = as_date(start) or feed.first_day, as_date(end) or feed.last_day
    if not feed.days:
        start, end = dt.date.max, dt.date.min  # no facts, so no series
    daily = totals.sum_by_country_date(feed.facts(days=feed.days_between(start, end)))
    return series.on_calendar(daily, feed.keys().select("country", "outcome").distinct(), start, end)


def global_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """World totals and death rate on the latest day, as text."""
    return summaries.global_outcomes(_latest(read_parquet_feed(spark, source_dir)))


def country_outcomes(spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's latest-day totals and death rate, as text."""
    feed = read_parquet_feed(spark, source_dir)
    return summaries.country_outcomes(_latest(feed, country=country), country)


def country_outcomes_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-day totals, ratio and percentage of every country."""
    return summaries.country_outcomes_all(_latest(read_parquet_feed(spark, source_dir)))


def highlights(spark: SparkSession, source_dir: str, country: str = DEFAULT_COUNTRY,
               template: str = summaries.DEFAULT_TEMPLATE) -> DataFrame:
    """World and country summary sentences for the latest day."""
    return summaries.highlights(_latest(read_parquet_feed(spark, source_dir)), country, template)


def highlights_all(spark: SparkSession, source_dir: str,
                   template: str = summaries.DEFAULT_TEMPLATE) -> DataFrame:
    """Summary sentences of every country."""
    return summaries.highlights_all(_latest(read_parquet_feed(spark, source_dir)), template)


def filter_options(spark: SparkSession, source_dir: str, search: str | None = None) -> DataFrame:
    """Valid dashboard parameters: countries, outcomes, first and last date.

    Every wide row has a fact on every day, so the facts of the first and
    last day carry every country, every outcome and both date bounds.
    """
    feed = read_parquet_feed(spark, source_dir)
    days = sorted({d for d in (feed.first_day, feed.last_day) if d is not None})
    return browse.filter_options(feed.facts(days=days), search)


def feed_freshness(spark: SparkSession, source_dir: str,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """Per outcome: last date with facts, filled cells on it and days behind as_of - 1."""
    feed = read_parquet_feed(spark, source_dir)
    as_of = as_date(as_of) or today(spark)
    per_outcome = latest_snapshot(_latest(feed)).groupBy("outcome").agg(
        F.max("date").alias("last_date"), F.count("cases").alias("filled"))
    return per_outcome.select(
        "outcome", "last_date", "filled",
        F.datediff(F.lit(as_of - dt.timedelta(days=1)), F.col("last_date")).alias("days_behind"))


def sum_by_country_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict daily total per country and outcome over the whole feed."""
    return totals.sum_by_country_date(read_parquet_feed(spark, source_dir).facts())


def sum_by_country_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict total per country and outcome over every date (case-days)."""
    return totals.sum_by_country_outcome(read_parquet_feed(spark, source_dir).facts())


def sum_by_location(spark: SparkSession, source_dir: str,
                    day: dt.date | str | None = None) -> DataFrame:
    """Strict total and row count per place and outcome on one date (default latest)."""
    feed = read_parquet_feed(spark, source_dir)
    day = as_date(day) or feed.last_day
    facts = feed.facts(days=[day] if day else [])
    return totals.sum_by_location(facts.filter(F.col("date") == F.lit(day)) if day else facts)


def country_daily_increase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily new counts per country and outcome, derived from the cumulative totals."""
    return totals.country_daily_increase(read_parquet_feed(spark, source_dir).facts())


def daily_cross_tab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict confirmed and deaths per country and date."""
    feed = read_parquet_feed(spark, source_dir)
    return totals.daily_cross_tab(feed.blocks(feed.days), feed.days, DAYS_PER_BLOCK)


def global_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """World total, fact count and missing cells per date and outcome."""
    return totals.global_daily_totals(read_parquet_feed(spark, source_dir).facts())


def global_rate_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """World confirmed, deaths and death rate per date."""
    return summaries.global_rate_by_date(read_parquet_feed(spark, source_dir).facts())
