"""Row selections over case facts: date ranges, countries and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.joins import join_checked

PLACE_KEY = ["country", "province", "lat", "lon"]


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def filter_date_range(facts: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Facts with start <= date <= end; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    return facts.filter(cond)


def filter_equals(facts: DataFrame, **values: str) -> DataFrame:
    """Exact, case-sensitive match on the named columns."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return facts.filter(cond)


def latest_snapshot(facts: DataFrame) -> DataFrame:
    """Facts on the greatest date of the facts, as they are.

    The date is an uncorrelated scalar subquery, so on a table partitioned
    by date it becomes a partition filter.
    """
    return facts.filter(F.col("date") == facts.agg(F.max("date")).scalar())


def previous_day_snapshot(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Facts of the day before `as_of`; empty when the feed is stale."""
    return facts.filter(F.col("date") == F.lit(as_of - dt.timedelta(days=1)))


def latest_per_country(facts: DataFrame) -> DataFrame:
    """Each country's facts on that country's own greatest date.

    The per-country dates form a table with one row per country, joined
    back on (country, date); it is broadcast once counted small, so the
    facts are not shuffled. A window over country instead would put a
    large country's rows into one task.
    """
    last = facts.groupBy("country").agg(F.max("date").alias("date"))
    return join_checked(facts, last, ["country", "date"], "left_semi")
