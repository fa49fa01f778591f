"""Grouped totals of case facts.

Every total here is a declarative aggregate, so Spark computes a partial
aggregate in the same stage as the reshape and shuffles only one row per
group and task. Large or skewed countries therefore cost no more than
small ones at the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.aggregates import outcome_is, skip_null_sum, strict_sum
from cumulus.functions.text import death_ratio, percent_of_ratio
from cumulus.operators.reshape import date_of_position

LOCATION_KEY = ["country", "province", "lat", "lon"]


def sum_by_country_date(facts: DataFrame) -> DataFrame:
    """Strict total per (country, outcome, date)."""
    return (facts.groupBy("country", "outcome", "date")
            .agg(strict_sum("cases").alias("total_cases"))
            .select("country", "outcome", "date", "total_cases"))


def sum_by_country_outcome(facts: DataFrame) -> DataFrame:
    """Strict total per (country, outcome) over every date (case-days)."""
    return (facts.groupBy("country", "outcome")
            .agg(strict_sum("cases").alias("total_cases")))


def country_daily_series(facts: DataFrame) -> DataFrame:
    """Strict daily total per country, ordered by date."""
    return (facts.groupBy("country", "date")
            .agg(strict_sum("cases").alias("total_cases"))
            .orderBy("date", "country"))


def cross_tab(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Strict totals of confirmed and deaths side by side per key.

    One conditional aggregate per outcome replaces a pivot: a single pass,
    and a side with no facts is null rather than 0.
    """
    return facts.groupBy(*keys).agg(
        strict_sum("cases", outcome_is("confirmed")).alias("confirmed"),
        strict_sum("cases", outcome_is("deaths")).alias("deaths"),
    )


def daily_cross_tab(blocks: DataFrame, days: list[dt.date], size: int) -> DataFrame:
    """`cross_tab` per country and date of wide rows cut into blocks of `size` days, with one group per country and block."""
    sums = {o: [strict_sum(F.get("cells", F.lit(i)), outcome_is(o)).alias(f"{o}_{i}") for i in range(size)] for o in ("confirmed", "deaths")}
    grouped = blocks.groupBy("country", "block").agg(*sums["confirmed"], *sums["deaths"])
    cells = F.array(*[F.struct(*[F.col(f"{o}_{i}").alias(o) for o in sums]) for i in range(size)])
    return (grouped.select("country", "block", F.posexplode(cells).alias("i", "x")).withColumn("pos", F.expr(f"block * {size} + i"))
            .filter(F.col("pos") < len(days)).select("country", F.expr(date_of_position(days)).alias("date"), "x.confirmed", "x.deaths"))


def sum_by_location(facts: DataFrame) -> DataFrame:
    """Strict total and row count per (place, outcome); null coordinates are keys."""
    return (facts.groupBy(*LOCATION_KEY, "outcome")
            .agg(strict_sum("cases").alias("cases"), F.count(F.lit(1)).alias("n_rows")))


def outcome_totals(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Null-skipping confirmed and deaths totals, ratio and percentage per key.

    With no keys this is one row even over no facts, with totals 0.
    """
    totals = facts.groupBy(*keys).agg(
        skip_null_sum("cases", outcome_is("confirmed")).alias("confirmed"),
        skip_null_sum("cases", outcome_is("deaths")).alias("deaths"),
    )
    ratio = death_ratio(F.col("deaths"), F.col("confirmed"))
    return (totals.withColumn("ratio", ratio)
            .withColumn("percentage", percent_of_ratio(F.col("ratio"))))


def global_daily_totals(facts: DataFrame) -> DataFrame:
    """World total per (date, outcome), with fact and missing-cell counts."""
    return (facts.groupBy("date", "outcome")
            .agg(skip_null_sum("cases").alias("total"),
                 F.count(F.lit(1)).alias("places"),
                 (F.count(F.lit(1)) - F.count("cases")).alias("null_cells")))


def country_daily_increase(facts: DataFrame) -> DataFrame:
    """Daily new counts per country and outcome from the cumulative series.

    new_cases is the strict daily total minus the total of the day before;
    it is null when either total is null or the day before is not in the
    facts, and negative where history was revised downward (kept, not
    hidden). The window runs over each (country, outcome) series after the
    daily totals are aggregated, so it holds one row per day.
    """
    daily = sum_by_country_date(facts)
    w = Window.partitionBy("country", "outcome").orderBy("date")
    prev_date, prev_total = F.lag("date").over(w), F.lag("total_cases").over(w)
    follows = prev_date == F.date_sub(F.col("date"), 1)
    return daily.select("country", "outcome", "date", "total_cases",
                        F.when(follows, F.col("total_cases") - prev_total).alias("new_cases"))
