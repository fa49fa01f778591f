"""How many cells corrections touch, from stored sketches.

One sketch per release day, outcome and country stands for the set of cells
corrected then. Sketches of any days, countries and deliveries can be merged,
and a cell that comes again changes nothing, so the number of distinct cells
of any period follows without reading the corrections again. Daily counts
could not be added up: a cell corrected on two days would count twice.

Counts up to a few hundred are practically exact; the standard error of
greater ones is 0.8%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.revisions import CELL_KEY, revision_cells

SKETCH_SCHEMA = "released_on date, outcome string, country string, cells binary"
SKETCH_BITS = 14  # 2**14 registers: a standard error of 1.04 / 2**7


def cell_sketches(revisions: DataFrame) -> DataFrame:
    """(released_on, outcome, country, cells): a sketch of the cells corrected on each day."""
    return (revision_cells(revisions).withColumn("released_on", F.to_date("released_at"))
            .groupBy("released_on", "outcome", "country")
            .agg(F.hll_sketch_agg(F.xxhash64(*CELL_KEY), SKETCH_BITS).alias("cells")))


def merged_count(sketches: DataFrame, *by: str) -> DataFrame:
    """The columns `by` and corrected_cells, the distinct cells of all sketches of a group."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("corrected_cells"))


def corrected_cells(sketches: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """(outcome, country, corrected_cells) of the corrections released from `start` to `end` inclusive."""
    day = F.col("released_on")
    if start is not None:
        sketches = sketches.filter(day >= F.lit(start))
    if end is not None:
        sketches = sketches.filter(day <= F.lit(end))
    return merged_count(sketches, "outcome", "country")


def trailing_cells(sketches: DataFrame, days: int = 28) -> DataFrame:
    """(date, outcome, corrected_cells): cells corrected in the `days` days up to each date.

    Dates run from an outcome's first release to its last; one without any
    correction in its period has no row.
    """
    daily = sketches.groupBy("outcome", "released_on").agg(F.hll_union_agg("cells").alias("cells"))
    last = daily.groupBy("outcome").agg(F.max("released_on").alias("last"))
    date = F.explode(F.sequence("released_on", F.least(F.date_add("released_on", days - 1), "last")))
    return merged_count(daily.join(last, "outcome").select(date.alias("date"), "outcome", "cells"), "date", "outcome")


def correction_bursts(sketches: DataFrame, factor: int = 3, least: int = 5, weeks: int = 12) -> DataFrame:
    """(week, outcome, country, corrected_cells, usual_cells): weeks with unusually many corrections.

    A week (named by its Monday) is a burst if a country's corrections touch
    at least `least` cells and more than `factor` times the average of the
    `weeks` weeks before. Weeks without corrections count as zero there. The
    first `weeks` weeks of all corrections have too little before them and
    are not judged.
    """
    week = F.to_date(F.date_trunc("week", "released_on"))
    weekly = merged_count(sketches.withColumn("week", week), "week", "outcome", "country")
    first = sketches.agg(F.min(week)).first()[0]
    before = (Window.partitionBy("outcome", "country").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -7))
    total = F.coalesce(F.sum("corrected_cells").over(before), F.lit(0))
    return (weekly.withColumn("total", total)
            .filter((F.col("week") >= F.date_add(F.lit(first).cast("date"), 7 * weeks)) & (F.col("corrected_cells") >= least)
                    & (F.col("corrected_cells") * weeks > F.col("total") * factor))
            .select("week", "outcome", "country", "corrected_cells", (F.col("total") / weeks).alias("usual_cells")))
