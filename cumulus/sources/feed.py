"""The case feed: one wide table per outcome, opened lazily.

A `CaseFeed` holds the wide DataFrames of the two outcomes together with
their validated headers. It hands out case facts restricted to the days,
outcomes and country a query needs, so that a latest-day query reads one
day column instead of every day of the feed.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.reshape import FACT_COLUMNS, FACT_SCHEMA, by_day, day_blocks, key_columns, sql_string, unpivot_days
from cumulus.sources.headers import WideLayout, validate

OUTCOMES = ("confirmed", "deaths")

# Table names of the stored feed, one per outcome.
WIDE_TABLES = {"confirmed": "confirmed_wide", "deaths": "deaths_wide"}

# Upper bound on column-disjoint scans of one wide table, and the fewest
# day columns worth a scan of their own.
MAX_DAY_SCANS = 8
MIN_DAYS_PER_SCAN = 64

# Days of a wide row that travel together when facts are gathered by day.
DAYS_PER_BLOCK = 10
DAYS_PER_STORED_BLOCK = 30  # if they are only stored: names and coordinates are sent less often


@dataclass(frozen=True)
class WideTable:
    """A wide table of one outcome with its validated header."""

    outcome: str
    df: DataFrame
    layout: WideLayout
    columnar: bool = True

    @classmethod
    def of(cls, df: DataFrame, outcome: str, columnar: bool = True) -> "WideTable":
        """Validate a wide table; `columnar` says whether its storage reads columns apart."""
        return cls(outcome, df, validate(df.columns, f"{outcome} table"), columnar)

    def column(self, fact_name: str) -> str:
        """Raw name of an identifier column ('country', 'province', 'lat', 'lon')."""
        return self.layout.identifiers[fact_name]

    @cached_property
    def input_splits(self) -> int:
        """Number of scan tasks Spark plans for the table (no data is read)."""
        return max(1, self.df.rdd.getNumPartitions())

    def day_scans(self, n_days: int, tables: int = 1) -> int:
        """How many column-disjoint scans to reshape `n_days` day columns with.

        A wide table stored in few large row groups gives few scan tasks,
        each unpivoting every day of its rows. Reading disjoint groups of
        day columns in separate scans multiplies the tasks without any
        shuffle; a table that already has a task per core gets one scan, and
        so does a row-oriented source such as CSV, where every scan would
        parse whole lines again.
        `tables` is the number of tables scanned side by side, which share
        the cores.
        """
        if not self.columnar:
            return 1
        cores = self.df.sparkSession.sparkContext.defaultParallelism
        wanted = math.ceil(cores / (self.input_splits * tables))
        return max(1, min(wanted, MAX_DAY_SCANS, n_days // MIN_DAYS_PER_SCAN))

    def keys(self) -> DataFrame:
        """Identifier columns of every row, named as in the case facts."""
        return self.df.selectExpr(f"{sql_string(self.outcome)} AS outcome",
                                  *key_columns(self.layout))


class CaseFeed:
    """Wide tables of the feed, keyed by outcome."""

    def __init__(self, tables: dict[str, WideTable]):
        if not tables:
            raise ValueError("a case feed needs at least one wide table")
        self.tables = dict(sorted(tables.items()))
        all_days: set[dt.date] = set()
        for t in self.tables.values():
            all_days.update(t.layout.days)
        self.days = sorted(all_days)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).df.sparkSession

    @property
    def first_day(self) -> dt.date | None:
        return self.days[0] if self.days else None

    @property
    def last_day(self) -> dt.date | None:
        return self.days[-1] if self.days else None

    def days_between(self, start: dt.date | None, end: dt.date | None) -> list[dt.date]:
        """Days of the feed from start to end inclusive; None is open-ended."""
        return [d for d in self.days
                if (start is None or d >= start) and (end is None or d <= end)]

    def facts(self, days: list[dt.date] | None = None,
              outcomes: list[str] | None = None,
              country: str | None = None) -> DataFrame:
        """Case facts, optionally restricted to days, outcomes and a country.

        Restricting days prunes day columns before the reshape; restricting
        the country becomes a filter on the raw column, which reaches the
        Parquet scan. With no restriction this is the whole fact table.
        """
        wanted = self.days if days is None else sorted(set(days) & set(self.days))
        parts = []
        chosen = {o: t for o, t in self.tables.items() if outcomes is None or o in outcomes}
        for outcome, table in chosen.items():
            wide = table.df
            if country is not None:
                raw = F.col(table.column("country"))
                wide = wide.filter(raw == country if country != ""
                                   else F.coalesce(raw, F.lit("")) == "")
            scans = table.day_scans(len(wanted), len(chosen))
            size = math.ceil(len(wanted) / scans) if wanted else 0
            for i in range(scans):
                parts.append(unpivot_days(wide, table.layout, outcome, wanted[i * size:(i + 1) * size]))
        if not parts:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return reduce(DataFrame.unionByName, parts).select(*FACT_COLUMNS)

    def facts_by_day(self, days: list[dt.date] | None = None) -> DataFrame:
        """The same rows as `facts`, with each day's rows together in few tasks, ordered by place."""
        wanted = self.days if days is None else sorted(set(days) & set(self.days))
        if not wanted:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        size = DAYS_PER_STORED_BLOCK
        rows = by_day(self.blocks(wanted, size), wanted, size, outcome=("outcome",))
        return rows.withColumnRenamed("cell", "cases").select(*FACT_COLUMNS)

    def blocks(self, wanted: list[dt.date], days: int = DAYS_PER_BLOCK) -> DataFrame:
        """All wide rows cut into blocks of `days` of the wanted days, which are ascending days of the feed."""
        parts, blocks = [], math.ceil(len(wanted) / days)
        for outcome, table in self.tables.items():
            size = math.ceil(blocks / table.day_scans(len(wanted), len(self.tables)))
            for first in range(0, blocks, size):
                span = wanted[first * days:(first + size) * days]
                parts.append(day_blocks(table.df, table.layout, outcome, span, days, first))
        return reduce(DataFrame.unionByName, parts)

    def has_rows(self) -> bool:
        """Whether any wide table has a row; reads at most one row of each."""
        return any(t.df.select(t.column("country")).limit(1).count() > 0
                   for t in self.tables.values())

    def keys(self) -> DataFrame:
        """(outcome, country, province, lat, lon) of every wide row."""
        return reduce(DataFrame.unionByName, [t.keys() for t in self.tables.values()])


def read_parquet_feed(spark: SparkSession, source_dir: str) -> CaseFeed:
    """Open the stored feed: one Parquet wide table per outcome.

    Only the footers are read here; headers are validated at once, so a
    bad header fails before any job runs.
    """
    base = source_dir.rstrip("/")
    tables = {o: WideTable.of(spark.read.parquet(f"{base}/{name}.parquet"), o)
              for o, name in WIDE_TABLES.items()}
    return CaseFeed(tables)


def feed_of(confirmed: DataFrame | None = None, deaths: DataFrame | None = None) -> CaseFeed:
    """A feed from wide DataFrames already loaded by the caller."""
    tables = {}
    if confirmed is not None:
        tables["confirmed"] = WideTable.of(confirmed, "confirmed")
    if deaths is not None:
        tables["deaths"] = WideTable.of(deaths, "deaths")
    return CaseFeed(tables)
