"""Wide-to-long reshaping of per-outcome tables into case facts.

The case facts have one row per wide row, day and outcome:

    date DATE, country STRING, province STRING, outcome STRING,
    lat DOUBLE, lon DOUBLE, cases BIGINT

The reshape is one projection plus one generator over the wide rows, so it
never shuffles. The day columns to emit are chosen on the driver from the
header, which is how a date filter prunes the columns read from storage:
Catalyst cannot see through the generator to do it for us.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.sources.headers import WideLayout

FACT_COLUMNS = ["date", "country", "province", "outcome", "lat", "lon", "cases"]

FACT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("cases", T.LongType()),
])


def quote(name: str) -> str:
    """Back-quote a column name for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_of_position(days: list[dt.date]) -> str:
    """SQL expression giving the date of generator position `pos`."""
    if not days:
        return "CAST(NULL AS DATE)"
    first = days[0]
    contiguous = all((d - first).days == i for i, d in enumerate(days))
    if contiguous:
        return f"date_add(DATE'{first.isoformat()}', pos)"
    dates = ", ".join(f"DATE'{d.isoformat()}'" for d in days)
    return f"element_at(array({dates}), pos + 1)"


def key_columns(layout: WideLayout) -> list[str]:
    """Identifier projections shared by every reshape of a wide table."""
    ids = layout.identifiers
    return [
        f"coalesce(CAST({quote(ids['country'])} AS STRING), '') AS country",
        f"coalesce(CAST({quote(ids['province'])} AS STRING), '') AS province",
        f"CAST({quote(ids['lat'])} AS DOUBLE) AS lat",
        f"CAST({quote(ids['lon'])} AS DOUBLE) AS lon",
    ]


def day_cells(wide: DataFrame, layout: WideLayout, days: list[dt.date]) -> str:
    """SQL array of a row's cells on the given days; null on days the table lacks."""
    types = {f.name: f.dataType for f in wide.schema.fields}
    cells = []
    for day in days:
        raw = layout.days.get(day)
        if raw is None:
            cells.append("CAST(NULL AS BIGINT)")
        elif isinstance(types[raw], T.LongType):
            cells.append(quote(raw))
        else:
            cells.append(f"CAST({quote(raw)} AS BIGINT)")
    return f"CAST(array({', '.join(cells)}) AS ARRAY<BIGINT>)" if not cells else f"array({', '.join(cells)})"


def day_blocks(wide: DataFrame, layout: WideLayout, outcome: str, days: list[dt.date], size: int, first: int = 0) -> DataFrame:
    """Wide rows cut into blocks of up to `size` days: (outcome, country, province, lat, lon, block, cells).

    Blocks are numbered from `first`. `days` must be ascending.
    """
    cells = ", ".join(day_cells(wide, layout, days[i:i + size]) for i in range(0, len(days), size))
    return (wide.selectExpr(*key_columns(layout), f"posexplode(array({cells})) AS (n, cells)")
            .selectExpr(f"{sql_string(outcome)} AS outcome", "country", "province", "lat", "lon", f"n + {first} AS block", "cells"))


def by_day(blocks: DataFrame, days: list[dt.date], size: int, cells: str = "cells", outcome: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of the array `cells`, as columns `date` and `cell`; each day's rows lie together in few tasks, ordered by place.

    `blocks` has places' days cut into blocks of `size` days. They travel as
    they are, so a place's names and coordinates are sent once per block and
    not once per day. There are more partitions than blocks, so that a large
    one has few blocks and its task writes few days.
    """
    return (blocks.hint("rebalance", 4 * -(-len(days) // size), "block").sortWithinPartitions("block", "country", "province", "lat", "lon", *outcome)
            .selectExpr("*", f"posexplode({cells}) AS (i, cell)").withColumn("pos", F.expr(f"block * {size} + i"))
            .withColumn("date", F.expr(date_of_position(days))))


def unpivot_days(wide: DataFrame, layout: WideLayout, outcome: str,
                 days: list[dt.date]) -> DataFrame:
    """Reshape a wide table into case facts for the given days.

    `days` must be ascending. A day the table lacks yields null cases, so
    two tables covering different days can be stacked on the union of
    their days. Missing, zero and negative cells are kept as they are.
    """
    if not days:
        empty = wide.sparkSession.createDataFrame([], FACT_SCHEMA)
        return empty
    exploded = wide.selectExpr(
        *key_columns(layout),
        f"posexplode({day_cells(wide, layout, days)}) AS (pos, cases)",
    )
    return exploded.selectExpr(
        f"{date_of_position(days)} AS date",
        "country", "province", f"{sql_string(outcome)} AS outcome",
        "lat", "lon", "cases",
    )
