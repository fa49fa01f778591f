"""Data-quality profiles of the wide tables and the case facts.

Profiles of places and headers read only the identifier columns of the
wide tables; cell counts work on arrays of each row's day cells, so no
profile here unpivots the feed unless it needs one row per cell.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions.aggregates import outcome_is, strict_sum
from cumulus.operators.joins import join_checked, sized
from cumulus.operators.reshape import date_of_position, key_columns, quote, sql_string, unpivot_days
from cumulus.operators.totals import LOCATION_KEY
from cumulus.sources.feed import CaseFeed, WideTable
from cumulus.sources.headers import classify

HEADER_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("raw_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()),
])


def header_report(spark, tables: dict[str, list[str]]) -> DataFrame:
    """One row per column header of each table: position, kind, name, date.

    `tables` maps an outcome to its header list. Headers are schema
    metadata, so the report is built from the driver's copy of them.
    """
    rows = [(outcome, h.position, h.raw_name, h.kind, h.name, h.date)
            for outcome, columns in sorted(tables.items()) for h in classify(columns)]
    return spark.createDataFrame(rows, HEADER_SCHEMA)


def _cells_array(table: WideTable) -> str:
    cols = [quote(c) for _, c in sorted(table.layout.days.items())]
    return f"array({', '.join(cols)})" if cols else "CAST(array() AS ARRAY<BIGINT>)"


def coverage(table: WideTable) -> DataFrame:
    """Rows, places, countries, day range and missing/negative cells of one table."""
    layout = table.layout
    cells = _cells_array(table)
    per_row = table.df.selectExpr(
        f"coalesce(CAST({quote(table.column('country'))} AS STRING), '') AS country",
        f"coalesce(CAST({quote(table.column('province'))} AS STRING), '') AS province",
        f"size(filter({cells}, x -> x IS NULL)) AS nulls",
        f"size(filter({cells}, x -> x < 0)) AS negatives",
    )
    return per_row.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("country", "province")).alias("places"),
        F.count_distinct("country").alias("countries"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum("negatives"), F.lit(0)).cast("bigint").alias("negative_cells"),
    ).select(
        F.lit(table.outcome).alias("outcome"), "rows", "places", "countries",
        F.lit(len(layout.days)).cast("int").alias("day_columns"),
        F.lit(layout.first_day).cast("date").alias("first_date"),
        F.lit(layout.last_day).cast("date").alias("last_date"),
        "null_cells", "negative_cells")


def coverage_by_outcome(feed: CaseFeed) -> DataFrame:
    return reduce(DataFrame.unionByName, [coverage(t) for t in feed.tables.values()])


def location_catalog(feed: CaseFeed) -> DataFrame:
    """One row per (country, province) with row counts and coordinate agreement."""
    pairs = F.count_distinct(F.struct("lat", "lon"))
    only = F.min(F.struct("lat", "lon"))
    per_key = feed.keys().groupBy("country", "province").agg(
        F.count(F.when(outcome_is("confirmed"), 1)).alias("confirmed_rows"),
        F.count(F.when(outcome_is("deaths"), 1)).alias("deaths_rows"),
        pairs.alias("coordinate_pairs"), only.alias("pair"))
    single = F.col("coordinate_pairs") == 1
    return per_key.select(
        "country", "province", "confirmed_rows", "deaths_rows", "coordinate_pairs",
        F.when(single, F.col("pair.lat")).alias("lat"),
        F.when(single, F.col("pair.lon")).alias("lon"))


def unmatched_locations(feed: CaseFeed) -> DataFrame:
    """(country, province) keys present in exactly one of the wide tables."""
    per_key = feed.keys().groupBy("country", "province").agg(
        F.max(outcome_is("confirmed").cast("int")).alias("c"),
        F.max(outcome_is("deaths").cast("int")).alias("d"))
    return (per_key.filter(F.col("c") + F.col("d") == 1)
            .select("country", "province",
                    F.when(F.col("c") == 1, F.lit("confirmed")).otherwise(F.lit("deaths"))
                    .alias("present_in")))


def duplicate_locations(feed: CaseFeed) -> DataFrame:
    """Keys listed more than once per table, with their number of distinct whole rows.

    Only the identifier columns are shuffled to find repeated keys; the whole
    rows of those keys alone are then compared exactly.
    """
    parts = []
    for table in feed.tables.values():
        keyed = table.df.selectExpr(
            f"coalesce(CAST({quote(table.column('country'))} AS STRING), '') AS _country",
            f"coalesce(CAST({quote(table.column('province'))} AS STRING), '') AS _province",
            *[quote(c) for c in table.df.columns])
        repeated = (keyed.groupBy("_country", "_province").agg(F.count(F.lit(1)).alias("rows"))
                    .filter(F.col("rows") >= 2))
        rows = join_checked(keyed, repeated.select("_country", "_province"),
                            ["_country", "_province"], "left_semi")
        distinct = (rows.dropDuplicates().groupBy("_country", "_province")
                    .agg(F.count(F.lit(1)).alias("distinct_rows")))
        parts.append(repeated.join(distinct, ["_country", "_province"]).select(
            F.lit(table.outcome).alias("outcome"), F.col("_country").alias("country"),
            F.col("_province").alias("province"), "rows", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def normalized_name_udf():
    """Unicode NFC, lower case and single inner spaces, as an Arrow-batched pandas UDF.

    The function is built here rather than at module level so that it is
    shipped to the Python workers by value: executors need only the
    standard library, not this package.
    """
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(lambda t: None if t is None
                          else " ".join(unicodedata.normalize("NFC", t).lower().split()))
    return F.pandas_udf(normalize, T.StringType())


def name_variants(feed: CaseFeed) -> DataFrame:
    """Raw spellings whose normal form is shared by another raw spelling.

    Strings are made distinct before normalizing, so the Python helper sees
    each spelling once; groups are then one normal form each.
    """
    keys = feed.keys()
    raw = (keys.select(F.lit("country").alias("field"), F.col("country").alias("raw"))
           .unionByName(keys.filter(F.col("province") != "")
                        .select(F.lit("province").alias("field"), F.col("province").alias("raw")))
           .distinct())
    named = raw.withColumn("normalized", normalized_name_udf()("raw"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("field", "normalized"))
    return (named.withColumn("n", spellings).filter(F.col("n") >= 2)
            .select("field", "normalized", "raw"))


SERIES_KEY = ["outcome", *LOCATION_KEY]

# Column-disjoint scans per table when finding falls within rows: each scan
# rebuilds its rows' arrays and re-reads their keys, which outweighs the
# extra tasks beyond two.
MAX_FALL_SCANS = 2

DAYS_PER_WORD = 62  # days whose presence fits a whole number


def downward_corrections(facts: DataFrame) -> DataFrame:
    """Days where a place's strict daily value falls below the day before.

    For facts from any source: daily totals per place, then the previous
    day by a window per place, which holds one place's days only. On a
    feed, `downward_corrections_of_feed` avoids shuffling the facts.
    """
    daily = facts.groupBy(*SERIES_KEY, "date").agg(strict_sum("cases").alias("cases"))
    w = Window.partitionBy(*SERIES_KEY).orderBy("date")
    prev = daily.select(*SERIES_KEY, "date", "cases",
                        F.lag("cases").over(w).alias("previous_cases"),
                        F.lag("date").over(w).alias("previous_date"))
    return (prev.filter((F.col("previous_date") == F.date_sub(F.col("date"), 1))
                        & (F.col("cases") < F.col("previous_cases")))
            .select(*SERIES_KEY, "date", "cases", "previous_cases"))


def _falls_in_row(days, cells: list[str]) -> str:
    """Generator over one row's cells: (date, cases, previous_cases) of each fall.

    `cells` are the SQL cells of consecutive feed days `days`. Positions
    are filtered with a plain comparison first, so records are built only
    for the falls themselves.
    """
    first = days[0]
    contiguous = all((d - first).days == k for k, d in enumerate(days))
    if contiguous:
        date_at, next_day = f"date_add(DATE'{first.isoformat()}', i - 1)", "true"
    else:
        dates = f"array({', '.join(f'DATE{chr(39)}{d.isoformat()}{chr(39)}' for d in days)})"
        date_at = f"element_at({dates}, i)"
        next_day = f"datediff(element_at({dates}, i), element_at({dates}, i - 1)) = 1"
    return (f"inline(transform(filter(sequence(2, {len(days)}), "
            f"i -> c[i - 1] < c[i - 2] AND {next_day}), "
            f"i -> named_struct('date', {date_at}, 'cases', c[i - 1], 'previous_cases', c[i - 2])))")


def downward_corrections_of_feed(feed: CaseFeed) -> DataFrame:
    """Downward corrections straight from the wide rows, shuffling only repeated places.

    A wide row holds its place's whole series, so for a place listed once
    the comparison with the day before is an array operation within the
    row: no shuffle, whatever the size of the table. Like the reshape, the
    days are read in column-disjoint groups when a table has few input
    splits; each group also reads the day before its first day. Places
    listed on several rows are found from the identifier columns alone (a
    small aggregate); only their rows are reshaped and summed per day by
    the general operator.
    """
    key = [c for c in SERIES_KEY if c != "outcome"]
    days = feed.days
    parts = []
    for outcome, table in feed.tables.items():
        if len(days) < 2:
            continue
        keyed = table.df.selectExpr(
            *[k.replace(f" AS {c}", f" AS _{c}") for k, c in zip(key_columns(table.layout), key)],
            *[quote(c) for c in table.df.columns])
        repeated = (keyed.groupBy(*[f"_{c}" for c in key]).agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") >= 2).drop("n"))
        side, small = sized(repeated.select(*[F.col(f"_{c}").alias(f"_r{c}") for c in key]))
        side = F.broadcast(side) if small else side
        same_key = [F.col(f"_{c}").eqNullSafe(F.col(f"_r{c}")) for c in key]
        once = keyed.join(side, same_key, "left_anti")
        several = keyed.join(side, same_key, "left_semi")

        scans = min(table.day_scans(len(days), len(feed.tables)), MAX_FALL_SCANS)
        size = -(-len(days) // scans)
        for lo in range(0, len(days), size):
            span = days[max(lo - 1, 0):lo + size]
            if len(span) < 2:
                continue
            cells = [f"CAST({quote(table.layout.days[d])} AS BIGINT)" if d in table.layout.days
                     else "CAST(NULL AS BIGINT)" for d in span]
            parts.append(
                once.selectExpr(*[f"_{c} AS {c}" for c in key], f"array({', '.join(cells)}) AS c")
                .selectExpr(f"{sql_string(outcome)} AS outcome", *key, _falls_in_row(span, cells))
                .select(*SERIES_KEY, "date", "cases", "previous_cases"))
        parts.append(downward_corrections(unpivot_days(several, table.layout, outcome, days)))
    if not parts:
        return downward_corrections(feed.facts())
    return reduce(DataFrame.unionByName, parts)


def feed_day_gaps(facts: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Places whose reporting starts after the feed's first day or stops before its last.

    Per series key: first and last date with a non-null count and the
    number of such dates. Kept when the place starts late, stops early or
    never reports. Pass the feed's `first` and `last` day if they are known:
    finding them takes another scan of the facts.
    The per-place aggregate combines map-side, so repeated rows of a place
    cost one row per task at the shuffle.
    """
    reported = F.when(F.col("cases").isNotNull(), F.col("date"))
    per_place = facts.groupBy(*SERIES_KEY).agg(
        F.min(reported).alias("first_day"), F.max(reported).alias("last_day"),
        F.count_distinct(reported).alias("filled_days"))
    if first and last:
        bounds = F.struct(F.lit(first).alias("lo"), F.lit(last).alias("hi"))
    else:
        bounds = facts.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    with_bounds = per_place.withColumn("_bounds", bounds)
    gap = (F.col("first_day").isNull() | (F.col("first_day") > F.col("_bounds.lo"))
           | (F.col("last_day") < F.col("_bounds.hi")))
    return with_bounds.filter(gap).select(*SERIES_KEY, "first_day", "last_day", "filled_days")


def feed_day_gaps_of_feed(feed: CaseFeed) -> DataFrame:
    """`feed_day_gaps` straight from the wide rows.

    A row's reported days are bits of a few whole numbers, which combine
    map-side over the rows of a place; its cells are never shuffled.
    """
    days, parts = feed.days, []
    groups = [days[i:i + DAYS_PER_WORD] for i in range(0, len(days), DAYS_PER_WORD)]
    for outcome, table in feed.tables.items():
        names = table.layout.days
        words = [" + ".join(["0L", *[f"if({quote(names[d])} IS NULL, 0L, {1 << i}L)" for i, d in enumerate(g) if d in names]]) for g in groups]
        parts.append(table.df.selectExpr(f"{sql_string(outcome)} AS outcome", *key_columns(table.layout), *[f"{w} AS w{i}" for i, w in enumerate(words)]))
    per_place = reduce(DataFrame.unionByName, parts).groupBy(*SERIES_KEY).agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(len(groups))])
    reported = (f"filter(sequence(0, {len(days) - 1}), i -> getbit(words[i div {DAYS_PER_WORD}], i % {DAYS_PER_WORD}) = 1)" if days
                else "CAST(array() AS ARRAY<INT>)")
    at = per_place.select(*SERIES_KEY, F.array(*[f"w{i}" for i in range(len(groups))]).alias("words")).selectExpr(*SERIES_KEY, f"{reported} AS days")
    all_days = F.lit(len(days) - 1)
    ends = at.select(*SERIES_KEY, F.get("days", F.lit(0)).alias("first"), F.try_element_at("days", F.lit(-1)).alias("last"), F.size("days").cast("long").alias("filled_days"))
    return (ends.filter(F.col("first").isNull() | (F.col("first") > 0) | (F.col("last") < all_days))
            .select(*SERIES_KEY, *[F.expr(date_of_position(days).replace("pos", c)).alias(f"{c}_day") for c in ("first", "last")], "filled_days"))


def quarantine_cells(facts: DataFrame) -> DataFrame:
    """Facts with a missing or negative count, with the reason."""
    reason = (F.when(F.col("cases").isNull(), F.lit("missing"))
              .when(F.col("cases") < 0, F.lit("negative")))
    return facts.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def clean_cells(facts: DataFrame) -> DataFrame:
    """Facts kept by quarantine: count present and not negative."""
    return facts.filter(F.col("cases").isNotNull() & (F.col("cases") >= 0))


def approx_distinct_locations(table: WideTable, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (province, lat, lon) per country from HyperLogLog++ sketches.

    Sketches are merged map-side, so a country's size costs nothing at the
    shuffle. rsd 0.01 keeps estimates well inside 5% of the exact count.
    """
    country = F.col(table.column("country"))
    place = F.struct(F.coalesce(F.col(table.column("province")).cast("string"), F.lit("")),
                     F.col(table.column("lat")).cast("double"),
                     F.col(table.column("lon")).cast("double"))
    return (table.df.groupBy(country.cast("string").alias("country"))
            .agg(F.approx_count_distinct(place, rsd).cast("bigint").alias("places")))


def location_ratio_quantiles(snapshot: DataFrame, quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-place deaths / confirmed on one snapshot.

    Places need both strict totals and confirmed > 0. The sketch's rank
    error is at most n / accuracy, and its answers are observed ratios.
    """
    per_place = snapshot.groupBy(*LOCATION_KEY).agg(
        strict_sum("cases", outcome_is("confirmed")).alias("confirmed"),
        strict_sum("cases", outcome_is("deaths")).alias("deaths"))
    ratios = (per_place.filter(F.col("confirmed").isNotNull() & F.col("deaths").isNotNull()
                               & (F.col("confirmed") > 0))
              .select((F.col("deaths") / F.col("confirmed")).alias("ratio")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = ratios.agg(F.percentile_approx("ratio", qs, accuracy).alias("values"))
    return (sketch.select(F.posexplode(qs).alias("pos", "q"), "values")
            .select("q", F.element_at("values", F.col("pos") + 1).alias("value")))
