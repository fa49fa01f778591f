"""Corrections feed: winning revision per cell and merging into case facts.

A revision corrects one cell (outcome, country, province, report_date).
Re-delivered revisions repeat their row exactly, so identity is the
revision id. The winner of a cell is its revision with the greatest
released_at, ties broken by the greatest id.

Every per-cell computation is a chain of aggregates with partial
aggregation before each exchange: copies of a revision collapse in the
task that read them, and a cell's many revisions collapse before its
final merge. A cell, a day or a country holding a large share of the rows
therefore sends at most one row per task and group through a shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.joins import join_checked
from cumulus.operators.reshape import FACT_COLUMNS, date_of_position, day_cells, key_columns, sql_string
from cumulus.sources.feed import CaseFeed

CELL_KEY = ["outcome", "country", "province", "report_date"]
WINNER_COLUMNS = [*CELL_KEY, "cases", "released_at", "revision_id"]


def revision_cells(revisions: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Feed rows with cell keys named as in the facts (province null read as '')."""
    rows = revisions.select(
        "revision_id", "released_at", "outcome", F.col("country_region").alias("country"),
        F.coalesce(F.col("province_state"), F.lit("")).alias("province"),
        "report_date", "cases")
    if cutoff is not None:
        rows = rows.filter(F.col("released_at") <= F.lit(cutoff))
    return rows


def distinct_revisions(cells: DataFrame) -> DataFrame:
    """One row per (cell, revision id).

    Copies of a revision are identical, so any of them represents it.
    """
    return (cells.groupBy(*CELL_KEY, "revision_id")
            .agg(F.max(F.struct("released_at", "cases")).alias("v"))
            .select(*CELL_KEY, "revision_id", F.col("v.released_at").alias("released_at"),
                    F.col("v.cases").alias("cases")))


def latest_revision_per_key(revisions: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Winning revision of every corrected cell and the cell's number of revisions."""
    per_revision = distinct_revisions(revision_cells(revisions, cutoff))
    winner = F.max(F.struct("released_at", "revision_id", "cases"))
    return (per_revision.groupBy(*CELL_KEY)
            .agg(winner.alias("w"), F.count(F.lit(1)).alias("revisions"))
            .select(*CELL_KEY, F.col("w.cases").alias("cases"),
                    F.col("w.released_at").alias("released_at"),
                    F.col("w.revision_id").alias("revision_id"), "revisions"))


def winners_of(revision_rows: DataFrame) -> DataFrame:
    """Winners among already keyed revision rows (any batch of the feed)."""
    winner = F.max(F.struct("released_at", "revision_id", "cases"))
    return (revision_rows.groupBy(*CELL_KEY).agg(winner.alias("w"))
            .select(*CELL_KEY, F.col("w.cases").alias("cases"),
                    F.col("w.released_at").alias("released_at"),
                    F.col("w.revision_id").alias("revision_id")))


def revision_history(revisions: DataFrame) -> DataFrame:
    """Every value a cell was corrected to, with the time span in which it was in force.

    Of revisions released at the same time the one with the greatest id counts.
    """
    at_time = (distinct_revisions(revision_cells(revisions)).groupBy(*CELL_KEY, "released_at")
               .agg(F.max(F.struct("revision_id", "cases")).alias("r")))
    order = Window.partitionBy(*CELL_KEY).orderBy("released_at")
    return at_time.select(*CELL_KEY, F.row_number().over(order).alias("version"), "r.cases", "r.revision_id",
                          F.col("released_at").alias("valid_from"), F.lead("released_at").over(order).alias("valid_to"))


def history_with(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """A revision history after a further delivery, in which older revisions may come late.

    A history's rows are themselves revisions, and those it left out can never count again.
    """
    known = history.select("revision_id", F.col("valid_from").alias("released_at"), "outcome", F.col("country").alias("country_region"),
                           F.col("province").alias("province_state"), "report_date", "cases")
    return revision_history(known.unionByName(delivery.select(*known.columns)))


def total_history(feed: CaseFeed, revisions: DataFrame) -> DataFrame:
    """(country, outcome, date, version, total_cases, valid_from, valid_to): every daily country total ever in force.

    A corrected value changes the running sum of its country and day by its
    difference to the value before, so no total is ever computed anew. Like
    all totals these are strict: one missing cell makes the total missing. A
    correction of a cell without facts adds one, also for days and countries
    that had none. A null valid_from means before any correction, a null
    valid_to until now. Corrections that leave a total as it was start no
    new version.
    """
    facts, sums = feed.facts(), {"facts": F.count(F.lit(1)), "known": F.coalesce(F.sum("cases"), F.lit(0)), "missing": F.count_if(F.col("cases").isNull())}
    history = revision_history(revisions).select(*CELL_KEY, "version", "cases", "valid_from")
    cells = history.select(*CELL_KEY[:3], F.col("report_date").alias("date")).distinct()
    first = (join_checked(facts, cells, ["outcome", "country", "province", "date"], "left_semi")
             .groupBy("outcome", "country", "province", F.col("date").alias("report_date")).agg(*[c.alias(n) for n, c in sums.items()]))
    before = F.lag(F.struct("cases")).over(Window.partitionBy(*CELL_KEY).orderBy("version"))
    step = history.withColumn("before", before).join(first, CELL_KEY, "left").withColumn("copies", F.greatest("facts", F.lit(1)))

    def change(now: str, earlier: str, start: str) -> Column:
        return F.expr(f"{now} - CASE WHEN version > 1 THEN {earlier} ELSE coalesce({start}, 0) END")

    changes = step.select(
        "country", "outcome", F.col("report_date").alias("date"), F.col("valid_from").alias("at"),
        change("coalesce(copies * cases, 0)", "coalesce(copies * before.cases, 0)", "known").alias("known"),
        change("if(cases IS NULL, copies, 0)", "if(before.cases IS NULL, copies, 0)", "missing").alias("missing"))
    key = ["country", "outcome", "date"]
    start = facts.groupBy(*key).agg(*[sums[c].alias(c) for c in ("known", "missing")]).withColumn("at", F.lit(None).cast("timestamp_ntz"))
    events = start.unionByName(changes.groupBy(*key, "at").agg(F.sum("known").alias("known"), F.sum("missing").alias("missing")))
    order = Window.partitionBy(*key).orderBy(F.asc_nulls_first("at"))
    totals = events.select(*key, "at", F.when(F.sum("missing").over(order) == 0, F.sum("known").over(order)).alias("total_cases"))
    new = totals.withColumns({"n": F.row_number().over(order), "last": F.lag("total_cases").over(order)}).filter("n = 1 OR NOT total_cases <=> last")
    return new.select(*key, F.row_number().over(order).alias("version"), "total_cases", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"))


def corrected_rows(feed: CaseFeed, winners: DataFrame) -> DataFrame:
    """The feed's wide rows with all winners merged: keys and `cases`, one value per feed day.

    A place that only winners know gets a row without coordinates. Winners
    are first gathered per place, at most one per day.
    """
    place, parts = ["country", "province"], []
    merged = (f"transform(cells, (x, pos) -> CASE WHEN map_contains_key(fixed, {date_of_position(feed.days)}) "
              f"THEN fixed[{date_of_position(feed.days)}].cases ELSE x END) AS cases")
    for outcome, table in feed.tables.items():
        fixed = (winners.filter((F.col("outcome") == outcome) & day_predicate(F.col("report_date"), feed.days)).groupBy(*place)
                 .agg(F.map_from_entries(F.collect_list(F.struct("report_date", F.struct("cases")))).alias("fixed")))
        rows = table.df.selectExpr(*key_columns(table.layout), f"{day_cells(table.df, table.layout, feed.days)} AS cells")
        new = fixed.join(rows.select(*place).distinct(), place, "left_anti").selectExpr(
            *place, "CAST(NULL AS DOUBLE) AS lat", "CAST(NULL AS DOUBLE) AS lon",
            f"array_repeat(CAST(NULL AS BIGINT), {len(feed.days)}) AS cells", "fixed")
        both = join_checked(rows, fixed, place, "left").unionByName(new)
        parts.append(both.selectExpr(f"{sql_string(outcome)} AS outcome", *place, "lat", "lon", merged))
    return reduce(DataFrame.unionByName, parts)


def revision_ties(revisions: DataFrame) -> DataFrame:
    """Cells whose newest release time is carried by two or more revisions."""
    per_revision = distinct_revisions(revision_cells(revisions))
    distinct_values = (F.count_distinct("cases")
                       + F.max(F.col("cases").isNull().cast("int")))
    at_time = per_revision.groupBy(*CELL_KEY, "released_at").agg(
        F.count(F.lit(1)).alias("revisions"), distinct_values.alias("distinct_values"),
        F.max("revision_id").alias("winner_id"))
    newest = at_time.groupBy(*CELL_KEY).agg(
        F.max(F.struct("released_at", "revisions", "distinct_values", "winner_id")).alias("t"))
    return (newest.filter(F.col("t.revisions") >= 2)
            .select(*CELL_KEY, "t.released_at", "t.revisions",
                    F.col("t.distinct_values").cast("bigint").alias("distinct_values"),
                    "t.winner_id"))


def revision_lag_profile(revisions: DataFrame) -> DataFrame:
    """Distinct revisions per outcome and days between corrected day and release."""
    lag = F.datediff(F.to_date("released_at"), F.col("report_date")).cast("int")
    return (revisions.groupBy("outcome", lag.alias("lag_days"))
            .agg(F.count_distinct("revision_id").alias("revisions")))


def revision_volume_by_day(revisions: DataFrame) -> DataFrame:
    """Per release day and outcome: revisions, cells corrected and oldest day corrected.

    De-duplication, per-cell and per-day counts are staged aggregates, each
    combined map-side, so a busy release day is spread over many tasks.
    """
    cells = revision_cells(revisions).withColumn("release_date", F.to_date("released_at"))
    day_key = ["release_date", "outcome"]
    cell_key = [*day_key, "country", "province", "report_date"]
    per_cell = (cells.select(*cell_key, "revision_id").distinct()
                .groupBy(*cell_key).agg(F.count(F.lit(1)).alias("n")))
    return per_cell.groupBy(*day_key).agg(
        F.sum("n").cast("bigint").alias("revisions"), F.count(F.lit(1)).alias("cells"),
        F.min("report_date").alias("oldest_report_date"))


def day_predicate(column: Column, days: list[dt.date]) -> Column:
    """True when the date is one of `days` (ascending)."""
    if not days:
        return F.lit(False)
    first = days[0]
    if all((d - first).days == i for i, d in enumerate(days)):
        return column.between(F.lit(first), F.lit(days[-1]))
    return column.isin(*days)


def unmatched_winners(winners: DataFrame, places: DataFrame, days: list[dt.date]) -> DataFrame:
    """Winners whose cell is not a fact of the feed.

    A feed has a fact for a cell exactly when that outcome's table has a
    row for the place and the day is one of the feed's days. So the test
    needs only the distinct places of the wide tables, never the facts.
    """
    known = (places.select("outcome", "country", "province").distinct()
             .withColumn("_known", F.lit(True)))
    tagged = join_checked(winners, known, ["outcome", "country", "province"], "left")
    return (tagged.filter(F.col("_known").isNull() | ~day_predicate(F.col("report_date"), days))
            .drop("_known"))


def unmatched_winners_of_facts(winners: DataFrame, facts: DataFrame) -> DataFrame:
    """Winners whose cell equals no fact, for facts from any source."""
    keys = facts.select("outcome", "country", "province", F.col("date").alias("report_date"))
    matched = join_checked(keys, winners.select(*CELL_KEY), CELL_KEY, "left_semi").distinct()
    return winners.join(matched, CELL_KEY, "left_anti")


def merge_revisions(facts: DataFrame, winners: DataFrame,
                    unmatched: DataFrame | None = None, by_date: bool = False) -> DataFrame:
    """Facts with every matching cell replaced by its winner, plus unmatched winners.

    Repeated facts of a cell are all updated; a winner's null replaces the
    count too. Winners are broadcast when proven small, so the facts are
    not shuffled; otherwise both sides shuffle on the cell key.
    `unmatched` are the winners to insert; by default they are found with
    an anti join against the facts. `by_date` gathers the inserted facts of
    each date, for facts that already lie so.
    """
    new = winners.select("outcome", "country", "province", F.col("report_date").alias("date"),
                         F.col("cases").alias("_new"), F.lit(True).alias("_hit"))
    updated = join_checked(facts, new, ["outcome", "country", "province", "date"], "left").select(
        "date", "country", "province", "outcome", "lat", "lon",
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("cases")).alias("cases"))
    if unmatched is None:
        unmatched = unmatched_winners_of_facts(winners, facts)
    inserted = unmatched.select(
        F.col("report_date").alias("date"), "country", "province", "outcome",
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"), "cases")
    return updated.unionByName(inserted.hint("rebalance", "date") if by_date else inserted).select(*FACT_COLUMNS)
