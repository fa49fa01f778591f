"""Jobs that store tables: ingest, dashboard refresh, merges and reloads.

Stored case facts are Parquet partitioned by date. Each date is written by
few tasks, so file counts stay proportional to dates, not to input splits.
A feed's wide rows travel to these tasks in blocks of days and become facts
there; facts from other sources are rebalanced by date. Facts that need no
partition of their own for each date are kept by month instead: a place's
days then lie together in few files, so names and coordinates are stored once
a month, and wide rows are written where they are read. Updates
of stored facts rewrite only the dates they touch, with dynamic partition
overwrite, after the new content of those dates has been checkpointed to
the shared folder: the job then never reads a file it is replacing.
Every job here can be rerun after a failure and gives the same table.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.operators import maps, revisions as rv, summaries, totals
from cumulus.operators.joins import BROADCAST_BYTES, row_bytes
from cumulus.operators.reshape import FACT_COLUMNS, FACT_SCHEMA
from cumulus.plans.revisions import REVISIONS_TABLE, read_revisions
from cumulus.session import checkpoint_dir, exists, work_path
from cumulus.sources.feed import WIDE_TABLES, CaseFeed, read_parquet_feed


# Files that a task writing several dates keeps open at once.
OPEN_FILES = 200

# Columns with a value of their own for nearly every place; on a single day a dictionary makes them larger.
PLACE_COLUMNS = ("province", "lat", "lon")


def write_facts(facts: DataFrame, path: str) -> None:
    """Store case facts from any source partitioned by date, replacing any previous table."""
    (facts.hint("rebalance", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("date").parquet(path))


def overwrite_dates(facts: DataFrame, path: str) -> None:
    """Replace the stored dates present in `facts`, whose rows lie together by date; other dates stay as they are."""
    write_days(facts, path, "dynamic")


def write_days(facts: DataFrame, path: str, replace: str = "static") -> None:
    """Store rows that already lie together by date, without moving or sorting them again.

    `replace` says what goes: the whole table ("static") or only the dates
    present in `facts` ("dynamic"). Each task keeps the files of its dates open
    side by side; one with more than OPEN_FILES dates sorts the rest.
    """
    write_partitions(facts, path, "date", "overwrite", replace, {f"parquet.enable.dictionary#{c}": "false" for c in PLACE_COLUMNS})


def write_partitions(rows: DataFrame, path: str, column: str, mode: str, replace: str, options: dict[str, str] | None = None) -> None:
    """Store rows partitioned by a column, with up to OPEN_FILES partitions of a task open side by side."""
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(OPEN_FILES))
    try:
        rows.write.mode(mode).option("partitionOverwriteMode", replace).options(compression="zstd", **(options or {})).partitionBy(column).parquet(path)
    finally:
        conf.set(setting, before)


def write_months(facts: DataFrame, path: str, mode: str = "overwrite", replace: str = "static") -> None:
    """Store case facts partitioned by month, each where it is; no row moves between tasks.

    Overwriting replaces the whole table ("static") or only the months
    present in `facts` ("dynamic"); appending leaves the stored facts alone.
    """
    rows = facts.withColumn("month", F.trunc("date", "month"))
    write_partitions(rows, path, "month", mode, replace)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact table with the fact columns in their usual order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def stored_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """Dates present in a stored fact table (one entry per partition)."""
    rows = read_facts(spark, path).select("date").distinct().collect()
    return sorted(r.date for r in rows)


def ingest(spark: SparkSession, feed: CaseFeed, target: str) -> DataFrame:
    """Store the feed's case facts at `target` and return the stored table."""
    write_days(feed.facts_by_day(), target)
    return read_facts(spark, target)


def ingest_parquet_feed(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Validate, reshape and store a Parquet feed; a bad header fails before writing."""
    return ingest(spark, read_parquet_feed(spark, source_dir), target)


def store_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a feed's case facts in a table kept per source; returns the stored table."""
    return ingest_parquet_feed(spark, source_dir, work_path(spark, "case_facts", source_key(source_dir)))


DASHBOARD_OUTPUTS = ("country_series", "latest_totals", "marker_layers", "highlights")


def dashboard_refresh(spark: SparkSession, feed: CaseFeed, output_dir: str,
                      country: str = "Mirovia", outcome: str = "confirmed") -> DataFrame:
    """Store the case facts and the dashboard's default outputs; count their rows.

    The feed's headers were validated when it was opened, so a rejected
    header fails before anything is written. The outputs are computed from
    the stored facts: the latest-day outputs read one day of them.
    Rerunning replaces all five tables.
    """
    base = output_dir.rstrip("/")
    write_months(feed.facts(), f"{base}/case_facts")
    facts = read_facts(spark, f"{base}/case_facts")
    latest = facts.filter(F.col("date") == F.lit(feed.last_day))
    outputs = {
        "country_series": totals.country_daily_series(
            facts.filter((F.col("country") == country) & (F.col("outcome") == outcome)))
        .select("country", "date", "total_cases"),
        "latest_totals": summaries.latest_totals(latest),
        "marker_layers": maps.marker_layers(latest),
        "highlights": summaries.highlights(latest, country),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    counts = [spark.read.parquet(f"{base}/case_facts").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("case_facts").alias("output"), "rows")]
    for name in DASHBOARD_OUTPUTS:
        counts.append(spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("output"), "rows"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def run_dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard refresh of a Parquet feed into a folder kept per source."""
    return dashboard_refresh(spark, read_parquet_feed(spark, source_dir),
                             work_path(spark, "dashboard", source_key(source_dir)))


def source_key(source: str) -> str:
    """A short stable name for a source path, for its output folders."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]


def source_version(spark: SparkSession, source_dir: str, tables: list[str]) -> str:
    """A short name for the present version of some of a source's tables; a replaced file gives another."""
    files = spark.read.option("mergeSchema", "false").parquet(f"{source_dir.rstrip('/')}/{{{','.join(tables)}}}.parquet")
    versions = files.select("_metadata.file_path", F.col("_metadata.file_modification_time").cast("string"), "_metadata.file_size").distinct()
    return source_key(str(sorted(map(tuple, versions.collect()))))


APPLIED_SCHEMA = T.StructType([T.StructField("released_at", T.TimestampNTZType())])


def applied_through(spark: SparkSession, marker: str) -> dt.datetime | None:
    """Greatest released_at already merged into a table, or None."""
    try:
        row = spark.read.schema(APPLIED_SCHEMA).parquet(marker).agg(F.max("released_at")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return row[0] if row else None


def apply_revisions_in_place(spark: SparkSession, facts_path: str, revisions: DataFrame,
                             marker: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Merge corrections released up to `cutoff` into stored facts, in place.

    The merged dates are stored beside the facts before any old one is
    replaced, so a stopped run loses nothing: the next one completes it.

    Winners are chosen among all corrections up to the cutoff, because one
    released earlier can be delivered later. The dates they touch are
    rewritten where they lie, as many at a time as have few enough winners
    to send to every task, so that no stored fact moves between tasks.
    The greatest release time is recorded last, for monitoring.
    Merging again changes nothing: a cell already corrected gets the same
    value and an inserted cell is now matched rather than inserted twice.
    """
    checkpoint_dir(spark)
    pending = f"{facts_path.rstrip('/')}_pending"
    finish_merge(spark, facts_path, pending)
    winners = rv.winners_of(rv.distinct_revisions(rv.revision_cells(revisions, cutoff))).checkpoint()
    sizes = winners.groupBy("report_date").agg(F.sum(row_bytes(winners)).alias("size")).orderBy("report_date").collect()
    for dates in date_groups([tuple(r) for r in sizes], BROADCAST_BYTES):
        stored = read_facts(spark, facts_path).filter(F.col("date").isin(*dates))
        write_days(rv.merge_revisions(stored, winners.filter(F.col("report_date").isin(*dates)), by_date=True), pending)
        finish_merge(spark, facts_path, pending)
    if sizes:
        newest = winners.agg(F.max("released_at").alias("released_at"))
        newest.write.mode("overwrite").parquet(marker)
    return read_facts(spark, facts_path)


def date_groups(sizes: list[tuple[dt.date, int]], limit: int) -> list[list[dt.date]]:
    """Dates in groups whose sizes add up to `limit` at most; a larger date is alone."""
    groups, total = [], 0
    for date, size in sizes:
        if not groups or total + size > limit:
            groups.append([])
            total = 0
        groups[-1].append(date)
        total += size
    return groups


def finish_merge(spark: SparkSession, facts_path: str, pending: str) -> None:
    """Put merged dates, stored whole at `pending`, in place of the old ones; then leave `pending` empty.

    A run that was stopped while it replaced dates is completed by the next.
    One that was stopped before `pending` was whole has replaced nothing.
    """
    if exists(spark, f"{pending}/_SUCCESS"):
        merged = read_facts(spark, pending)
        if not merged.isEmpty():
            overwrite_dates(merged, facts_path)
            spark.createDataFrame([], FACT_SCHEMA).write.mode("overwrite").parquet(pending)


def store_revised_cases(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Merge a feed's corrections into its stored case facts, in place; returns the stored table.

    The table is kept per version of the source's files. It is built on the first run.
    """
    base = work_path(spark, "revised_facts", source_version(spark, source_dir, [*WIDE_TABLES.values(), REVISIONS_TABLE]))
    if not exists(spark, f"{base}/facts/_SUCCESS"):
        ingest_parquet_feed(spark, source_dir, f"{base}/facts")
    return apply_revisions_in_place(spark, f"{base}/facts", read_revisions(spark, source_dir), f"{base}/applied", cutoff)


def refresh_facts(spark: SparkSession, feed: CaseFeed, target: str) -> DataFrame:
    """Bring stored facts up to a new release of the wide tables.

    Days the target lacks are appended. For the days it has, each date's
    facts are compared by row count and two order-independent hash sums.
    Where they differ, the partition that holds the date is rewritten: the
    date itself, or its month if the facts are stored by month. Rerunning,
    or resuming after a stop, finds nothing left to write.
    """
    have = set(stored_dates(spark, target))
    new_days = [d for d in feed.days if d not in have]
    old_days = [d for d in feed.days if d in have]
    changed = []
    if old_days:
        fresh = fingerprint(feed.facts(days=old_days)).alias("f")
        stored = fingerprint(read_facts(spark, target).filter(F.col("date").isin(*old_days))).alias("s")
        differs = F.lit(False)
        for c in ("n", "h1", "h2"):
            differs = differs | ~F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}"))
        changed = [r.date for r in fresh.join(stored, F.col("f.date") == F.col("s.date"), "full").filter(differs)
                   .select(F.coalesce(F.col("f.date"), F.col("s.date")).alias("date")).collect()]
    if "month" in spark.read.schema(FACT_SCHEMA).parquet(target).columns:
        refresh_months(spark, feed, target, new_days, changed)
    elif new_days or changed:
        write_days(feed.facts_by_day(new_days + changed), target, "dynamic")
    return read_facts(spark, target)


def refresh_months(spark: SparkSession, feed: CaseFeed, target: str, new_days: list[dt.date], changed: list[dt.date]) -> None:
    """Rewrite the months of changed days in facts stored by month, then append the other new days."""
    months = sorted({d.replace(day=1) for d in changed})
    if months:
        checkpoint_dir(spark)
        again = [d for d in feed.days if d.replace(day=1) in months]
        others = read_facts(spark, target).filter(F.trunc("date", "month").isin(*months) & ~F.col("date").isin(*again))
        write_months(feed.facts(days=again).unionByName(others.checkpoint()), target, replace="dynamic")
    added = [d for d in new_days if d.replace(day=1) not in months]
    if added:
        write_months(feed.facts(days=added), target, "append")


def fingerprint(facts: DataFrame) -> DataFrame:
    """Per date: row count and two sums of row hashes, equal for equal multisets."""
    cols = [F.col(c) for c in FACT_COLUMNS]
    return facts.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"))
