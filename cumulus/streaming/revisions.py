"""Structured Streaming over the corrections feed.

Both jobs read the feed as a file stream and handle each micro-batch in
`foreachBatch`: the batch is reduced to its winners per cell, which are added
to the stored table as a folder of their own. Reading the table picks the
winner of each cell among all folders: the greatest (released_at,
revision_id) over every revision ever seen. So the result does not depend on
how the feed is cut into batches, and a re-delivered or superseded revision
changes nothing. A job stopped during a write leaves the other folders whole;
after a restart the stream repeats that batch, which replaces only its own
folder. No watermark is set, since no correction may be dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.operators import revisions as rv
from cumulus.operators import summaries
from cumulus.session import checkpoint_dir, exists
from cumulus.sources.feed import CaseFeed

REVISION_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("released_at", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("country_region", T.StringType()),
    T.StructField("province_state", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("cases", T.LongType()),
])

WINNER_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("cases", T.LongType()),
    T.StructField("released_at", T.TimestampNTZType()),
    T.StructField("revision_id", T.LongType()),
])


def revision_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The corrections feed at `path` (Parquet files) as a stream, in arrival order."""
    reader = spark.readStream.schema(REVISION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_winners(spark: SparkSession, path: str) -> DataFrame:
    """The winner of each cell in a stored table, which may not exist yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], WINNER_SCHEMA)
    return rv.winners_of(spark.read.schema(WINNER_SCHEMA).parquet(path))


def upsert_winners(cells: DataFrame, batch_id: int, target: str) -> None:
    """Add the winners of one micro-batch to the table; repeating a batch replaces what it wrote."""
    rv.winners_of(cells).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def run_revision_upsert(spark: SparkSession, source: str, target: str, progress: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Process every available file of the feed into the winners table, then stop.

    `progress` is the stream checkpoint: a restart resumes after the last
    committed batch, and a batch interrupted mid-way is replayed whole.
    """
    checkpoint_dir(spark)
    query = (revision_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(lambda df, batch_id: upsert_winners(rv.revision_cells(df), batch_id, target))
             .option("checkpointLocation", progress)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_winners(spark, target)


def run_latest_totals_stream(spark: SparkSession, feed: CaseFeed, source: str, state: str,
                             table: str, progress: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keep the corrected latest-day country table current as corrections stream in.

    Facts are the static side. When the feed has rows, only corrections of
    its last day or later can change the latest-day table, so only those
    winners are kept as state; the country table is recomputed from the
    last day's facts and the state after each batch. Each is stored as a new
    version below `table`; the newest complete one is returned.
    """
    checkpoint_dir(spark)
    recent_only = feed.last_day is not None and feed.has_rows()
    days = [feed.last_day] if recent_only else []

    def publish(version: int) -> None:
        winners = read_winners(spark, state).checkpoint()
        unmatched = rv.unmatched_winners(winners, feed.keys(), feed.days)
        country_table = summaries.latest_totals(rv.merge_revisions(feed.facts(days=days), winners, unmatched))
        country_table.write.mode("overwrite").parquet(f"{table}/version={version}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        cells = rv.revision_cells(batch)
        if recent_only:
            cells = cells.filter(F.col("report_date") >= F.lit(feed.last_day))
        upsert_winners(cells, batch_id, state)
        publish(batch_id + 1)

    if newest_version(spark, table) is None:
        publish(0)
    query = (revision_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", progress)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(newest_version(spark, table)).orderBy("country")


def newest_version(spark: SparkSession, table: str) -> str | None:
    """The path of a table's newest version; one whose write was stopped doesn't count."""
    if not exists(spark, table):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    versions = [int(f.getPath().getName().removeprefix("version=")) for f in files]
    done = [v for v in versions if exists(spark, f"{table}/version={v}/_SUCCESS")]
    return f"{table}/version={max(done)}" if done else None
