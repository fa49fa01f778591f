"""Keeps the sketches of corrected cells current while corrections stream in.

Corrections arrive in any order, some years after their release, so no
watermark is set and no day is ever closed. Every micro-batch adds its own
sketches; merged, they are those of all corrections, however the feed is cut
into batches. A batch repeated after a restart replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.operators.correction_volume import SKETCH_SCHEMA, cell_sketches
from cumulus.session import checkpoint_dir, exists
from cumulus.streaming.revisions import revision_stream


def run_cell_sketches(spark: SparkSession, source: str, target: str, progress: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Add every new file of the feed to the sketches at `target`, then return all of them."""
    checkpoint_dir(spark)
    query = (revision_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(lambda df, batch_id: cell_sketches(df).write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))
             .option("checkpointLocation", progress)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not exists(spark, target):
        return spark.createDataFrame([], SKETCH_SCHEMA)
    return spark.read.schema(SKETCH_SCHEMA).parquet(target).select("released_on", "outcome", "country", "cells")
