"""Helpers shared by the text operators: column names, text bytes and saved tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import fresh_work_path

MASK64 = (1 << 64) - 1


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The `documents` table below `source_dir`."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `df` is called that (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only doc_id and text, with a null text read as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def size_of(texts: DataFrame) -> int:
    """The UTF-8 bytes of all texts together."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of every text of a batch."""
    return pc.cast(batch.column(column), pa.binary()).to_pylist()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    This cuts the lineage: what follows neither repeats the work nor loses
    it with an executor.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_batches(columns: dict[str, list], schema: pa.Schema, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Record batches of at most `rows` rows from equally long columns."""
    total = len(columns[schema.names[0]])
    for i in range(0, total, rows):
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name][i:i + rows], f.type) for f in schema], schema=schema)
