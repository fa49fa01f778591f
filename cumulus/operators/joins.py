"""Joins whose strategy depends on a measured side size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Size of a join side that may be broadcast to every executor. Sides that are
# one row per cell key, place or country stay far below this on real feeds;
# anything larger goes through a shuffle join instead.
BROADCAST_BYTES = 256 << 20
ROW_OVERHEAD = 64  # bytes that a row takes besides its values


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes, counting texts, lists and maps at their real length."""
    sizes = [F.lit(ROW_OVERHEAD + 8 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.octet_length(field.name))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType)):
            sizes.append(F.octet_length(F.to_json(F.struct(field.name))) + 16 * F.size(field.name))
    return sum((F.coalesce(s, F.lit(0)) for s in sizes[1:]), sizes[0]).cast("long")


def sized(df: DataFrame, limit: int = BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Materialize a join side and report whether it is small enough to broadcast.

    The side is persisted (memory, spilling to disk) so that measuring and
    the join share one computation; if an executor is lost its blocks are
    recomputed from lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    size = kept.agg(F.sum(row_bytes(kept))).first()[0] or 0
    return kept, size <= limit


def join_checked(big: DataFrame, side: DataFrame, on: list[str], how: str,
                 limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join `big` with `side`, broadcasting `side` only when it is proven small.

    `how` must keep `big` as the streamed side: inner, left, left_semi or
    left_anti. A side over the limit is joined by shuffle, which adaptive
    execution can still split when keys are skewed.
    """
    kept, small = sized(side, limit)
    return big.join(F.broadcast(kept) if small else kept, on, how)
