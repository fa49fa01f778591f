"""Two Bloom filters that tell hashes seen once from hashes seen twice.

Every task fills its own pair over its rows; pairs merge exactly: a hash is
seen twice if one side saw it twice, or if both sides saw it at all. No
repeat is ever missed. A unique hash passes as a repeat with a small
probability, so whoever uses the filter confirms its suspects exactly.

The size is fixed (`bits`), so the merged filter is safe to broadcast at any
input size. A fuller filter lets more unique hashes through to the exact
step; it never changes results. Eight bits per distinct hash or more keep
that share below a few per cent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_BYTES = 1 << 16
PROBES = 4
PARTS = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
PARTS_DDL = "segment int, once binary, twice binary"


def probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bit positions of each hash, one row per probe. `bits` is a power of two."""
    step = (hashes >> np.uint64(29)) | np.uint64(1)
    mask = np.uint64(bits - 1)
    return np.stack([(hashes + np.uint64(i) * step) & mask for i in range(PROBES)]).astype(np.int64)


def all_set(filter_bytes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether every probe of each hash finds its bit set."""
    found = np.ones(positions.shape[1], bool)
    for row in positions:
        found &= (filter_bytes[row >> 3] >> (row & 7).astype(np.uint8)) & 1 == 1
    return found


class SeenFilter:
    """The pair of filters of one task."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes; equal hashes in one call count as separate sightings."""
        distinct, counts = np.unique(hashes, return_counts=True)
        positions = probes(distinct, self.bits)
        again = all_set(self.once, positions) | (counts > 1)
        self._set(self.twice, positions[:, again])
        self._set(self.once, positions)

    @staticmethod
    def _set(target: np.ndarray, positions: np.ndarray) -> None:
        flat = positions.ravel()
        np.bitwise_or.at(target, flat >> 3, np.left_shift(1, flat & 7).astype(np.uint8))

    def parts(self) -> Iterator[pa.RecordBatch]:
        """The filled segments, as rows to merge."""
        once = self.once.reshape(-1, min(SEGMENT_BYTES, self.once.size))
        twice = self.twice.reshape(once.shape)
        for i in np.flatnonzero(once.any(axis=1)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), pa.array([once[i].tobytes()]), pa.array([twice[i].tobytes()])],
                schema=PARTS)


def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the segments that reach one task; holds one pair per segment, never the rows."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for i, one, two in zip(*(batch.column(c).to_pylist() for c in ("segment", "once", "twice"))):
            one, two = np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)
            if i in merged:
                had_one, had_two = merged[i]
                one, two = had_one | one, had_two | two | (had_one & one)
            merged[i] = one, two
    for i, (one, two) in merged.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([i], pa.int32()), pa.array([one.tobytes()]), pa.array([two.tobytes()])], schema=PARTS)


def seen_twice(parts: DataFrame, bits: int) -> bytes:
    """The merged filter of repeated hashes: `bits / 8` bytes, whatever the input's size."""
    merged = parts.repartition("segment").mapInArrow(merge_parts, PARTS_DDL).select("segment", "twice")
    width = min(SEGMENT_BYTES, bits // 8)
    out = bytearray(bits // 8)
    for row in merged.collect():
        out[row.segment * width:(row.segment + 1) * width] = row.twice
    return bytes(out)
