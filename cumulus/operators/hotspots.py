"""Finds areas where new cases are concentrated.

Places are points on the unit sphere in a grid of cubes as wide as the
search radius, so all neighbours of a point lie in its cube or the 26 around
it. A cube's points travel as blocks of about BLOCK_POINTS, and pairs of blocks are
joined; within a pair, neighbours are counted and never listed. Places with
equal coordinates are one point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.aggregates import strict_sum
from cumulus.operators.totals import LOCATION_KEY

EARTH_RADIUS_KM = 6371.0
BLOCK_POINTS = 256
CUBE, AXES = ["x", "y", "z"], ("px", "py", "pz")


def weekly_new_cases(facts: DataFrame, latest) -> DataFrame:
    """(country, province, lat, lon, new_cases): each place's strict total on `latest` minus that of another day before.

    `facts` holds these two days of one outcome. Places without usable
    coordinates, or without a total on both days, drop out.
    """
    now = F.col("date") == F.lit(latest)
    change = strict_sum("cases", now) - strict_sum("cases", ~now)
    usable = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"
    return facts.filter(usable).groupBy(*LOCATION_KEY).agg(change.alias("new_cases")).filter("new_cases IS NOT NULL")


def in_blocks(cubes: DataFrame) -> DataFrame:
    """The points of each cube as lists of about BLOCK_POINTS.

    A crowded cube is never held by one task, and a sparse one is a single block.
    """
    sizes = cubes.groupBy(*CUBE).agg(F.ceil(F.count(F.lit(1)) / BLOCK_POINTS).alias("parts"))
    return (cubes.join(sizes, CUBE).withColumn("block", F.pmod(F.xxhash64("lat", "lon"), F.col("parts"))).groupBy(*CUBE, "block")
            .agg(F.collect_list(F.struct("lat", "lon", "n", "cases", "px", "py", "pz")).alias("points")))


def neighbour_sums(places: DataFrame, radius_km: float) -> DataFrame:
    """(lat, lon, neighbours, nearby_cases): places within the radius of each point, and their new cases."""
    # Straight through the earth, the radius is this long; half a turn or more reaches everything.
    reach = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    width = max(reach * (1 + 1e-9), 1e-6)
    points = places.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.sum("new_cases").alias("cases"))
    lat, lon = F.radians("lat"), F.radians("lon")
    at = {"px": F.cos(lat) * F.cos(lon), "py": F.cos(lat) * F.sin(lon), "pz": F.sin(lat)}
    cubes = points.withColumns(at).withColumns({c: F.floor(F.col(f"p{c}") / width).cast("int") for c in CUBE})
    blocks = in_blocks(cubes)
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = blocks.select("x", "y", "z", F.col("points").alias("others"))
    for c in CUBE:
        around = around.withColumn("step", F.explode(steps)).withColumn(c, F.col(c) + F.col("step")).drop("step")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others in zip(batch.column("points"), batch.column("others")):
                own, others = own.values, others.values
                a, b = (np.stack([p.field(c).to_numpy() for c in AXES], axis=1) for p in (own, others))
                square = sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(3))
                near = square <= reach * reach * (1 + 1e-12) + 1e-24  # rounding, also of equal points at a pole
                sums = [(near * others.field(c).to_numpy()).sum(axis=1) for c in ("n", "cases")]
                yield pa.RecordBatch.from_arrays([own.field("lat"), own.field("lon"), *map(pa.array, sums)], names=["lat", "lon", "n", "cases"])

    pairs = blocks.join(around, CUBE).select("points", "others").mapInArrow(count, "lat double, lon double, n long, cases long")
    return pairs.groupBy("lat", "lon").agg(F.sum("n").alias("neighbours"), F.sum("cases").alias("nearby_cases"))


def hotspots(places: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Every place with its neighbours, their new cases, and a score for how far these exceed chance.

    The score compares the new cases nearby with what as many places would
    have on average, in standard deviations; it is null where all places
    are alike or all are neighbours.
    """
    world = places.agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg("new_cases").alias("mean"), F.stddev_pop("new_cases").alias("deviation"),
                                (F.min("new_cases") == F.max("new_cases")).alias("alike"))).scalar()
    score = ("CASE WHEN NOT w.alike AND neighbours < w.n THEN (nearby_cases - w.mean * neighbours) "
             "/ (w.deviation * sqrt((CAST(w.n AS DOUBLE) * neighbours - CAST(neighbours AS DOUBLE) * neighbours) / (w.n - 1))) END AS score")
    return (places.join(neighbour_sums(places, radius_km), ["lat", "lon"]).withColumn("w", world)
            .selectExpr(*LOCATION_KEY, "new_cases", "neighbours", "nearby_cases", score))
