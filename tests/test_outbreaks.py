"""Outbreak courses, hotspots, histories and spelling, against SQL or plain computation."""

import datetime as dt
import itertools
import math
import unicodedata

import numpy as np
import pyarrow as pa
import pytest

from cumulus.operators import crosswalk
from cumulus.operators import hotspots as areas
from cumulus.operators.crosswalk import place_crosswalk
from cumulus.operators.forecasts import country_forecasts, expected
from cumulus.operators.totals import sum_by_country_date
from cumulus.plans import dashboard, quality
from cumulus.sources.feed import feed_of, read_parquet_feed

FIRST = dt.date(2021, 1, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, sf001) -> str:
    return sf001.replace("sf0.001", request.param)


def wide(spark, rows: dict[str, list[int | None]], days: list[dt.date] | None = None):
    """A wide table of made-up countries without provinces."""
    n = len(next(iter(rows.values())))
    days = days or [FIRST + dt.timedelta(days=i) for i in range(n)]
    schema = "province_state string, country_region string, lat double, long double, " + ", ".join(f"d_{d:%Y_%m_%d} bigint" for d in days)
    return spark.createDataFrame([(None, c, 1.0, 1.0, *v) for c, v in rows.items()], schema)


def test_calendar_beyond_the_data_and_reversed(spark, sf001):
    rows = dashboard.date_sequence(spark, sf001, "2024-03-03", "2024-03-07").collect()
    series = {(r.country, r.outcome) for r in rows}
    assert len(rows) == 5 * len(series) and len(series) > 10
    assert all(r.has_data == (r.date <= dt.date(2024, 3, 4)) for r in rows)
    assert all(r.total_cases is None for r in rows if not r.has_data)
    assert dashboard.date_sequence(spark, sf001, "2024-03-05", "2024-03-04").count() == 0


@pytest.mark.parametrize("radius", [0, 3, 700, 25_000])
def test_hotspots_near_poles_and_date_line(spark, radius):
    spots = [(89.9, 0.0), (89.9, 180.0), (-90.0, 5.0), (-90.0, 90.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.9), (1.0, 1.0), (1.0, 1.0), (1.01, 1.0)]
    places = [("A", str(i), lat, lon, 3 * i - 4) for i, (lat, lon) in enumerate(spots)]

    def km(a, b):
        (a1, b1), (a2, b2) = ((math.radians(x) for x in p[2:4]) for p in (a, b))
        return 12742 * math.asin(min(1, math.sqrt(math.sin((a2 - a1) / 2)**2 + math.cos(a1) * math.cos(a2) * math.sin((b2 - b1) / 2)**2)))

    got = {r.province: r for r in areas.hotspots(spark.createDataFrame(places, "country string, province string, lat double, lon double, new_cases long"), radius).collect()}
    assert len(got) == len(places)
    for a in places:
        near = [b[4] for b in places if km(a, b) <= radius + 1e-6]
        assert (got[a[1]].neighbours, got[a[1]].nearby_cases) == (len(near), sum(near))
        assert (got[a[1]].score is None) == (len(near) == len(places))


def plain_warp(a, b, reach):
    cost = {(-1, -1): 0.0}
    for i in range(len(a)):
        for j in range(max(0, i - reach), min(len(b), i + reach + 1)):
            cost[i, j] = abs(a[i] - b[j]) + min(cost.get(p, math.inf) for p in ((i - 1, j - 1), (i - 1, j), (i, j - 1)))
    return cost[len(a) - 1, len(b) - 1]


def letters_changed(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_match(place, known):
    def normal(name):
        return " ".join(unicodedata.normalize("NFC", name).lower().split())

    best = []
    for other in known:
        parts = [(normal(a), normal(b)) for a, b in zip(place, other)]
        if all(abs(len(a) - len(b)) * 5 <= max(len(a), len(b)) for a, b in parts):
            d = [letters_changed(a, b) for a, b in parts]
            if all(5 * x <= max(len(a), len(b)) for x, (a, b) in zip(d, parts)):
                best.append((sum(d), *(p.encode() for p in other)))
    return min(best) if best else None


def assert_best_matches(rows, known):
    for r in rows:
        got = None if r.distance is None else (r.distance, r.confirmed_country.encode(), r.confirmed_province.encode())
        assert got == plain_match((r.country, r.province), known), r


def test_place_crosswalk(spark, source):
    feed = read_parquet_feed(spark, source)
    known = {(r.country, r.province) for r in feed.tables["confirmed"].keys().collect()}
    rows = quality.place_crosswalk(spark, source).collect()
    assert len(rows) == len({tuple(r)[:3] for r in rows}) > 0
    in_deaths = [(r.country, r.province) for r in feed.tables["deaths"].keys().collect()]
    assert sum(r.rows for r in rows if r.source == "deaths_wide") == sum(p not in known for p in in_deaths)
    assert_best_matches(rows, known)


def test_made_up_misspellings(spark):
    """Names of all lengths, each with random letters added, dropped or changed."""
    rng = np.random.default_rng(3)

    def name(length):
        return "".join(rng.choice(list("aabcé -n"), length))

    known = {(name(k), name(n)) for k in (1, 3, 4, 5, 9, 12) for n in (0, 2, 4, 5, 8, 14, 90) for _ in range(2)}
    used = set()
    for place in sorted(known):
        for edits in (1, 2, 3):
            parts = []
            for part in map(list, place):
                for _ in range(edits if len(part) < 50 else 6 * edits):
                    at = int(rng.integers(0, len(part) + 1))
                    part[at:at + int(rng.integers(0, 2))] = list(name(int(rng.integers(0, 2))))
                parts.append("".join(part))
            used.add(tuple(parts))
    rows = place_crosswalk(spark.createDataFrame(sorted(known), "country string, province string"),
                           spark.createDataFrame([("x", *u) for u in sorted(used)], "source string, country string, province string")).collect()
    assert len(rows) == len(used - known) and len({r.distance for r in rows}) > 4
    assert_best_matches(rows, known)


def test_forecasts_know_nothing_later(spark):
    """Totals after an origin change nothing; a missing series has no forecast, and no forecast falls."""
    values = [10 * i + i * i % 7 for i in range(500)]
    rows = {"A": [None] * 450 + values[450:], "B": values, "C": values[:300] + [9, None] * 100, "D": [None] * 500}
    latest = FIRST + dt.timedelta(days=499)
    got = {}
    for r in sorted(country_forecasts(sum_by_country_date(feed_of(wide(spark, rows)).facts()), latest).collect()):
        got.setdefault((r.country, r.origin), []).append(r.forecast)
    assert all(len(f) == 14 for f in got.values()) and len(got) == 4 * 27
    for (country, origin), forecast in got.items():
        known = any(v is not None for v in rows[country][:(origin - FIRST).days + 1])
        assert all((f is not None) == known for f in forecast)
        assert not known or forecast == sorted(forecast)
        if country == "C" and origin < FIRST + dt.timedelta(days=300):
            assert forecast == got["B", origin]


def test_sparse_cube_is_one_block(spark):
    points = spark.range(1100).selectExpr("if(id < 100, 0, 1) AS x", "0 AS y", "0 AS z", "id / 100D AS lat", "0D AS lon", "1L AS n", "id AS cases",
                                          "0D AS px", "0D AS py", "0D AS pz")
    blocks = [(r.x, len(r.points)) for r in areas.in_blocks(points).collect()]
    assert [n for x, n in blocks if x == 0] == [100]
    assert sum(n for x, n in blocks if x == 1) == 1000 and len(blocks) == 5


def test_names_share_a_mark_only_if_much_is_the_same():
    """Of 400 made-up names, every pair with few different letters shares a mark, but hardly any other pair does."""
    rng = np.random.default_rng(8)
    known = ["".join(rng.choice(list("bdfgklmnprst")) + rng.choice(list("aeiou")) for _ in range(rng.integers(2, 7))) for _ in range(200)]
    used = [k[:i] + c + k[i + d:] for k in known for i, c, d in [(int(rng.integers(0, len(k))), str(rng.choice(["", "x", "xy"])), int(rng.integers(0, 2)))]]
    marks, shared, alike = [set(crosswalk.known_marks(k)) for k in known], 0, 0
    for name in used:
        own = set(crosswalk.used_marks(name))
        for k, m in zip(known, marks):
            match = 5 * letters_changed(name, k) <= max(len(name), len(k))
            assert not match or own & m, (name, k)
            shared, alike = shared + bool(own & m), alike + match
    assert alike > 100 and shared < alike + 0.02 * len(known) * len(used)


def test_forecasts_of_many_series_at_once():
    """Each row is forecast by itself: a steady rise goes on, and no change stays so."""
    recent = np.stack([np.arange(20) * 10.0 + 500, np.full(20, 7.0), np.arange(20) ** 2.0])
    together = expected(recent)
    assert together.shape == (3, 14) and (np.diff(together) >= 0).all()
    assert together[0] == pytest.approx(690 + 10 * np.arange(1, 15)) and (together[1] == 7).all()
    assert all((expected(recent[i:i + 1])[0] == together[i]).all() for i in range(3))
