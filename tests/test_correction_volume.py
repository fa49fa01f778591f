"""Sketches of corrected cells: exact counts, any cut into batches, restarts."""

import datetime as dt
import shutil
from pathlib import Path

import pytest

from cumulus.operators import correction_volume as volume
from cumulus.plans import reference_sql, streams
from cumulus.streaming.correction_volume import run_cell_sketches
from compare import assert_matches, duckdb_rows
from test_streaming import same_rows, split_feed

REVISIONS = "revision_id long, released_at timestamp_ntz, outcome string, country_region string, province_state string, report_date date, cases long"


def weekly_corrections(spark, counts, country="Aland"):
    """Made-up corrections: so many cells in each week from Monday, 4 January 2021; every row twice."""
    rows = [(100 * w + i, dt.datetime(2021, 1, 4) + dt.timedelta(weeks=w, hours=i), "deaths", country, None if i % 2 else "",
             dt.date(2020, 1, 1) + dt.timedelta(i), i) for w, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame(rows * 2, REVISIONS)


def test_bursts_match_reference(spark, scale):
    assert_matches(streams.correction_bursts(spark, scale), reference_sql.CORRECTION_BURSTS, scale)


def test_trend_is_within_the_stated_error(spark, scale):
    want = {r[:2]: r[2] for r in duckdb_rows(reference_sql.CORRECTED_CELLS_TREND, scale)[1]}
    got = {(r.date, r.outcome): r.corrected_cells for r in streams.corrected_cells_trend(spark, scale).collect()}
    assert got.keys() == want.keys() and len(want) > 1000
    assert all(abs(got[k] - want[k]) <= 0.03 * want[k] for k in want)


def test_large_counts_stay_within_the_stated_error(spark):
    day = dt.datetime(2021, 1, 4)
    rows = spark.range(200_000).selectExpr("id AS revision_id", f"TIMESTAMP_NTZ'{day}' + make_interval(0, 0, 0, int(id % 9)) AS released_at", "'deaths' AS outcome",
                                           "'Aland' AS country_region", "string(id % 300) AS province_state", "date_add(DATE'2020-01-01', int(id % 401)) AS report_date", "id AS cases")
    sketches = volume.cell_sketches(rows)
    exact = 300 * 401  # the two periods have no common divisor, so all pairs occur
    assert volume.corrected_cells(sketches).first().corrected_cells == pytest.approx(exact, rel=0.03)
    part = volume.corrected_cells(sketches, dt.date(2021, 1, 5), dt.date(2021, 1, 6)).first().corrected_cells
    assert part == pytest.approx(rows.filter("id % 9 IN (1, 2)").select("province_state", "report_date").distinct().count(), rel=0.03)


def test_what_counts_as_a_burst(spark):
    steady = [2] * 12
    found = {}
    for name, counts in {"late": [*steady, 7], "usual": [*steady, 6], "early": [2, 9], "few": [0] * 12 + [4],
                         "out of nothing": [1] + [0] * 12 + [5], "after a burst": [*steady, 30, 7]}.items():
        rows = volume.correction_bursts(volume.cell_sketches(weekly_corrections(spark, counts))).collect()
        found[name] = [((r.week - dt.date(2021, 1, 4)).days // 7, r.corrected_cells) for r in rows]
    assert found == {"late": [(12, 7)], "usual": [], "early": [], "few": [], "out of nothing": [(13, 5)], "after a burst": [(12, 30)]}


def test_no_corrections(spark):
    none = volume.cell_sketches(spark.createDataFrame([], REVISIONS))
    assert volume.correction_bursts(none).count() == volume.trailing_cells(none).count() == volume.corrected_cells(none).count() == 0


def test_any_cut_into_batches_and_a_restart_give_the_same_alerts(spark, sf01, scratch):
    files = split_feed(sf01, Path(scratch) / "all", 3)
    whole = volume.correction_bursts(volume.cell_sketches(spark.read.parquet(f"{sf01}/case_revisions.parquet")))
    source = Path(scratch) / "arriving"
    source.mkdir()
    run = str(source), f"{scratch}/sketches", f"{scratch}/progress", 1
    for arrived in (files[:1], files[1:]):
        for f in arrived:
            shutil.copy(f, source)
        sketches = run_cell_sketches(spark, *run)
    assert same_rows(volume.correction_bursts(sketches), whole)
    # As a stop leaves it: the last batch was written but not committed, so it runs again.
    for f in Path(scratch, "progress", "commits").glob("*2*"):
        f.unlink()
    assert same_rows(volume.correction_bursts(run_cell_sketches(spark, *run)), whole)
