"""Series operators and published tables, against DuckDB or brute force."""

import datetime as dt

import pytest
from compare import assert_matches, duckdb_rows

from cumulus.operators import quality
from cumulus.plans import dashboard
from cumulus.plans import reference_sql as ref


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_cross_tab_has_one_group_for_ten_days(spark, sf001, folder):
    source = sf001.replace("sf0.001", folder)
    table = dashboard.daily_cross_tab(spark, source)
    assert assert_matches(table, ref.DAILY_CROSS_TAB, source) > 0
    assert "keys=[country" in (plan := table._jdf.queryExecution().executedPlan().toString()) and "block" in plan and "keys=[country, date" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_marker_tiles(spark, sf001, folder):
    source = sf001.replace("sf0.001", folder)
    columns, rows = duckdb_rows(ref.MARKER_TILES, source)
    tiles = dashboard.marker_tiles(spark, source)
    assert tiles.columns == columns
    expected = {r[:4]: r[4:] for r in rows}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in tiles.collect()}
    assert got.keys() == expected.keys() and len(got) == len(rows) > 0
    for tile, values in expected.items():
        assert got[tile] == pytest.approx(values, rel=1e-9), tile


def closest_rising(values):
    """The closest series that never falls, from its formula over all ranges."""
    n = len(values)

    def mean(a, b):
        return sum(values[a:b + 1]) / (b - a + 1)

    return [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
