"""Data-quality jobs against their DuckDB restatements."""

import pytest

from cumulus.plans import quality as q
from cumulus.plans import reference_sql as ref
from compare import assert_matches, duckdb_rows

CASES = [
    ("wide_header_check", q.wide_header_check, ref.WIDE_HEADER_CHECK),
    ("coverage_by_outcome", q.coverage_by_outcome, ref.COVERAGE_BY_OUTCOME),
    ("location_catalog", q.location_catalog, ref.LOCATION_CATALOG),
    ("unmatched_locations", q.unmatched_locations, ref.UNMATCHED_LOCATIONS),
    ("duplicate_locations", q.duplicate_locations, ref.DUPLICATE_LOCATIONS),
    ("name_variants", q.name_variants, ref.NAME_VARIANTS),
    ("downward_corrections", q.downward_corrections, ref.DOWNWARD_CORRECTIONS),
    ("quarantine_cells", q.quarantine_cells, ref.QUARANTINE_CELLS),
    ("feed_day_gaps", q.feed_day_gaps, ref.FEED_DAY_GAPS),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, fn, sql):
    assert assert_matches(fn(spark, scale), sql, scale) > 0


def test_approx_distinct_locations_within_five_percent(spark, sf01):
    got = {r.country: r.places for r in q.approx_distinct_locations(spark, sf01).collect()}
    _, exact = duckdb_rows("""
        SELECT country_region, count(*) FROM (SELECT DISTINCT country_region,
               coalesce(province_state, '') p, lat, long FROM confirmed_wide) GROUP BY 1""", sf01)
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        assert int(n * 0.95) <= got[country] <= -int(-n * 1.05), (country, n, got[country])


def test_ratio_quantiles_within_rank_tolerance(spark, sf01):
    got = {r.q: r.value for r in q.location_ratio_quantiles(spark, sf01).collect()}
    _, rows = duckdb_rows(ref.with_facts(f"""
        SELECT CAST(deaths AS DOUBLE) / confirmed FROM (
          SELECT {ref.strict(where="outcome = 'confirmed'")} AS confirmed,
                 {ref.strict(where="outcome = 'deaths'")} AS deaths
          FROM latest GROUP BY country, province, lat, lon) t
        WHERE confirmed IS NOT NULL AND deaths IS NOT NULL AND confirmed > 0""", ref.LATEST), sf01)
    ratios = sorted(r[0] for r in rows)
    n = len(ratios)
    assert n > 0 and sorted(got) == [0.5, 0.9, 0.99]
    for qv, value in got.items():
        ranks = [i + 1 for i, r in enumerate(ratios) if r == value]
        assert ranks, value
        assert any(abs(rank - qv * n) <= 0.01 * n + 1 for rank in ranks), (qv, value)
