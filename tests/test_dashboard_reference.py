"""Dashboard queries against their DuckDB restatements on the stored feed."""

import pytest

from cumulus.plans import dashboard as d
from cumulus.plans import reference_sql as ref
from compare import assert_matches

AS_OF = "2024-03-05"

CASES = [
    ("load_cases", d.load_cases, {}, ref.LOAD_CASES),
    ("latest_snapshot", d.latest_snapshot_facts, {}, ref.LATEST_SNAPSHOT),
    ("previous_day_snapshot", d.previous_day_facts, {"as_of": AS_OF}, ref.PREVIOUS_DAY_SNAPSHOT),
    ("country_series", d.country_series, {}, ref.COUNTRY_SERIES),
    ("country_profile", d.country_profile, {}, ref.COUNTRY_PROFILE),
    ("latest_totals", d.latest_totals, {}, ref.LATEST_TOTALS),
    ("latest_totals_search", d.latest_totals_search, {}, ref.LATEST_TOTALS_SEARCH),
    ("latest_totals_page", d.latest_totals_page, {}, ref.LATEST_TOTALS_PAGE),
    ("all_dates_totals", d.all_dates_totals, {}, ref.ALL_DATES_TOTALS),
    ("bubble_points", d.bubble_points, {"as_of": AS_OF}, ref.BUBBLE_POINTS),
    ("marker_layers", d.marker_layers, {}, ref.MARKER_LAYERS),
    ("marker_layer_summary", d.marker_layer_summary, {}, ref.MARKER_LAYER_SUMMARY),
    ("global_outcomes", d.global_outcomes, {}, ref.GLOBAL_OUTCOMES),
    ("country_outcomes", d.country_outcomes, {}, ref.COUNTRY_OUTCOMES),
    ("country_outcomes_all", d.country_outcomes_all, {}, ref.COUNTRY_OUTCOMES_ALL),
    ("highlights", d.highlights, {}, ref.HIGHLIGHTS),
    ("highlights_all", d.highlights_all, {}, ref.HIGHLIGHTS_ALL),
    ("filter_options", d.filter_options, {}, ref.FILTER_OPTIONS),
    ("feed_freshness", d.feed_freshness, {"as_of": AS_OF}, ref.FEED_FRESHNESS),
    ("sum_by_country_date", d.sum_by_country_date, {}, ref.SUM_BY_COUNTRY_DATE),
    ("sum_by_country_outcome", d.sum_by_country_outcome, {}, ref.SUM_BY_COUNTRY_OUTCOME),
    ("sum_by_location", d.sum_by_location, {}, ref.SUM_BY_LOCATION),
    ("daily_cross_tab", d.daily_cross_tab, {}, ref.DAILY_CROSS_TAB),
    ("country_daily_increase", d.country_daily_increase, {}, ref.COUNTRY_DAILY_INCREASE),
    ("global_daily_totals", d.global_daily_totals, {}, ref.GLOBAL_DAILY_TOTALS),
    ("global_rate_by_date", d.global_rate_by_date, {}, ref.GLOBAL_RATE_BY_DATE),
]


@pytest.mark.parametrize("name,fn,kwargs,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, fn, kwargs, sql):
    n = assert_matches(fn(spark, scale, **kwargs), sql, scale)
    if name not in ("previous_day_snapshot",):
        assert n > 0


def test_page_sorted_by_deaths_descending(spark, scale):
    sql = ref.with_facts(f"""
        SELECT * FROM (
          SELECT CAST(row_number() OVER (ORDER BY deaths DESC NULLS LAST, country) AS INTEGER)
                 AS position, country, confirmed, deaths
          FROM (SELECT country, {ref._CROSS} FROM latest GROUP BY country) t
        ) p WHERE position BETWEEN 6 AND 10""", ref.LATEST)
    page = d.latest_totals_page(spark, scale, sort_by="deaths", ascending=False, page=1, size=5)
    assert assert_matches(page, sql, scale) == 5


def test_search_and_filter_options_with_words(spark, scale):
    table = ref.with_facts(f"SELECT country, {ref._CROSS} FROM latest GROUP BY country", ref.LATEST)
    sql = (f"SELECT * FROM ({table}) t WHERE contains(lower(country || ' ' || coalesce(CAST(confirmed AS VARCHAR), '') "
           "|| ' ' || coalesce(CAST(deaths AS VARCHAR), '')), 'is') "
           "AND contains(lower(country || ' ' || coalesce(CAST(confirmed AS VARCHAR), '') "
           "|| ' ' || coalesce(CAST(deaths AS VARCHAR), '')), '1')")
    assert assert_matches(d.latest_totals_search(spark, scale, "IS 1"), sql, scale) > 0
    options = ref.with_facts("""
        SELECT DISTINCT 'country' AS field, country AS value FROM facts
        WHERE contains(lower(country), 'a') AND contains(lower(country), 'o')
        UNION ALL SELECT 'first_date', strftime(min(date), '%Y-%m-%d') FROM facts
        UNION ALL SELECT 'last_date', strftime(max(date), '%Y-%m-%d') FROM facts""")
    assert assert_matches(d.filter_options(spark, scale, "A o"), options, scale) > 2
