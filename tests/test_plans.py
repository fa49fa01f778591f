"""Physical-plan checks: pruning, broadcasts and no row-at-a-time Python."""

import contextlib
import io
import re

import pytest

from cumulus.plans import dashboard, quality, revisions


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


LATEST_DAY = [
    ("latest_totals", dashboard.latest_totals, {}),
    ("marker_layers", dashboard.marker_layers, {}),
    ("global_outcomes", dashboard.global_outcomes, {}),
    ("country_outcomes", dashboard.country_outcomes, {}),
    ("highlights", dashboard.highlights, {}),
    ("bubble_points", dashboard.bubble_points, {"as_of": "2024-03-05"}),
    ("feed_freshness", dashboard.feed_freshness, {"as_of": "2024-03-05"}),
    ("sum_by_location", dashboard.sum_by_location, {}),
    ("location_ratio_quantiles", quality.location_ratio_quantiles, {}),
]


@pytest.mark.parametrize("name,fn,kwargs", LATEST_DAY, ids=[c[0] for c in LATEST_DAY])
def test_latest_day_queries_read_one_day_column(spark, sf001, name, fn, kwargs):
    plan = plan_of(fn(spark, sf001, **kwargs))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    wide = [s for s in schemas if "d_20" in s]
    assert wide, plan
    for schema in wide:
        assert len(re.findall(r"\bd_\d{4}_\d{2}_\d{2}:", schema)) == 1, schema


def test_country_series_pushes_country_filter_to_scan(spark, sf001):
    plan = plan_of(dashboard.country_series(spark, sf001, country="Mirovia"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(country_region,Mirovia\)", plan), plan


def test_no_row_at_a_time_python(spark, sf001):
    for fn in (dashboard.latest_totals, dashboard.all_dates_totals, quality.name_variants,
               quality.downward_corrections, revisions.apply_revisions):
        assert "BatchEvalPython" not in plan_of(fn(spark, sf001))


def test_merge_broadcasts_small_winners(spark, sf001):
    plan = plan_of(revisions.apply_revisions(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_revision_aggregates_combine_before_shuffle(spark, sf001):
    for fn in (revisions.latest_revision_per_key, revisions.revision_volume_by_day,
               revisions.revision_ties):
        plan = plan_of(fn(spark, sf001))
        assert "REPARTITION_BY_COL" not in plan
        assert "partial_" in plan
