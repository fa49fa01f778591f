"""Corrections-feed jobs against their DuckDB restatements."""

import pytest

from cumulus.plans import reference_sql as ref
from cumulus.plans import revisions as r
from compare import assert_matches

CASES = [
    ("latest_revision_per_key", r.latest_revision_per_key, ref.LATEST_REVISION_PER_KEY),
    ("revision_ties", r.revision_ties, ref.REVISION_TIES),
    ("revision_lag_profile", r.revision_lag_profile, ref.REVISION_LAG_PROFILE),
    ("revision_volume_by_day", r.revision_volume_by_day, ref.REVISION_VOLUME_BY_DAY),
    ("orphan_revisions", r.orphan_revisions, ref.ORPHAN_REVISIONS),
    ("apply_revisions", r.apply_revisions, ref.APPLY_REVISIONS),
    ("revised_latest_totals", r.revised_latest_totals, ref.REVISED_LATEST_TOTALS),
    ("revised_country_series", r.revised_country_series, ref.REVISED_COUNTRY_SERIES),
    ("revision_impact", r.revision_impact, ref.REVISION_IMPACT),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, fn, sql):
    n = assert_matches(fn(spark, scale), sql, scale)
    # No revision in the tables corrects the last day, so the impact is empty.
    assert n > 0 or name == "revision_impact"
