"""Jobs that store tables: ingest, dashboard refresh, merges, reloads, CSV feed."""

import datetime as dt
import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cumulus.operators import revisions as rv
from cumulus.operators import summaries
from cumulus.operators.joins import sized
from cumulus.plans import dashboard, jobs, quality
from cumulus.plans import revisions as plans_rv
from cumulus.sources.feed import WIDE_TABLES, feed_of, read_parquet_feed
from cumulus.sources.headers import HeaderError, day_of


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stores_partitioned_by_date_and_replaces(spark, sf001, scratch):
    target = f"{scratch}/facts"
    facts = jobs.ingest_parquet_feed(spark, sf001, target)
    assert same_rows(facts, dashboard.load_cases(spark, sf001))
    assert any(p.name.startswith("date=") for p in Path(target).iterdir())
    n = facts.count()
    again = jobs.ingest_parquet_feed(spark, sf001, target)
    assert again.count() == n


def test_ingest_rejects_bad_header_before_writing(spark, sf001, scratch):
    wide = spark.read.parquet(f"{sf001}/confirmed_wide.parquet").withColumn("notes", F.lit(""))
    with pytest.raises(HeaderError, match="notes"):
        jobs.ingest(spark, feed_of(wide), f"{scratch}/facts")
    assert not os.path.exists(f"{scratch}/facts")


def test_dashboard_refresh_counts_each_output(spark, sf001, scratch):
    out = f"{scratch}/dash"
    feed = read_parquet_feed(spark, sf001)
    counts = {r.output: r.rows for r in jobs.dashboard_refresh(spark, feed, out).collect()}
    assert counts == {
        "case_facts": dashboard.load_cases(spark, sf001).count(),
        "country_series": dashboard.country_series(spark, sf001).count(),
        "latest_totals": dashboard.latest_totals(spark, sf001).count(),
        "marker_layers": dashboard.marker_layers(spark, sf001).count(),
        "highlights": dashboard.highlights(spark, sf001).count(),
    }
    again = {r.output: r.rows for r in jobs.dashboard_refresh(spark, feed, out).collect()}
    assert again == counts


def test_dashboard_refresh_keeps_facts_by_month(spark, scratch):
    """A made-up feed of two months: facts are written without a partition for each day."""
    wide = spark.createDataFrame([("N", "A", 1.0, 2.0, 3, 4, 5)], "province_state string, country_region string, lat double, long double, d_2021_03_30 long, d_2021_03_31 long, d_2021_04_01 long")
    jobs.dashboard_refresh(spark, feed_of(wide, wide), f"{scratch}/dash", "A")
    assert sorted(p.name for p in Path(f"{scratch}/dash/case_facts").glob("*=*")) == ["month=2021-03-01", "month=2021-04-01"]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/dash/latest_totals").select("country", "confirmed").collect()] == [("A", 5)]


def test_dashboard_refresh_writes_nothing_on_bad_header(spark, sf001, scratch):
    wide = spark.read.parquet(f"{sf001}/deaths_wide.parquet").withColumnRenamed("d_2021_03_01", "x")
    with pytest.raises(HeaderError, match="'x'"):
        jobs.dashboard_refresh(spark, feed_of(deaths=wide), f"{scratch}/dash")
    assert not os.path.exists(f"{scratch}/dash")


def test_apply_revisions_in_place_is_incremental_and_idempotent(spark, sf001, scratch):
    facts_path, marker = f"{scratch}/facts", f"{scratch}/applied"
    jobs.ingest_parquet_feed(spark, sf001, facts_path)
    revisions = plans_rv.read_revisions(spark, sf001)
    middle = dt.datetime(2022, 6, 1)
    first = jobs.apply_revisions_in_place(spark, facts_path, revisions, marker, middle)
    assert same_rows(first, plans_rv.apply_revisions(spark, sf001, middle))
    final = jobs.apply_revisions_in_place(spark, facts_path, revisions, marker)
    expected = plans_rv.apply_revisions(spark, sf001)
    assert same_rows(final, expected)
    newest = revisions.agg(F.max("released_at")).first()[0]
    assert jobs.applied_through(spark, marker) == newest
    rerun = jobs.apply_revisions_in_place(spark, facts_path, revisions, marker)
    assert same_rows(rerun, expected)
    # A run stopped before it recorded its mark merges the same winners again.
    replay = jobs.apply_revisions_in_place(spark, facts_path, revisions, f"{scratch}/fresh_mark")
    assert same_rows(replay, expected)


def test_a_merge_stopped_while_it_replaces_dates_loses_nothing(spark, sf001, scratch, monkeypatch):
    facts_path, marker = f"{scratch}/facts", f"{scratch}/applied"
    jobs.ingest_parquet_feed(spark, sf001, facts_path)
    revisions = plans_rv.read_revisions(spark, sf001)

    def stopped(facts, path):
        shutil.rmtree(f"{path}/date={facts.agg(F.min('date')).first()[0]}")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "overwrite_dates", stopped)
        with pytest.raises(InterruptedError):
            jobs.apply_revisions_in_place(spark, facts_path, revisions, marker)
    assert same_rows(jobs.apply_revisions_in_place(spark, facts_path, revisions, marker), plans_rv.apply_revisions(spark, sf001))


def test_a_merge_in_place_moves_no_stored_fact(spark, sf001, scratch, monkeypatch):
    facts_path, merged = f"{scratch}/facts", []
    jobs.ingest_parquet_feed(spark, sf001, facts_path)
    write = jobs.write_days
    monkeypatch.setattr(jobs, "BROADCAST_BYTES", 40_000)  # several groups of dates
    monkeypatch.setattr(jobs, "write_days", lambda facts, *to: (merged.append(facts), write(facts, *to)))
    final = jobs.apply_revisions_in_place(spark, facts_path, plans_rv.read_revisions(spark, sf001), f"{scratch}/applied")
    assert same_rows(final, plans_rv.apply_revisions(spark, sf001))
    assert len(merged) > 2
    for facts in merged[1::2]:  # what replaces the old dates
        assert "Exchange" not in facts._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sizes,groups", [([], []), ([5], [1]), ([1, 2, 2, 2], [2, 2]), ([9, 1, 9], [1, 1, 1])])
def test_dates_are_merged_in_groups_of_limited_size(sizes, groups):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(len(sizes))]
    found = jobs.date_groups(list(zip(days, sizes)), 4)
    assert [len(g) for g in found] == groups and sum(found, []) == days


def test_an_older_correction_delivered_late_is_applied(spark, sf001, scratch):
    facts_path, marker = f"{scratch}/facts", f"{scratch}/applied"
    facts = jobs.ingest_parquet_feed(spark, sf001, facts_path)
    revisions = plans_rv.read_revisions(spark, sf001)
    middle = dt.datetime(2022, 6, 1)
    newer, older = revisions.filter(F.col("released_at") > middle), revisions.filter(F.col("released_at") <= middle)
    assert not older.isEmpty() and facts.count() > 0
    jobs.apply_revisions_in_place(spark, facts_path, newer, marker)
    final = jobs.apply_revisions_in_place(spark, facts_path, newer.unionByName(older), marker)
    assert same_rows(final, plans_rv.apply_revisions(spark, sf001))


def test_stored_cases_are_replaced_by_a_rerun(spark, sf001):
    for _ in range(2):
        assert same_rows(jobs.store_cases(spark, sf001), dashboard.load_cases(spark, sf001))


def test_refresh_adds_new_days_and_fixes_changed_cells(spark, sf001, scratch):
    feed = read_parquet_feed(spark, sf001)
    target = f"{scratch}/facts"
    old = feed.facts(days=feed.days[:-7])
    tampered = old.withColumn("cases", F.when(
        (F.col("date") == feed.days[10]) & (F.col("outcome") == "deaths"), F.lit(-99))
        .otherwise(F.col("cases")))
    jobs.write_facts(tampered, target)
    refreshed = jobs.refresh_facts(spark, feed, target)
    assert same_rows(refreshed, feed.facts())
    files_before = sorted(str(p) for p in Path(target).rglob("*.parquet"))
    again = jobs.refresh_facts(spark, feed, target)
    assert same_rows(again, feed.facts())
    assert sorted(str(p) for p in Path(target).rglob("*.parquet")) == files_before


def test_refresh_of_facts_by_month_appends_new_days_and_rewrites_changed_months(spark, sf001, scratch):
    feed, target = read_parquet_feed(spark, sf001), f"{scratch}/facts"
    files = lambda: {str(p) for p in Path(target).rglob("*.parquet")}
    jobs.write_months(feed.facts(feed.days[:-7]), target)
    before = files()
    assert same_rows(jobs.refresh_facts(spark, feed, target), feed.facts())
    assert before < files()  # stored facts stay as they are
    before = files()
    assert same_rows(jobs.refresh_facts(spark, feed, target), feed.facts()) and files() == before

    # A made-up release with a changed day, a day that came in twice and one that the feed lacks.
    gone, twice, changed = feed.days[3], feed.days[-1], feed.days[10]
    tampered = feed.facts().withColumn("cases", F.when(F.col("date") != changed, F.col("cases")))
    jobs.write_months(tampered.unionByName(feed.facts([twice])), target)
    shorter = feed_of(*[t.df.drop(t.layout.days[gone]) for t in feed.tables.values()])
    refreshed = jobs.refresh_facts(spark, shorter, target)
    assert same_rows(refreshed.filter(F.col("date") != gone), shorter.facts())
    assert refreshed.filter(F.col("date") == gone).count() == feed.facts([gone]).count()


def test_facts_by_month_are_small_and_written_where_they_are_read(spark, scratch):
    """A place's names and coordinates are stored once a month, not once a day."""
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(31)]
    rows = spark.range(5000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("province_state"), F.lit("A").alias("country_region"), F.rand(1).alias("lat"), F.rand(2).alias("long"),
        *[F.lit(i).cast("long").alias(f"d_{d:%Y_%m_%d}") for i, d in enumerate(days)])
    feed = feed_of(rows)
    jobs.write_months(feed.facts(), f"{scratch}/months")
    jobs.ingest(spark, feed, f"{scratch}/days")
    months, by_date = (sum(p.stat().st_size for p in Path(scratch, k).rglob("*.parquet")) for k in ("months", "days"))
    assert months * 10 < by_date
    assert same_rows(jobs.read_facts(spark, f"{scratch}/months"), feed.facts())


def test_facts_by_date_keep_coordinates_without_a_dictionary(spark, scratch):
    """On a single day nearly every place has coordinates of its own, which a dictionary would only add to."""
    rows = spark.range(2000).selectExpr("string(id) AS province_state", "'A' AS country_region", "rand(1) AS lat", "rand(2) AS long", "id AS d_2021_03_01", "id AS d_2021_03_02")
    facts = jobs.ingest(spark, feed_of(rows), f"{scratch}/facts")
    assert facts.count() == 4000
    group = pq.ParquetFile(next(Path(f"{scratch}/facts").rglob("*.parquet"))).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i).has_dictionary_page for i in range(group.num_columns)}
    assert columns["country"] and not columns["lat"] and not columns["lon"] and not columns["province"]


def write_feed_csv(spark, sf_dir, out_dir):
    """Write the stored wide tables in the published CSV layout (test input)."""
    names = {"province_state": "Province/State", "country_region": "Country/Region",
             "lat": "Lat", "long": "Long"}
    paths = {}
    for outcome, table in WIDE_TABLES.items():
        wide = spark.read.parquet(f"{sf_dir}/{table}.parquet")
        headers = [names.get(c) or "{d.month}/{d.day}/{yy:02d}".format(d=day_of(c), yy=day_of(c).year % 100)
                   for c in wide.columns]
        paths[outcome] = f"{out_dir}/{outcome}"
        (wide.toDF(*headers).write.options(header="true", escape='"', nullValue="",
                                          ignoreLeadingWhiteSpace="false",
                                          ignoreTrailingWhiteSpace="false").csv(paths[outcome]))
    return paths


def test_quarantine_tables_partition_the_facts(spark, sf001, scratch):
    counts = quality.write_quarantine(spark, sf001, f"{scratch}/q", f"{scratch}/clean")
    total = dashboard.load_cases(spark, sf001).count()
    assert counts["quarantine"] + counts["clean"] == total
    assert counts["quarantine"] == quality.quarantine_cells(spark, sf001).count()


def test_revision_impact_on_built_rows(spark, sf001):
    feed = read_parquet_feed(spark, sf001)
    facts = feed.facts(days=[feed.last_day])
    place = facts.filter(F.col("outcome") == "confirmed").orderBy("country", "province").first()
    # A made-up correction of the last day for one place.
    winners = spark.createDataFrame(
        [("confirmed", place.country, place.province, feed.last_day, 10**9,
          dt.datetime(2024, 3, 5), 1)],
        "outcome string, country string, province string, report_date date, cases bigint, "
        "released_at timestamp_ntz, revision_id bigint")
    before = summaries.latest_totals(facts)
    after = summaries.latest_totals(rv.merge_revisions(facts, winners))
    changed = before.join(after.withColumnRenamed("confirmed", "c2"), ["country"]).filter(
        ~F.col("confirmed").eqNullSafe(F.col("c2"))).collect()
    assert [r.country for r in changed] == [place.country]
    assert changed[0].c2 is None or changed[0].c2 >= 10**9


def test_join_sides_are_measured_in_bytes(spark):
    """A few rows with long texts or maps are as large as many short ones."""
    small = spark.range(100).select("id", F.lit("x").alias("t"))
    assert sized(small, 100 * 100)[1]
    for wide in (F.repeat(F.lit("x"), 5000), F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: i),
                 F.map_from_arrays(F.sequence(F.lit(1), F.lit(500)), F.sequence(F.lit(1), F.lit(500)))):
        assert not sized(spark.range(100).select("id", wide.alias("t")), 100 * 1000)[1]


def test_facts_by_day_sends_wide_rows(spark):
    """Storing a feed moves its rows in blocks of days, and keeps repeated rows, nulls and gaps between days."""
    days = [f"d_2021_03_{d:02d}" for d in range(1, 26) if d != 7]
    rows = [("N", "A", 1.0, 2.0, *range(24)), ("N", "A", 1.0, 2.0, *range(24)), (None, "B", None, None, *[None] * 12, *[-1] * 12)]
    wide = spark.createDataFrame(rows, f"province_state string, country_region string, lat double, long double, {', '.join(f'{d} long' for d in days)}")
    feed = feed_of(wide, wide.limit(1))
    moved = feed.facts_by_day()
    assert sorted(map(repr, moved.collect())) == sorted(map(repr, feed.facts().collect()))
    plan = moved._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode(cells") < plan.index("RebalancePartitions")  # above it: facts arise after the move
