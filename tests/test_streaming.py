"""Streaming upsert of the corrections feed: restarts and batch boundaries."""

import datetime as dt
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cumulus.plans import quality, streams
from cumulus.plans import revisions as plans_rv
from cumulus.sources.feed import read_parquet_feed
from cumulus.streaming import revisions as streaming


def split_feed(sf_dir: str, out: Path, parts: int) -> list[Path]:
    """The corrections table cut into `parts` files in arrival order."""
    table = pq.read_table(f"{sf_dir}/case_revisions.parquet")
    out.mkdir(parents=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = out / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_resumes_and_ignores_batch_boundaries(spark, sf001, scratch):
    files = split_feed(sf001, Path(scratch) / "all", 4)
    source = Path(scratch) / "arriving"
    source.mkdir()
    for f in files[:2]:
        shutil.copy(f, source)
    target, progress = f"{scratch}/winners", f"{scratch}/progress"
    streaming.run_revision_upsert(spark, str(source), target, progress, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(f, source)
    resumed = streaming.run_revision_upsert(spark, str(source), target, progress, files_per_batch=1)
    expected = plans_rv.latest_revision_per_key(spark, sf001).drop("revisions")
    assert same_rows(resumed, expected)

    one_batch = streaming.run_revision_upsert(spark, str(Path(scratch) / "all"),
                                              f"{scratch}/w2", f"{scratch}/p2")
    assert same_rows(one_batch, expected)

    again = streaming.run_revision_upsert(spark, str(source), target, progress, files_per_batch=1)
    assert same_rows(again, expected)


def test_latest_totals_stream_equals_batch_merge(spark, sf001, scratch):
    files = split_feed(sf001, Path(scratch) / "src", 3)
    feed = read_parquet_feed(spark, sf001)
    got = streaming.run_latest_totals_stream(
        spark, feed, str(files[0].parent), f"{scratch}/state", f"{scratch}/table",
        f"{scratch}/progress", files_per_batch=1)
    assert same_rows(got, plans_rv.revised_latest_totals(spark, sf001))


def test_upsert_stopped_during_a_write(spark, sf001, scratch):
    files = split_feed(sf001, Path(scratch) / "src", 3)
    run = str(files[0].parent), f"{scratch}/winners", f"{scratch}/progress", 1
    streaming.run_revision_upsert(spark, *run)
    # As a stop leaves it: the last batch is not committed and has only a temporary file.
    for f in Path(scratch, "progress", "commits").glob("*2*"):
        f.unlink()
    last = Path(scratch, "winners", "batch=2")
    shutil.rmtree(last)
    (last / "_temporary").mkdir(parents=True)
    assert streaming.read_winners(spark, f"{scratch}/winners").count() > 0
    expected = plans_rv.latest_revision_per_key(spark, sf001).drop("revisions")
    assert same_rows(streaming.run_revision_upsert(spark, *run), expected)


def test_corrections_of_the_last_day_reach_every_output(spark, sf001, scratch):
    for name in ("confirmed_wide", "deaths_wide"):
        shutil.copy(f"{sf001}/{name}.parquet", scratch)
    # A correction made up for the test, of a place that only the corrections know.
    feed = pq.read_table(f"{sf001}/case_revisions.parquet")
    row = {"revision_id": 10**12, "released_at": dt.datetime(2024, 3, 5), "outcome": "confirmed", "country_region": "Newland",
           "province_state": None, "report_date": dt.date(2024, 3, 4), "cases": 77}
    pq.write_table(pa.concat_tables([feed, pa.Table.from_pylist([row], schema=feed.schema)]), f"{scratch}/case_revisions.parquet")
    impact = {r.country: (r.confirmed_before, r.confirmed_after) for r in plans_rv.revision_impact(spark, scratch).collect()}
    assert impact["Newland"] == (None, 77)
    totals = plans_rv.revised_latest_totals(spark, scratch)
    assert totals.filter("country = 'Newland'").first().confirmed == 77
    assert same_rows(streams.stream_latest_totals(spark, scratch), totals)


def test_storing_the_quarantine_returns_its_table(spark, sf001):
    assert same_rows(quality.store_quarantine(spark, sf001), quality.quarantine_cells(spark, sf001))
