import os

import pyarrow.parquet as pq
import pytest

from landfall.streaming import dashboards, open_stays, publishing
from landfall.streaming.inbox import Inbox
from landfall.warehouse.versions import SummaryTable
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    job_name,
)
from tests.support.sources import arrival, source_table


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), files_per_batch=1
    )


def deliver(inbox: Inbox, name: str, *rows: dict) -> str:
    path = f"{inbox.path}/{name}.parquet"
    pq.write_table(source_table("arrivals", list(rows)), path)
    return path


@pytest.mark.parametrize(
    "job, definition",
    [
        (publishing.stream_clean_arrivals, "cleaned_arrivals"),
        (publishing.stream_distinct_arrivals, "first_copies"),
        (dashboards.stream_daily_dashboard, "counts_by_day_and_mode"),
        (dashboards.stream_port_windows, "counts_by_port_and_window"),
        (dashboards.stream_quality_monitor, "losses_by_filing_date"),
        (open_stays.stream_open_stays, "open_stays"),
    ],
    ids=job_name,
)
def test_replayed_stream_matches_batch_reference_sql(
    spark, any_source_dir, job, definition
):
    original_conf = spark.conf.getAll
    assert_matches_reference_sql(job(spark, any_source_dir), any_source_dir, definition)
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_file_with_old_timestamp_is_processed_exactly_once(inbox):
    deliver(inbox, "new", arrival())
    publishing.publish_new_arrivals(inbox)
    os.utime(deliver(inbox, "old", arrival()), (10**9, 10**9))
    assert [publishing.publish_new_arrivals(inbox).count() for _ in range(2)] == [2, 2]


def test_newer_filing_updates_address_state_and_stale_filings_are_ignored(inbox):
    deliver(inbox, "first", arrival(), arrival(cicid=2.0, i94addr="TX"))
    assert_same_rows(open_stays.track_open_stays(inbox), [("NA", 1, 1), ("TX", 1, 1)])
    deliver(
        inbox, "refiled", arrival(dtadfile="20160501", depdate=20570.0, i94addr="TX")
    )
    assert_same_rows(open_stays.track_open_stays(inbox), [("TX", 2, 1)])
    deliver(inbox, "older", arrival(dtadfile="20160430"), arrival(dtadfile=None))
    assert_same_rows(open_stays.track_open_stays(inbox), [("TX", 2, 1)])


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    "job, count",
    [
        (dashboards.count_by_day_and_mode, "arrivals"),
        (open_stays.track_open_stays, "records"),
    ],
)
def test_failed_batch_is_counted_exactly_once_after_restart(
    inbox, monkeypatch, job, count, published
):
    original_replace = SummaryTable.replace

    def failing_replace(*args):
        if published:
            original_replace(*args)
        raise RuntimeError("stopped on purpose")

    deliver(inbox, "first", arrival(cicid=1.0))
    job(inbox)
    deliver(inbox, "second", arrival(cicid=2.0))
    deliver(inbox, "third", arrival(cicid=3.0))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(SummaryTable, "replace", failing_replace)
        job(inbox)
    assert job(inbox).select(count).collect() == [(3,)]


def test_open_stays_log_compaction_preserves_latest_versions(inbox, tmp_path):
    filings = [
        (1, "0401", "NA"),
        (2, "0401", "NA"),
        (1, "0403", "TX"),
        (1, "0402", "ID"),
        (2, "0402", "TX"),
    ]
    for i, (cicid, day, state) in enumerate(filings):
        deliver(
            inbox, str(i), arrival(cicid=cicid, dtadfile=f"2016{day}", i94addr=state)
        )
    assert_same_rows(
        open_stays.track_open_stays(inbox, compact_every=2), [("TX", 2, 2)]
    )
    deliver(
        inbox,
        "oldest",
        arrival(cicid=1, dtadfile="20160331"),
        arrival(cicid=2, dtadfile="20160331"),
    )
    assert_same_rows(open_stays.track_open_stays(inbox), [("TX", 2, 2)])
    assert len(list((tmp_path / "job" / "versions" / "recent").iterdir())) == 2
