"""The request archive while its files are merged, and counters that survive a failure."""

import datetime as dt

import pytest

from relworks import schemas
from relworks.streaming import archive, common
from relworks.streaming import requests as request_streams
from tests.oracle import spark_rows, sql_rows
from tests.test_streaming import split_copy


def requests(spark, numbers, days=4):
    """Made-up requests, copies among them, one without a time."""
    start = dt.datetime(2024, 5, 1, 12)
    rows = [(i, 1, i, None, "web", None if i == 5 else start + dt.timedelta(days=i % days)) for i in numbers]
    return spark.createDataFrame(rows + rows[:2], schemas.LIKE_REQUESTS).repartition(3)


def test_merging_changes_files_but_no_rows(spark, scratch, monkeypatch):
    for k in range(3):
        archive.append_requests(requests(spark, range(k * 10, k * 10 + 15)), scratch, k)
    rows, files = spark_rows(archive.read_archive(spark, scratch)), archive.contents(spark, scratch).files
    assert len(rows) == 35

    write = archive._write
    with monkeypatch.context() as patch:  # stopped after the merged files, before readers switch to them
        patch.setattr(archive, "_write", lambda *how: [write(*how), 1 / 0])
        with pytest.raises(ZeroDivisionError):
            archive.merge_closed_dates(spark, scratch)
    assert archive.contents(spark, scratch).files == files and spark_rows(archive.read_archive(spark, scratch)) == rows

    report = {str(r.request_date): r for r in archive.merge_closed_dates(spark, scratch).collect()}
    assert spark_rows(archive.read_archive(spark, scratch)) == rows and sum(r.requests for r in report.values()) == 35
    assert all(r.files_after == 1 < r.files_before for day, r in report.items() if day not in ("2024-05-04", "None"))
    assert report["2024-05-04"].files_after == report["2024-05-04"].files_before == len(files["2024-05-04"])
    again = archive.merge_closed_dates(spark, scratch).collect()
    assert all(r.files_before == r.files_after == report[str(r.request_date)].files_after for r in again)

    # Later appends go to closed dates too, repeat nothing, and are merged in their turn.
    archive.append_requests(requests(spark, range(20, 45)), scratch, 3)
    archive.append_requests(requests(spark, range(20, 45)), scratch, 3)
    assert sorted(r.seq for r in archive.read_archive(spark, scratch).collect()) == list(range(45))
    last = {str(r.request_date): r.files_after for r in archive.merge_closed_dates(spark, scratch).collect()}
    assert last["2024-05-01"] == 1 and sorted(r.seq for r in archive.read_archive(spark, scratch).collect()) == list(range(45))


def test_counter_survives_a_failure_before_the_commit(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    split_copy(spark, odd, scratch + "/in", "like_requests", 4, "seq")
    (spark.read.parquet(f"{scratch}/in/_staged").repartition(4).write.parquet(f"{scratch}/in/like_requests.parquet"))
    publish = request_streams.publish

    def fail_once(df, location, batch_id, keys):
        publish(df, location, batch_id, keys)
        if batch_id == 1:
            raise RuntimeError("lost between write and commit")

    with monkeypatch.context() as patch:
        patch.setattr(request_streams, "publish", fail_once)
        with pytest.raises(Exception, match="lost between write and commit"):
            request_streams.like_counter_stream(spark, scratch + "/in", out_dir=scratch + "/out", max_files_per_trigger=1)
    got = request_streams.like_counter_stream(spark, scratch + "/in", out_dir=scratch + "/out", max_files_per_trigger=1)
    assert spark_rows(got) == sql_rows(odd, request_streams.LIKE_COUNTER_STREAM_SQL)
