"""Every stream, run to the end, equals its batch statement; split into several files and
stopped half way, a restart from the checkpoint still gives the same final result."""

import datetime as dt
import glob
import os
import shutil

import pytest

from relworks import schemas
from relworks.plans import audit, feeds, reactions, social
from relworks.streaming import audit as audit_stream
from relworks.streaming import common
from relworks.streaming import feeds as feed_stream
from relworks.streaming import requests as request_streams
from relworks.streaming import social as social_stream
from tests.oracle import assert_same, spark_rows, sql_rows

CASES = [
    ("like_requests", request_streams.archive_like_requests, request_streams.ARCHIVE_LIKE_REQUESTS_SQL),
    ("like_requests", request_streams.hourly_video_requests_stream, request_streams.HOURLY_VIDEO_REQUESTS_STREAM_SQL),
    ("like_requests", request_streams.like_counter_stream, request_streams.LIKE_COUNTER_STREAM_SQL),
    ("like_requests", request_streams.like_outcomes_stream, reactions.ADD_LIKES_BATCH_SQL),
    ("videos", feed_stream.subscription_feed_stream, feeds.SUBSCRIPTION_FEED_TOP10_SQL),
    ("messages", social_stream.top_friend_stream, social.TOP_FRIEND_SQL),
]


def split_copy(spark, src: str, dst: str, table: str, parts: int, order: str):
    """Link every table of ``src`` into ``dst`` except ``table``, which becomes a folder of
    ``parts`` files cut in ``order`` (arrival order)."""
    os.makedirs(dst, exist_ok=True)
    for path in glob.glob(os.path.join(src, "*.parquet")):
        name = os.path.basename(path)
        if name != f"{table}.parquet":
            os.symlink(path, os.path.join(dst, name))
    df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
    staged = os.path.join(dst, "_staged")
    df.repartitionByRange(parts, order).write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    # a file stream takes files oldest first: make arrival follow the cut order
    for i, f in enumerate(files):
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    return files


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_equals_batch(spark, sf01, scratch, table, job, sql):
    assert_same(job(spark, sf01, out_dir=os.path.join(scratch, "out")), sf01, sql)


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_restart(spark, odd, scratch, monkeypatch, table, job, sql):
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    base = os.path.join(scratch, "in")
    order = {"like_requests": "seq", "videos": "id", "messages": "id"}[table]
    files = split_copy(spark, odd, base, table, 4, order)
    target = os.path.join(base, f"{table}.parquet")
    os.makedirs(target)
    out = os.path.join(scratch, "out")
    for f in files[:2]:
        os.link(f, os.path.join(target, os.path.basename(f)))
    job(spark, base, out_dir=out, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, os.path.join(target, os.path.basename(f)))
    final = job(spark, base, out_dir=out, max_files_per_trigger=1)
    assert spark_rows(final) == sql_rows(odd, sql)


def test_lateness_is_judged_row_by_row(spark, scratch):
    """Rows 31 days late count, later ones don't, in the same micro-batch and in a later one; a micro-batch
    that fails between its last write and its commit is repeated without losing or doubling rows."""
    day = dt.datetime(2024, 3, 1, 10)
    late, too_late = day - dt.timedelta(days=31), day - dt.timedelta(days=31, seconds=1)
    files = [[(1, 7, too_late), (2, 7, day), (3, 7, late), (4, 7, too_late), (2, 7, day)],
             [(5, 8, late), (6, 8, too_late), (7, None, day + dt.timedelta(days=60)), (3, 7, late)],
             [(8, 8, day), (9, 8, day + dt.timedelta(days=60))]]
    target, out = f"{scratch}/like_requests.parquet", f"{scratch}/out"
    os.makedirs(target)
    for i, rows in enumerate(files):
        df = spark.createDataFrame([(s, 1, v, None, "web", t) for s, v, t in rows], schemas.LIKE_REQUESTS)
        df.coalesce(1).write.parquet(f"{scratch}/{i}")
        [written] = glob.glob(f"{scratch}/{i}/part-*.parquet")
        os.utime(written, (1_700_000_000 + i, 1_700_000_000 + i))
        os.link(written, f"{target}/{i}.parquet")
    write = request_streams.write_batch

    def fail_once(df, location, batch_id):
        write(df, location, batch_id)
        if location.endswith("latest") and batch_id == 1:
            raise RuntimeError("lost between write and commit")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(request_streams, "write_batch", fail_once)
        with pytest.raises(Exception, match="lost between write and commit"):
            request_streams.hourly_video_requests_stream(spark, scratch, out_dir=out, max_files_per_trigger=1)
    got = request_streams.hourly_video_requests_stream(spark, scratch, out_dir=out, max_files_per_trigger=1)
    hour = late.replace(minute=0)
    assert sorted(map(tuple, got.collect())) == sorted([
        (too_late.replace(minute=0, second=0), 7, 1), (hour, 7, 1), (day, 7, 1), (hour, 8, 1), (day + dt.timedelta(days=60), 8, 1)])


def test_requests_are_judged_once(spark, sf01, scratch, monkeypatch):
    """Copies in later micro-batches, far older ones among them, change no outcome, and no request is kept in a state store."""
    monkeypatch.setattr(request_streams, "SEQ_PART", 100)
    base, target = f"{scratch}/in", f"{scratch}/in/like_requests.parquet"
    files = split_copy(spark, sf01, base, "like_requests", 3, "seq")
    os.makedirs(target)
    for i, f in enumerate([*files, files[0], files[2]]):
        copy = f"{target}/{i}.parquet"
        shutil.copy(f, copy)
        os.utime(copy, (1_700_000_000 + i, 1_700_000_000 + i))
    got = request_streams.like_outcomes_stream(spark, base, out_dir=f"{scratch}/out", max_files_per_trigger=1)
    assert_same(got, sf01, reactions.ADD_LIKES_BATCH_SQL)
    assert not os.path.exists(f"{scratch}/out/_checkpoint/state")


def test_audit_stream_matches_batch_rows(spark, sf01, scratch):
    got = audit_stream.audit_log_stream(spark, sf01, out_dir=os.path.join(scratch, "out"))
    assert got.where("added_at IS NULL").count() == 0
    want = sql_rows(sf01, "SELECT tablename, row_id, name_field FROM (" + audit.AUDIT_LOG_BATCH_SQL + ")")
    assert spark_rows(got.select("tablename", "row_id", "name_field")) == want


def test_counter_with_bounded_state_equals_exact_within_horizon(spark, sf01, scratch):
    exact = request_streams.like_counter_stream(spark, sf01, out_dir=os.path.join(scratch, "a"))
    bounded = request_streams.like_counter_stream(spark, sf01, out_dir=os.path.join(scratch, "b"),
                                                  dedupe_within="400 days")
    assert spark_rows(bounded) == spark_rows(exact)
