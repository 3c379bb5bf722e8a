import os

import pytest
from pyspark.sql import functions as F

from relworks.operators.changes import Reference, cascade_delete, upsert, validate_mapping
from relworks.plans import accounts, audit, maintenance
from tests.oracle import assert_same

CASES = [
    (maintenance.backfill_timestamps, maintenance.BACKFILL_TIMESTAMPS_SQL),
    (maintenance.normalize_emails, maintenance.NORMALIZE_EMAILS_SQL),
    (maintenance.move_deleted_users, maintenance.MOVE_DELETED_USERS_SQL),
    (maintenance.cascade_delete_users, maintenance.CASCADE_DELETE_USERS_SQL),
    (maintenance.purge_deleted_content, maintenance.PURGE_DELETED_CONTENT_SQL),
    (accounts.merge_duplicate_accounts, accounts.MERGE_DUPLICATE_ACCOUNTS_SQL),
    (maintenance.recompute_likes_count, maintenance.RECOMPUTE_LIKES_COUNT_SQL),
    (maintenance.likes_count_drift, maintenance.LIKES_COUNT_DRIFT_SQL),
    (audit.audit_log_batch, audit.AUDIT_LOG_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), base, sql)


def test_normalize_twice_changes_nothing(spark, odd, scratch):
    maintenance.normalize_emails(spark, odd, out_dir=os.path.join(scratch, "a"))
    users = spark.read.parquet(os.path.join(scratch, "a", "users"))
    # the written snapshot becomes the next run's input
    users.write.parquet(os.path.join(scratch, "b", "users.parquet"))
    again = maintenance.normalize_emails(spark, os.path.join(scratch, "b"), out_dir=os.path.join(scratch, "c"))
    assert again.where("changed").count() == 0


def test_move_conserves_rows_and_refuses_collision(spark, odd, scratch):
    archive = os.path.join(scratch, "archive")
    out = maintenance.move_deleted_users(spark, odd, archive=archive, out_dir=os.path.join(scratch, "r1"))
    live = spark.read.parquet(os.path.join(scratch, "r1", "users"))
    moved = spark.read.parquet(archive)
    total = spark.read.parquet(os.path.join(odd, "users.parquet")).count()
    assert live.count() + moved.count() == total == out.count()
    assert live.join(moved, "id", "left_semi").count() == 0
    with pytest.raises(ValueError):
        maintenance.move_deleted_users(spark, odd, archive=archive, out_dir=os.path.join(scratch, "r2"))


def test_cascade_diamond_and_no_orphans(spark, sf01, scratch):
    maintenance.cascade_delete_users(spark, sf01, out_dir=scratch)
    t = {n: spark.read.parquet(os.path.join(scratch, n, "fate=left")) for n in ("users", "channels", "videos", "video_likes")}
    deleted = spark.read.parquet(os.path.join(sf01, "users.parquet")).where("is_deleted")
    assert t["users"].join(deleted, "id", "left_semi").count() == 0
    gone_videos = spark.read.parquet(os.path.join(sf01, "videos.parquet")).join(t["videos"], "id", "left_anti")
    assert t["video_likes"].join(gone_videos.select(F.col("id").alias("video_id")), "video_id", "left_semi").count() == 0


def test_cascade_small_diamond(spark):
    users = spark.createDataFrame([(1, True), (2, False)], "id long, is_deleted boolean")
    channels = spark.createDataFrame([(10, 1), (20, 2)], "id long, user_id long")
    videos = spark.createDataFrame([(100, 10), (200, 20), (300, 99)], "id long, channel_id long")
    likes = spark.createDataFrame([(2, 100), (1, 200), (2, 200), (2, 300)], "user_id long, video_id long")
    refs = [Reference("channels", "user_id", "users"), Reference("videos", "channel_id", "channels"),
            Reference("likes", "user_id", "users"), Reference("likes", "video_id", "videos")]
    out = cascade_delete({"users": users, "channels": channels, "videos": videos, "likes": likes}, refs,
                         {"users": F.col("is_deleted"), "videos": F.col("id") == 300}, lambda name, df: df.checkpoint())
    assert {r.id: r.fate for r in out["videos"].collect()} == {100: "cascaded", 200: "left", 300: "flagged"}
    assert {(r.user_id, r.video_id): r.fate for r in out["likes"].collect()} == {
        (2, 100): "cascaded", (1, 200): "cascaded", (2, 200): "left", (2, 300): "cascaded"}


def written_tables(spark, source, names, target, fates):
    """The tables that a job wrote, laid out as the next run's input."""
    for name in names:
        rows = spark.read.parquet(os.path.join(source, name)).where(F.col("fate").isin(fates)).drop("fate")
        rows.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_a_second_purge_removes_nothing(spark, odd, scratch):
    first = maintenance.purge_deleted_content(spark, odd, scratch + "/a").collect()
    assert sum(r.flagged for r in first) and sum(r.cascaded for r in first)
    base = written_tables(spark, scratch + "/a", [r.table_name for r in first], scratch + "/b", ["left"])
    again = maintenance.purge_deleted_content(spark, base, scratch + "/c").collect()
    assert {r.table_name: (r.rows_before, r.rows_left) for r in again} == {r.table_name: (r.rows_left, r.rows_left) for r in first}


def test_a_second_merge_changes_nothing(spark, sf01, scratch):
    first = accounts.merge_duplicate_accounts(spark, sf01, scratch + "/a").collect()
    assert sum(r.dropped for r in first) == spark.read.parquet(scratch + "/a/dropped").count() > 0
    base = written_tables(spark, scratch + "/a", [r.table_name for r in first], scratch + "/b", ["left", "rewritten"])
    again = accounts.merge_duplicate_accounts(spark, base, scratch + "/c").collect()
    assert {r.table_name: tuple(r)[1:] for r in again} == {r.table_name: (r.rows_left, 0, 0, r.rows_left) for r in first}


def test_merged_rows_of_one_account(spark):
    users = spark.createDataFrame([(1, "A@x"), (2, " a@X"), (3, " "), (4, ""), (5, None), (6, "a@x\t"), (7, "b@x")], "id long, email string")
    shared = accounts.shared_accounts(users)
    assert sorted(map(tuple, shared.collect())) == [(1, 1), (2, 1), (6, 1)]
    likes = spark.createDataFrame([(2, 10), (6, 10), (2, 10), (6, 11), (7, 10), (None, 10), (1, 12), (2, 12), (2, None)], "user_id long, video_id long")
    got = accounts.merge_rows(likes, ["user_id"], shared, ["video_id"]).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, 10, "rewritten"), (6, 10, "dropped"), (1, 10, "rewritten"), (1, 11, "rewritten"), (7, 10, "left"), (None, 10, "left"),
        (1, 12, "left"), (2, 12, "dropped"), (1, None, "rewritten")]))


def test_mapping_swap_and_collisions(spark):
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    mapping = spark.createDataFrame([(1, 2), (2, 1), (3, 4), (9, 10), (4, 5), (4, 6)], "old_id long, new_id long")
    got = {(r.old_id, r.new_id): r.outcome for r in validate_mapping(mapping, keys).collect()}
    assert got == {(1, 2): "ok", (2, 1): "ok", (3, 4): "collision", (9, 10): "unknown_key",
                   (4, 5): "duplicate_old", (4, 6): "duplicate_old"}


def test_upsert_actions(spark):
    import datetime as dt
    t0 = dt.datetime(2020, 1, 1)
    target = spark.createDataFrame([(1, "a", t0, None), (2, "b", t0, t0)],
                                   "id long, email string, created_at timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame([(1, "a", None, None), (2, "B", None, None), (3, "c", None, None)],
                                  "id long, email string, created_at timestamp_ntz, updated_at timestamp_ntz")
    as_of = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    got = {r.id: r for r in upsert(target, batch, "id", as_of).collect()}
    assert got[1].action == "unchanged" and got[1].updated_at is None
    assert got[2].action == "updated" and got[2].updated_at == dt.datetime(2025, 1, 1) and got[2].created_at == t0
    assert got[3].action == "inserted" and got[3].created_at == dt.datetime(2025, 1, 1)
