import os

import pytest
from pyspark.sql import functions as F

from relworks.plans import reactions
from tests.oracle import assert_same

CASES = [
    (reactions.add_likes_batch, reactions.ADD_LIKES_BATCH_SQL),
    (reactions.video_counters_after_likes, reactions.VIDEO_COUNTERS_AFTER_LIKES_SQL),
    (reactions.assign_reaction_ids, reactions.ASSIGN_REACTION_IDS_SQL),
    (reactions.daily_accepted_likes, reactions.DAILY_ACCEPTED_LIKES_SQL),
    (reactions.weekly_trending_videos, reactions.WEEKLY_TRENDING_VIDEOS_SQL),
    (reactions.dedupe_like_requests, reactions.DEDUPE_LIKE_REQUESTS_SQL),
    (reactions.late_like_requests, reactions.LATE_LIKE_REQUESTS_SQL),
    (reactions.top_requested_videos, reactions.TOP_REQUESTED_VIDEOS_SQL),
    (reactions.client_request_mix, reactions.CLIENT_REQUEST_MIX_SQL),
    (reactions.client_acceptance, reactions.CLIENT_ACCEPTANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), base, sql)


def test_batch_laws(spark, odd, scratch):
    out = reactions.add_likes_batch(spark, odd, out_dir=scratch)
    rows = out.collect()
    assert len({r.seq for r in rows}) == len(rows)
    ok_pairs = [(r.user_id, r.video_id) for r in rows if r.outcome == "ok"]
    assert len(ok_pairs) == len(set(ok_pairs))
    videos_before = spark.read.parquet(os.path.join(odd, "videos.parquet"))
    videos_after = spark.read.parquet(os.path.join(scratch, "videos"))
    before = videos_before.agg(F.sum(F.coalesce("likes_count", F.lit(0)))).first()[0]
    after = videos_after.agg(F.sum(F.coalesce("likes_count", F.lit(0)))).first()[0]
    assert after - before == len(ok_pairs)
    likes_after = spark.read.parquet(os.path.join(scratch, "video_likes"))
    assert likes_after.count() == spark.read.parquet(os.path.join(odd, "video_likes.parquet")).count() + len(ok_pairs)
    assert likes_after.where(F.col("is_dislike").isNull()).count() == \
        spark.read.parquet(os.path.join(odd, "video_likes.parquet")).where(F.col("is_dislike").isNull()).count()
    # replaying the same requests against the written outputs accepts nothing
    replay = reactions.outcomes(spark.read.parquet(os.path.join(odd, "like_requests.parquet")), likes_after,
                                spark.read.parquet(os.path.join(odd, "users.parquet")), videos_after)
    assert replay.where(F.col("outcome") == "ok").count() == 0


def test_outcome_order_small(spark):
    requests = spark.createDataFrame(
        [(1, 1, 10, False), (1, 1, 10, False), (2, None, 10, None), (3, 9, 10, True), (4, 1, 99, None),
         (5, 1, 10, True), (6, 2, 10, None), (7, 2, 11, False), (8, 2, 10, False)],
        "seq long, user_id long, video_id long, is_dislike boolean")
    likes = spark.createDataFrame([(2, 11, False)], "user_id long, video_id long, is_dislike boolean")
    users = spark.createDataFrame([(1,), (2,)], "id long")
    videos = spark.createDataFrame([(10,), (11,)], "id long")
    got = {r.seq: r.outcome for r in reactions.outcomes(requests, likes, users, videos).collect()}
    assert got == {1: "ok", 2: "null_key", 3: "unknown_user", 4: "unknown_video", 5: "duplicate",
                   6: "ok", 7: "duplicate", 8: "duplicate"}


def test_late_requests_across_buckets(spark):
    import datetime as dt
    def t(m):
        return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=m)
    rows = [(1, t(10)), (2, t(5)), (3, t(20)), (9, t(15)), (10, t(21)), (17, t(1)), (18, t(30))]
    df = spark.createDataFrame(rows, "seq long, requested_at timestamp_ntz")
    got = {r.seq: r.lag_seconds for r in reactions.late_requests(df, bucket_width=4).collect()}
    assert got == {2: 300, 9: 300, 17: 1200}
