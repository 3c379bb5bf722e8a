"""Like counters corrected from removed reactions alone, against a full recount."""

import pytest
from pyspark.sql import functions as F

from relworks import schemas
from relworks.plans import cleanup
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_counters_equal_a_recount(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    got = cleanup.counters_after_account_cleanup(spark, base, out_dir=scratch + "/out")
    assert_same(got, base, cleanup.COUNTERS_AFTER_ACCOUNT_CLEANUP_SQL)
    left = spark.read.parquet(f"{scratch}/out/video_likes").groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
    videos = spark.read.parquet(f"{scratch}/out/videos")
    recount = videos.join(left, F.col("id") == F.col("video_id"), "left").select("id", F.coalesce("n", F.lit(0)))
    assert spark_rows(videos.select("id", "likes_count")) == spark_rows(recount)
    assert not got.where("deleted > 0").isEmpty()


def test_reactions_of_merged_deleted_and_unknown_users(spark, scratch):
    # Made-up accounts: 1 and 2 are one, 3 is deleted, 4 (deleted) is merged into 1 and so isn't; 99 is unknown.
    users = [(i, None, None, "u", email, "h", None, None, gone) for i, email, gone in ((1, "a@x", None), (2, " A@X", False), (3, "c@x", True), (4, "a@x", True), (5, "e@x", None))]
    channels = [(1, 5, "kept", None, None, None, None, None), (2, 3, "gone", None, None, None, None, None), (3, 4, "moved", None, None, None, None, None)]
    videos = [(i, i, "v", None, "u", 0, 0, 77, None, None, None, None) for i in (1, 2, 3)]
    likes = [(u, v, False) for u, v in ((1, 1), (2, 1), (4, 1), (3, 1), (99, 1), (2, 2), (2, 3), (5, 3))]
    for name, rows in (("users", users), ("channels", channels), ("videos", videos), ("video_likes", likes)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    got = cleanup.counters_after_account_cleanup(spark, scratch)
    assert spark_rows(got) == [(1, 5, 2, 1, 2), (3, 2, 0, 0, 2)]


def test_a_second_run_changes_nothing(spark, sf01, scratch):
    cleanup.counters_after_account_cleanup(spark, sf01, out_dir=scratch + "/first")
    for name in ("users", "channels"):
        spark.read.parquet(f"{scratch}/first/cleaned/{name}").where("fate = 'left'").drop("fate").write.parquet(f"{scratch}/{name}.parquet")
    for name in ("videos", "video_likes"):
        columns = spark.read.parquet(f"{sf01}/{name}.parquet").columns
        spark.read.parquet(f"{scratch}/first/{name}").select(*columns).write.parquet(f"{scratch}/{name}.parquet")
    again = cleanup.counters_after_account_cleanup(spark, scratch, out_dir=scratch + "/second")
    assert again.where("merged != 0 OR deleted != 0 OR likes_before != likes_count").isEmpty() and not again.isEmpty()
