from relworks.plans import feeds
from tests.oracle import assert_same


def test_top10_matches_sql(spark, sf01):
    df = feeds.subscription_feed_top10(spark, sf01)
    assert df.columns == ["user_id", "rank", "video_id", "video_name", "channel_name", "created_at"]
    assert dict(df.dtypes)["rank"] == "int"
    assert_same(df, sf01, feeds.SUBSCRIPTION_FEED_TOP10_SQL)


def test_feed_for_user_matches_sql(spark, sf01):
    assert_same(feeds.subscription_feed_for_user(spark, sf01, user_id=3), sf01,
                feeds.SUBSCRIPTION_FEED_FOR_USER_SQL)


def test_feed_sizes_matches_sql(spark, sf01):
    assert_same(feeds.feed_sizes(spark, sf01), sf01, feeds.FEED_SIZES_SQL)


def test_top_feed_hot_channel_and_ties(spark):
    # channel 1 has many videos (one with no time), channel 2 is unknown, user 9 lapsed
    subs = spark.createDataFrame(
        [(1, 1, False), (1, 2, False), (2, 1, None), (9, 1, True), (1, 1, False)],
        "user_id long, channel_id long, is_unsubbed boolean")
    channels = spark.createDataFrame([(1, "one")], "id long, channel_name string")
    videos = spark.createDataFrame(
        [(i, 1, f"v{i}", None if i == 5 else F_ts(i)) for i in range(1, 40)] + [(100, 2, "x", F_ts(99))],
        "id long, channel_id long, video_name string, created_at timestamp_ntz")
    got = feeds.top_feed(subs, channels, videos, limit=3).orderBy("rank").collect()
    assert [(r.user_id, r.rank, r.video_id) for r in got] == [(1, 1, 39), (1, 2, 38), (1, 3, 37)]


def F_ts(i):
    import datetime as dt
    return dt.datetime(2020, 1, 1) + dt.timedelta(hours=i)
