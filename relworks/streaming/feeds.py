"""Subscription feeds kept current while new videos stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks import schemas
from relworks.operators.relational import top_n_per_group
from relworks.plans.feeds import active_subscriptions, channel_videos, newest_first
from relworks.session import run_dir
from relworks.sources.sinks import read_back
from relworks.sources.tables import read_table
from relworks.streaming.common import current_rows, latest_per_key, publish, run_available, stored_rows, stream_table

FEED_COLUMNS = ["user_id", "rank", "video_id", "video_name", "channel_name", "created_at"]
HEAD_SCHEMA = schemas.struct_of(("channel_id", schemas.L), ("video_id", schemas.L), ("video_name", schemas.S), ("channel_name", schemas.S),
                                ("created_at", schemas.TS))


def subscription_feed_stream(spark: SparkSession, base: str, limit: int = 10, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every user's ``limit``-video feed current as videos arrive.

    A user's feed is the ``limit`` newest videos among the heads (``limit`` newest videos)
    of the channels they follow, so the only state kept is every channel's head, a table of
    at most ``limit`` rows per channel. A micro-batch writes the heads of the channels that have new
    videos, from the earlier ones and these videos. Only channels whose head changed fan out: their active
    subscribers' feeds are rebuilt from the current heads of all channels they follow and
    published to the micro-batch's own folder. Everything runs as DataFrame operations in
    ``foreachBatch``; a retried micro-batch rewrites its own folders from the same earlier
    ones, so it neither loses nor repeats anything. A user's feed is the newest
    one published.
    """
    out_dir = out_dir or run_dir(spark, "subscription_feed_stream")
    subs = active_subscriptions(read_table(spark, base, "channel_subscriptions"))
    channels = read_table(spark, base, "channels")
    heads_at, feed_at = f"{out_dir}/channel_heads", f"{out_dir}/feed"

    def advance(new_videos: DataFrame, batch_id: int) -> None:
        fresh = channel_videos(channels, new_videos).select(*HEAD_SCHEMA.fieldNames())
        previous = stored_rows(spark, heads_at, batch_id - 1, HEAD_SCHEMA)
        pool = fresh
        if previous is not None:
            touched = previous.join(fresh.select("channel_id").distinct(), "channel_id", "left_semi")
            pool = fresh.unionByName(latest_per_key(touched, ["channel_id"]).drop("batch_id"))
        heads = (top_n_per_group(pool.dropDuplicates(["video_id"]), ["channel_id"], newest_first(), limit,
                                 rank="_rank").select(*HEAD_SCHEMA.fieldNames()))
        publish(heads, heads_at, batch_id, ["channel_id"])
        changed = read_back(spark, f"{heads_at}/changed/batch_id={batch_id}", HEAD_SCHEMA)
        entered = changed.join(fresh.select("video_id"), "video_id", "left_semi").select("channel_id").distinct()
        current = current_rows(spark, heads_at, ["channel_id"], batch_id).select(*HEAD_SCHEMA.fieldNames())
        users = subs.join(entered, "channel_id", "left_semi").select("user_id").distinct()
        candidates = subs.join(users, "user_id", "left_semi").join(current, "channel_id")
        feeds = top_n_per_group(candidates, ["user_id"], newest_first(), limit)
        publish(feeds.select(*FEED_COLUMNS), feed_at, batch_id, ["user_id"])

    videos = stream_table(spark, base, "videos", max_files_per_trigger)
    run_available(videos.writeStream.foreachBatch(advance), f"{out_dir}/_checkpoint")
    return current_rows(spark, feed_at, ["user_id"]).select(*FEED_COLUMNS)
