"""Subscription feeds: videos from channels a user actively follows, newest first.

A user's ten newest candidates are among the ten newest videos of each channel they follow,
so every channel is cut to its own top ``limit`` before subscribers fan out to it. The fan-out
is then at most ``limit`` rows per subscription, however large a channel is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.operators.relational import ordered_positions, top_n_per_group
from relworks.sources.tables import read_tables


def newest_first() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("video_id").asc()]


def active_subscriptions(subs: DataFrame) -> DataFrame:
    """Distinct (user_id, channel_id) pairs whose is_unsubbed is false (NULL is not active)."""
    return subs.where(F.col("is_unsubbed") == F.lit(False)).select("user_id", "channel_id").distinct()


def channel_videos(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos of channels that exist, with the channel name; deleted rows are kept."""
    chans = channels.select(F.col("id").alias("channel_id"), "channel_name")
    vids = videos.select(F.col("id").alias("video_id"), "channel_id", "video_name", "created_at")
    return vids.join(chans, "channel_id")


def top_feed(subs: DataFrame, channels: DataFrame, videos: DataFrame, limit: int = 10) -> DataFrame:
    """Per user, the ``limit`` newest videos of actively subscribed, existing channels."""
    per_channel = top_n_per_group(channel_videos(channels, videos), ["channel_id"], newest_first(), limit,
                                  rank="_crank").drop("_crank")
    candidates = active_subscriptions(subs).join(per_channel, "channel_id")
    ranked = top_n_per_group(candidates, ["user_id"], newest_first(), limit)
    return ranked.select("user_id", "rank", "video_id", "video_name", "channel_name", "created_at")


def feed_for_user(subs: DataFrame, channels: DataFrame, videos: DataFrame, user_id: int) -> DataFrame:
    """Every video of the channels one user actively follows, numbered newest first."""
    mine = active_subscriptions(subs.where(F.col("user_id") == F.lit(user_id))).select("channel_id")
    candidates = channel_videos(channels, videos).join(mine, "channel_id", "left_semi")
    numbered = ordered_positions(candidates, newest_first(), "position")
    return numbered.select("position", "video_id", "video_name", "channel_name", "created_at")


def feed_size(subs: DataFrame, channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Per user: followed existing channels, candidate videos and the newest candidate time.

    Videos are summed per channel first, so the subscriber fan-out carries one row per
    subscription rather than one per (subscriber, video).
    """
    chans = channels.select(F.col("id").alias("channel_id")).distinct()
    per_channel = (videos.groupBy("channel_id")
                         .agg(F.count(F.lit(1)).alias("n_videos"), F.max("created_at").alias("newest")))
    follows = active_subscriptions(subs).join(chans, "channel_id", "left_semi")
    return (follows.join(per_channel, "channel_id", "left")
                   .groupBy("user_id")
                   .agg(F.count(F.lit(1)).alias("channels"),
                        F.coalesce(F.sum("n_videos"), F.lit(0)).cast("bigint").alias("videos"),
                        F.max("newest").alias("newest")))


def subscription_feed_top10(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """For every user, the ten newest videos from channels they actively subscribe to."""
    subs, channels, videos = read_tables(spark, base, "channel_subscriptions", "channels", "videos")
    return top_feed(subs, channels, videos, limit)


def subscription_feed_for_user(spark: SparkSession, base: str, user_id: int = 3) -> DataFrame:
    """All videos from channels one user actively subscribes to, newest first."""
    subs, channels, videos = read_tables(spark, base, "channel_subscriptions", "channels", "videos")
    return feed_for_user(subs, channels, videos, user_id)


def feed_sizes(spark: SparkSession, base: str) -> DataFrame:
    """How many videos each user's full feed holds, to size feed storage."""
    subs, channels, videos = read_tables(spark, base, "channel_subscriptions", "channels", "videos")
    return feed_size(subs, channels, videos)


SUBSCRIPTION_FEED_TOP10_SQL = """
WITH cand AS (
  SELECT s.user_id, v.id AS video_id, v.video_name, c.channel_name, v.created_at
  FROM channel_subscriptions s
  JOIN channels c ON c.id = s.channel_id
  JOIN videos v ON v.channel_id = c.id
  WHERE s.is_unsubbed = false),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, video_id) AS rank
  FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, video_id, video_name, channel_name, created_at
FROM ranked WHERE rank <= 10
"""

SUBSCRIPTION_FEED_FOR_USER_SQL = """
SELECT row_number() OVER (ORDER BY v.created_at DESC NULLS LAST, v.id) AS position,
       v.id AS video_id, v.video_name, c.channel_name, v.created_at
FROM videos v
JOIN channels c ON c.id = v.channel_id
WHERE v.channel_id IN (SELECT channel_id FROM channel_subscriptions WHERE user_id = 3 AND is_unsubbed = false)
"""

FEED_SIZES_SQL = """
WITH follows AS (
  SELECT DISTINCT s.user_id, s.channel_id FROM channel_subscriptions s
  WHERE s.is_unsubbed = false AND s.channel_id IN (SELECT id FROM channels))
SELECT f.user_id, count(DISTINCT f.channel_id) AS channels, count(v.id) AS videos, max(v.created_at) AS newest
FROM follows f LEFT JOIN videos v ON v.channel_id = f.channel_id
GROUP BY f.user_id
"""
