"""Catalogue and engagement reports over channels, videos, reactions and categories.

Fact tables (reactions, comments, subscriptions) are aggregated to one row per video,
channel or user before any join, so hot keys collapse in map-side partial aggregation and
every join after that is one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.operators.aggregates import log_product, product_exact
from relworks.operators.relational import in_list_with_position, ordered_positions, top_n, zeros_last
from relworks.sources.tables import read_table, read_tables



def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def reactions_per_video(likes: DataFrame) -> DataFrame:
    """(video_id, likes, dislikes): a like is any reaction whose is_dislike is not true."""
    disliked = F.coalesce(F.col("is_dislike"), F.lit(False))
    return likes.groupBy("video_id").agg(_count_if(~disliked).alias("likes"), _count_if(disliked).alias("dislikes"))


def engagement(channels: DataFrame, videos: DataFrame, likes: DataFrame, comments: DataFrame,
               subs: DataFrame) -> DataFrame:
    """Per channel: videos, views, likes, dislikes, comments and active subscribers."""
    per_video = (videos.select(F.col("id").alias("video_id"), "channel_id", "viewcount")
                       .join(reactions_per_video(likes), "video_id", "left")
                       .join(comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("comments")), "video_id", "left"))
    per_channel = per_video.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("viewcount").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("dislikes").alias("dislikes"),
        F.sum("comments").alias("comments"))
    subscribers = (subs.where(F.col("is_unsubbed") == F.lit(False))
                       .groupBy("channel_id").agg(F.count(F.lit(1)).alias("subscribers")))
    out = (channels.select(F.col("id").alias("channel_id"), "channel_name")
                   .join(per_channel, "channel_id", "left")
                   .join(subscribers, "channel_id", "left"))
    counts = ["videos", "views", "likes", "dislikes", "comments", "subscribers"]
    return out.select("channel_id", "channel_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def channel_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per-channel engagement report; deleted channels and videos are counted."""
    return engagement(*read_tables(spark, base, "channels", "videos", "video_likes", "video_comments",
                                   "channel_subscriptions"))


def subscriber_counts(spark: SparkSession, base: str) -> DataFrame:
    """Active and lapsed subscribers per channel and the unsubscribe rate."""
    subs = read_table(spark, base, "channel_subscriptions")
    counts = subs.groupBy("channel_id").agg(
        _count_if(F.col("is_unsubbed") == F.lit(False)).alias("active"),
        _count_if(F.col("is_unsubbed") == F.lit(True)).alias("lapsed"))
    total = F.col("active") + F.col("lapsed")
    return counts.withColumn("unsub_rate", F.when(total > 0, F.col("lapsed") / total).cast("double"))


def videos_with_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each category assignment of a known video to a known category, with names."""
    rel, videos, cats = read_tables(spark, base, "video_categories_relations", "videos", "video_categories")
    return (rel.join(videos.select(F.col("id").alias("video_id"), "video_name"), "video_id")
               .join(cats.select(F.col("id").alias("category_id"), "category_name"), "category_id")
               .select("video_id", "video_name", "category_id", "category_name"))


def category_video_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct known videos and their total views per category (every category listed)."""
    cats, rel, videos = read_tables(spark, base, "video_categories", "video_categories_relations", "videos")
    known = (rel.select("category_id", "video_id").distinct()
                .join(videos.select(F.col("id").alias("video_id"), "viewcount"), "video_id"))
    per_cat = known.groupBy("category_id").agg(F.count(F.lit(1)).alias("videos"), F.sum("viewcount").alias("views"))
    return (cats.select(F.col("id").alias("category_id"), "category_name")
                .join(per_cat, "category_id", "left")
                .select("category_id", "category_name",
                        F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
                        F.coalesce("views", F.lit(0)).cast("bigint").alias("views")))


def referenced_categories(spark: SparkSession, base: str) -> DataFrame:
    """Categories that relations still reference (restricted from delete or re-key)."""
    cats, rel = read_tables(spark, base, "video_categories", "video_categories_relations")
    refs = rel.groupBy("category_id").agg(F.count(F.lit(1)).alias("relations"))
    return (cats.select(F.col("id").alias("category_id"), "category_name")
                .join(refs, "category_id")
                .select("category_id", "category_name", "relations"))


def activity(users: DataFrame, likes: DataFrame, comments: DataFrame, subs: DataFrame,
             messages: DataFrame) -> DataFrame:
    """Per user: reactions, comments, active subscriptions, messages sent and received.

    All five sources are projected to (user_id, one-hot counts), unioned and summed in one
    aggregation, so there is a single shuffle of partial sums instead of five joins.
    """
    names = ["reactions", "comments", "subscriptions", "sent", "received"]

    def tagged(df: DataFrame, user_col: str, which: str) -> DataFrame:
        return df.select(F.col(user_col).alias("user_id"),
                         *[F.lit(1 if n == which else 0).alias(n) for n in names])

    events = (tagged(likes, "user_id", "reactions")
              .unionByName(tagged(comments, "user_id", "comments"))
              .unionByName(tagged(subs.where(F.col("is_unsubbed") == F.lit(False)), "user_id", "subscriptions"))
              .unionByName(tagged(messages, "from_user_id", "sent"))
              .unionByName(tagged(messages, "to_user_id", "received")))
    totals = events.groupBy("user_id").agg(*[F.sum(n).alias(n) for n in names])
    return (users.select(F.col("id").alias("user_id"))
                 .join(totals, "user_id", "left")
                 .select("user_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]))


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-user activity across the site."""
    return activity(*read_tables(spark, base, "users", "video_likes", "video_comments", "channel_subscriptions",
                                 "messages"))


def most_subscribed_channel_videos(spark: SparkSession, base: str) -> DataFrame:
    """All videos of the channel with the most active subscribers (lowest id on ties)."""
    subs, videos = read_tables(spark, base, "channel_subscriptions", "videos")
    active = (subs.where(F.col("is_unsubbed") == F.lit(False))
                  .groupBy("channel_id").agg(F.count(F.lit(1)).alias("n")))
    best = top_n(active, [F.col("n").desc(), F.col("channel_id").asc()], 1).select("channel_id")
    return (videos.join(best, "channel_id", "left_semi")
                  .select("channel_id", F.col("id").alias("video_id"), "video_name", "viewcount"))


def channels_with_viral_video(spark: SparkSession, base: str, min_views: int = 1_000_000) -> DataFrame:
    """Channels whose most viewed video has at least ``min_views`` views."""
    videos = read_table(spark, base, "videos")
    return (videos.groupBy("channel_id")
                  .agg(F.max("viewcount").alias("max_views"), F.count(F.lit(1)).alias("videos"))
                  .where(F.col("max_views") >= min_views))


def video_stats(spark: SparkSession, base: str) -> DataFrame:
    """Name, views, stored like counter and comment count of videos that have comments."""
    videos, comments = read_tables(spark, base, "videos", "video_comments")
    per_video = comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("comment_count"))
    return (videos.select(F.col("id").alias("video_id"), "video_name", "viewcount", "likes_count")
                  .join(per_video, "video_id"))


def latest_videos(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` most recently created videos, deleted ones included."""
    videos = read_table(spark, base, "videos").select(F.col("id").alias("video_id"), "video_name", "created_at")
    head = top_n(videos, [F.col("created_at").desc_nulls_last(), F.col("video_id").asc()], n)
    return head.select("position", "video_id", "video_name", "created_at")


def sort_by_list(spark: SparkSession, base: str, ids: Sequence[int] = (5, 1, 2)) -> DataFrame:
    """Videos whose id is in ``ids``, positioned by the id's place in the list."""
    videos = read_table(spark, base, "videos").select(F.col("id").alias("video_id"), "video_name")
    return in_list_with_position(videos, "video_id", list(ids)).select("position", "video_id", "video_name")


def sort_zeros_last(spark: SparkSession, base: str) -> DataFrame:
    """All videos by stored like counter ascending, zeros after every other value, NULL first."""
    videos = read_table(spark, base, "videos").select(F.col("id").alias("video_id"), "likes_count")
    numbered = ordered_positions(videos, [*zeros_last("likes_count"), F.col("video_id").asc()])
    return numbered.select("position", "video_id", "likes_count")


def column_product(spark: SparkSession, base: str) -> DataFrame:
    """Exact product of the stored like counters of each channel's videos (NULL counts as 1)."""
    videos = read_table(spark, base, "videos")
    return videos.groupBy("channel_id").agg(product_exact(F.coalesce("likes_count", F.lit(1))).alias("product"))


def column_product_log(spark: SparkSession, base: str) -> DataFrame:
    """Per-channel product by exponent of summed logarithms; zeros and negatives drop out."""
    videos = read_table(spark, base, "videos")
    return videos.groupBy("channel_id").agg(log_product(F.coalesce("likes_count", F.lit(1))).alias("product"))


def approx_distinct_likers_per_channel(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reacting users per channel.

    One HLL sketch per video (built with partial aggregation, so a hot video never lands
    whole in one task), joined one-to-one to its channel and merged per channel.
    """
    likes, videos = read_tables(spark, base, "video_likes", "videos")
    per_video = likes.groupBy("video_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    per_channel = (per_video.join(videos.select(F.col("id").alias("video_id"), "channel_id"), "video_id")
                            .groupBy("channel_id").agg(F.hll_union_agg("sketch").alias("sketch")))
    return per_channel.select("channel_id", F.hll_sketch_estimate("sketch").cast("bigint").alias("likers"))


def approx_viewcount_percentiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of view counts per category."""
    rel, videos = read_tables(spark, base, "video_categories_relations", "videos")
    known = (rel.select("category_id", "video_id").distinct()
                .join(videos.select(F.col("id").alias("video_id"), "viewcount"), "video_id"))
    q = F.percentile_approx("viewcount", [0.5, 0.9, 0.99], accuracy)
    agg = known.groupBy("category_id").agg(F.count(F.lit(1)).alias("videos"), q.alias("q"))
    return agg.select("category_id", "videos", *[F.col("q")[i].cast("bigint").alias(n)
                                                  for i, n in enumerate(["p50", "p90", "p99"])])


def channel_growth_weekly(spark: SparkSession, base: str) -> DataFrame:
    """New subscriptions and unsubscriptions per channel per ISO week (named by its Monday).

    A subscription counts as new in the week of its created_at; an unsubscription counts
    in the week of unsubbed_at when is_unsubbed is true (active rows may carry a stale
    unsubbed_at, which is ignored). Both event kinds are one union and one aggregation.
    """
    subs = read_table(spark, base, "channel_subscriptions")
    joined = subs.where(F.col("created_at").isNotNull()).select(
        "channel_id", F.date_trunc("week", "created_at").cast("date").alias("week_start"),
        F.lit(1).alias("subscribed"), F.lit(0).alias("unsubscribed"))
    left = subs.where((F.col("is_unsubbed") == F.lit(True)) & F.col("unsubbed_at").isNotNull()).select(
        "channel_id", F.date_trunc("week", "unsubbed_at").cast("date").alias("week_start"),
        F.lit(0).alias("subscribed"), F.lit(1).alias("unsubscribed"))
    return (joined.unionByName(left).groupBy("channel_id", "week_start")
                  .agg(F.sum("subscribed").cast("bigint").alias("subscribed"),
                       F.sum("unsubscribed").cast("bigint").alias("unsubscribed"))
                  .withColumn("net", F.col("subscribed") - F.col("unsubscribed")))


def category_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per category: known videos, their views, likes, dislikes and comments.

    Reactions and comments are summed per video first; the bridge then spreads each video's
    totals to its categories (one row per video and category)."""
    cats, rel, videos, likes, comments = read_tables(spark, base, "video_categories", "video_categories_relations",
                                                     "videos", "video_likes", "video_comments")
    per_video = (videos.select(F.col("id").alias("video_id"), "viewcount")
                       .join(reactions_per_video(likes), "video_id", "left")
                       .join(comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("comments")), "video_id", "left"))
    per_cat = (rel.select("category_id", "video_id").distinct().join(per_video, "video_id")
                  .groupBy("category_id").agg(F.count(F.lit(1)).alias("videos"), F.sum("viewcount").alias("views"),
                                              F.sum("likes").alias("likes"), F.sum("dislikes").alias("dislikes"),
                                              F.sum("comments").alias("comments")))
    counts = ["videos", "views", "likes", "dislikes", "comments"]
    return (cats.select(F.col("id").alias("category_id"), "category_name")
                .join(per_cat, "category_id", "left")
                .select("category_id", "category_name",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def channel_watch_time(spark: SparkSession, base: str) -> DataFrame:
    """Per channel of videos: videos, total length in seconds, views, and the view-weighted
    mean length (a proxy for watch time per view), to size hosting and delivery costs.

    Products of views and lengths are summed as 38-digit decimals, so heavy-tailed view
    counts cannot overflow; the weighted mean is NULL when the channel has no views."""
    videos = read_table(spark, base, "videos")
    weighted = F.sum(F.col("viewcount").cast("decimal(38,0)") * F.col("video_length").cast("decimal(38,0)"))
    agg = videos.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("video_length").cast("bigint").alias("total_length"),
        F.sum("viewcount").cast("bigint").alias("views"),
        weighted.alias("_weighted"))
    return agg.select("channel_id", "videos", "total_length", "views",
                      F.when(F.col("views") > 0, F.col("_weighted").cast("double") / F.col("views").cast("double"))
                       .alias("weighted_length"))


CHANNEL_ENGAGEMENT_SQL = """
SELECT c.id AS channel_id, c.channel_name,
  (SELECT count(*) FROM videos v WHERE v.channel_id = c.id) AS videos,
  (SELECT coalesce(sum(viewcount), 0) FROM videos v WHERE v.channel_id = c.id)::BIGINT AS views,
  (SELECT count(*) FROM video_likes l JOIN videos v ON v.id = l.video_id
    WHERE v.channel_id = c.id AND l.is_dislike IS NOT TRUE) AS likes,
  (SELECT count(*) FROM video_likes l JOIN videos v ON v.id = l.video_id
    WHERE v.channel_id = c.id AND l.is_dislike IS TRUE) AS dislikes,
  (SELECT count(*) FROM video_comments m JOIN videos v ON v.id = m.video_id WHERE v.channel_id = c.id) AS comments,
  (SELECT count(*) FROM channel_subscriptions s WHERE s.channel_id = c.id AND s.is_unsubbed = false) AS subscribers
FROM channels c
"""

SUBSCRIBER_COUNTS_SQL = """
SELECT channel_id, count(*) FILTER (WHERE is_unsubbed = false) AS active,
       count(*) FILTER (WHERE is_unsubbed = true) AS lapsed,
       CASE WHEN count(*) FILTER (WHERE is_unsubbed IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_unsubbed = true))::DOUBLE
                 / count(*) FILTER (WHERE is_unsubbed IS NOT NULL) END AS unsub_rate
FROM channel_subscriptions GROUP BY channel_id
"""

VIDEOS_WITH_CATEGORIES_SQL = """
SELECT r.video_id, v.video_name, r.category_id, c.category_name
FROM video_categories_relations r JOIN videos v ON v.id = r.video_id JOIN video_categories c ON c.id = r.category_id
"""

CATEGORY_VIDEO_COUNTS_SQL = """
WITH known AS (SELECT DISTINCT r.category_id, v.id, v.viewcount
               FROM video_categories_relations r JOIN videos v ON v.id = r.video_id)
SELECT c.id AS category_id, c.category_name, count(k.id) AS videos, coalesce(sum(k.viewcount), 0)::BIGINT AS views
FROM video_categories c LEFT JOIN known k ON k.category_id = c.id
GROUP BY c.id, c.category_name
"""

REFERENCED_CATEGORIES_SQL = """
SELECT c.id AS category_id, c.category_name, count(*) AS relations
FROM video_categories c JOIN video_categories_relations r ON r.category_id = c.id
GROUP BY c.id, c.category_name
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id AS user_id,
  (SELECT count(*) FROM video_likes x WHERE x.user_id = u.id) AS reactions,
  (SELECT count(*) FROM video_comments x WHERE x.user_id = u.id) AS comments,
  (SELECT count(*) FROM channel_subscriptions x WHERE x.user_id = u.id AND x.is_unsubbed = false) AS subscriptions,
  (SELECT count(*) FROM messages x WHERE x.from_user_id = u.id) AS sent,
  (SELECT count(*) FROM messages x WHERE x.to_user_id = u.id) AS received
FROM users u
"""

MOST_SUBSCRIBED_CHANNEL_VIDEOS_SQL = """
WITH top AS (SELECT channel_id FROM channel_subscriptions WHERE is_unsubbed = false
             GROUP BY channel_id ORDER BY count(*) DESC, channel_id LIMIT 1)
SELECT v.channel_id, v.id AS video_id, v.video_name, v.viewcount FROM videos v JOIN top t ON t.channel_id = v.channel_id
"""

CHANNELS_WITH_VIRAL_VIDEO_SQL = """
SELECT channel_id, max(viewcount) AS max_views, count(*) AS videos FROM videos
GROUP BY channel_id HAVING max(viewcount) >= 1000000
"""

VIDEO_STATS_SQL = """
SELECT v.id AS video_id, v.video_name, v.viewcount, v.likes_count, count(*) AS comment_count
FROM videos v JOIN video_comments c ON c.video_id = v.id
GROUP BY v.id, v.video_name, v.viewcount, v.likes_count
"""

LATEST_VIDEOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position,
       id AS video_id, video_name, created_at
FROM videos ORDER BY created_at DESC NULLS LAST, id LIMIT 100
"""

SORT_BY_LIST_SQL = """
SELECT CAST(list_position([5, 1, 2], id) AS INTEGER) AS position, id AS video_id, video_name
FROM videos WHERE id IN (5, 1, 2)
"""

SORT_ZEROS_LAST_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN likes_count IS NULL THEN 0 WHEN likes_count = 0 THEN 2 ELSE 1 END,
                          likes_count, id) AS position,
       id AS video_id, likes_count
FROM videos
"""

COLUMN_PRODUCT_SQL = """
SELECT channel_id,
       CASE WHEN bool_or(coalesce(likes_count, 1) = 0) THEN 0.0
            ELSE product(coalesce(likes_count, 1)::DOUBLE) END AS product
FROM videos GROUP BY channel_id
"""

COLUMN_PRODUCT_LOG_SQL = """
SELECT channel_id,
       round(exp(sum(ln(coalesce(likes_count, 1)::DOUBLE)) FILTER (WHERE coalesce(likes_count, 1) > 0))) AS product
FROM videos GROUP BY channel_id
"""

CHANNEL_GROWTH_WEEKLY_SQL = """
WITH e AS (
  SELECT channel_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start, 1 AS s, 0 AS u
  FROM channel_subscriptions WHERE created_at IS NOT NULL
  UNION ALL
  SELECT channel_id, CAST(date_trunc('week', unsubbed_at) AS DATE), 0, 1
  FROM channel_subscriptions WHERE is_unsubbed AND unsubbed_at IS NOT NULL)
SELECT channel_id, week_start, sum(s)::BIGINT AS subscribed, sum(u)::BIGINT AS unsubscribed,
       (sum(s) - sum(u))::BIGINT AS net
FROM e GROUP BY 1, 2
"""

CATEGORY_ENGAGEMENT_SQL = """
WITH k AS (SELECT DISTINCT r.category_id, v.id, v.viewcount
           FROM video_categories_relations r JOIN videos v ON v.id = r.video_id)
SELECT c.id AS category_id, c.category_name, count(k.id) AS videos, coalesce(sum(k.viewcount), 0)::BIGINT AS views,
  coalesce(sum((SELECT count(*) FROM video_likes l WHERE l.video_id = k.id AND l.is_dislike IS NOT TRUE)), 0)::BIGINT
    AS likes,
  coalesce(sum((SELECT count(*) FROM video_likes l WHERE l.video_id = k.id AND l.is_dislike IS TRUE)), 0)::BIGINT
    AS dislikes,
  coalesce(sum((SELECT count(*) FROM video_comments m WHERE m.video_id = k.id)), 0)::BIGINT AS comments
FROM video_categories c LEFT JOIN k ON k.category_id = c.id
GROUP BY c.id, c.category_name
"""

CHANNEL_WATCH_TIME_SQL = """
SELECT channel_id, count(*) AS videos, sum(video_length)::BIGINT AS total_length, sum(viewcount)::BIGINT AS views,
       CASE WHEN sum(viewcount) > 0
            THEN (sum(viewcount::HUGEINT * video_length::HUGEINT)::DOUBLE / sum(viewcount)::DOUBLE) END
         AS weighted_length
FROM videos GROUP BY channel_id
"""
