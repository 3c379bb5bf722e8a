"""Channel recommendations from reaction history.

A user's affinity for a channel is the number of its videos the user liked minus those the
user disliked. Channels the user already subscribes to (actively or not) or owns are not
recommended; the best ``n`` positive affinities per user are. Affinities are one
aggregation over the reactions joined to their video's channel (no pairs of users or
channels are generated), so the work grows with the reactions, not with users x channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.operators.relational import top_n_per_group
from relworks.sources.tables import read_tables


def channel_affinity(likes: DataFrame, videos: DataFrame) -> DataFrame:
    """(user_id, channel_id, score): likes minus dislikes given to the channel's videos."""
    disliked = F.coalesce(F.col("is_dislike"), F.lit(False))
    scored = likes.select("user_id", "video_id", F.when(disliked, -1).otherwise(1).alias("s"))
    return (scored.join(videos.select(F.col("id").alias("video_id"), "channel_id"), "video_id")
                     .groupBy("user_id", "channel_id").agg(F.sum("s").cast("bigint").alias("score")))


def recommend_channels(subs: DataFrame, likes: DataFrame, videos: DataFrame, channels: DataFrame,
                       n: int = 10) -> DataFrame:
    """(user_id, rank, channel_id, score): top ``n`` unsubscribed existing channels per user."""
    known = subs.select("user_id", "channel_id")
    owned = channels.select("user_id", F.col("id").alias("channel_id"))
    candidates = (channel_affinity(likes, videos)
                  .where(F.col("score") > 0)
                  .join(channels.select(F.col("id").alias("channel_id")), "channel_id", "left_semi")
                  .join(known, ["user_id", "channel_id"], "left_anti")
                  .join(owned, ["user_id", "channel_id"], "left_anti"))
    ranked = top_n_per_group(candidates, ["user_id"], [F.col("score").desc(), F.col("channel_id").asc()], n)
    return ranked.select("user_id", "rank", "channel_id", "score")


def subscription_recommendations(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Up to ``n`` channels per user to subscribe to, from the user's reactions."""
    subs, likes, videos, channels = read_tables(spark, base, "channel_subscriptions", "video_likes", "videos",
                                                "channels")
    return recommend_channels(subs, likes, videos, channels, n)


SUBSCRIPTION_RECOMMENDATIONS_SQL = """
WITH a AS (SELECT l.user_id, v.channel_id,
                  sum(CASE WHEN l.is_dislike IS TRUE THEN -1 ELSE 1 END) AS score
           FROM video_likes l JOIN videos v ON v.id = l.video_id GROUP BY 1, 2),
c AS (SELECT a.* FROM a WHERE score > 0 AND channel_id IN (SELECT id FROM channels)
        AND NOT EXISTS (SELECT 1 FROM channel_subscriptions s WHERE s.user_id = a.user_id AND s.channel_id = a.channel_id)
        AND NOT EXISTS (SELECT 1 FROM channels o WHERE o.user_id = a.user_id AND o.id = a.channel_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, channel_id) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, channel_id, CAST(score AS BIGINT) AS score FROM r WHERE rank <= 10
"""
