"""Videos that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.operators.overlap import most_in_common
from relworks.sources.tables import read_tables


def liked_together(likes: DataFrame, videos: DataFrame, n: int = 10) -> DataFrame:
    """(video_id, rank, related_id, common): for each video the ``n`` others with the most users who
    like both; ties go to the smaller id."""
    liked = (likes.where("is_dislike IS NOT TRUE").select(F.col("video_id").alias("item"), F.col("user_id").alias("grp"))
                  .join(videos.select(F.col("id").alias("item")), "item", "left_semi"))
    return most_in_common(liked, n).select(F.col("item").alias("video_id"), "rank", F.col("other").alias("related_id"), "common")


def related_videos(spark: SparkSession, base: str) -> DataFrame:
    """For every video the ten others liked by most of the same users."""
    return liked_together(*read_tables(spark, base, "video_likes", "videos"))


RELATED_VIDEOS_SQL = """
WITH l AS (SELECT DISTINCT user_id, video_id FROM video_likes WHERE is_dislike IS NOT TRUE AND video_id IN (SELECT id FROM videos)),
p AS (SELECT a.video_id, b.video_id AS related_id, count(*) AS common FROM l a JOIN l b USING (user_id)
      WHERE a.video_id != b.video_id GROUP BY 1, 2)
SELECT video_id, (row_number() OVER w)::int, related_id, common FROM p
WINDOW w AS (PARTITION BY video_id ORDER BY common DESC, related_id) QUALIFY row_number() OVER w <= 10
"""
