"""Comment threads: the top comment of every comment, its depth, and per-thread sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.operators.graph import walk_to_root
from relworks.sources.tables import read_table


def thread_roots(comments: DataFrame) -> DataFrame:
    """(comment_id, root_id, depth); a parent of NULL or 0 marks a top comment."""
    parent = F.when(F.col("parent_comment") != 0, F.col("parent_comment"))
    walked = walk_to_root(comments.select("id", parent.alias("parent")))
    return walked.select(F.col("id").alias("comment_id"), F.col("root").alias("root_id"), "depth")


def likes_by_thread(comments: DataFrame, reactions: DataFrame) -> DataFrame:
    """(comment_id, root_id, likes, dislikes, thread_likes, thread_dislikes) of every comment.

    The last two are sums over the thread; they and root_id are null where following the parents
    never reaches a top comment."""
    parent = F.when(F.col("parent_comment") != 0, F.col("parent_comment"))
    roots = walk_to_root(comments.select("id", parent.alias("parent")), allow_cycles=True)
    disliked = F.coalesce(F.col("is_dislike"), F.lit(False))
    counts = reactions.groupBy(F.col("comment_id").alias("id")).agg(
        F.count_if(~disliked).alias("likes"), F.count_if(disliked).alias("dislikes"))
    each = roots.join(counts, "id", "left").select(
        F.col("id").alias("comment_id"), F.col("root").alias("root_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("likes", "dislikes")])
    threads = each.where("root_id IS NOT NULL").groupBy("root_id").agg(
        F.sum("likes").alias("thread_likes"), F.sum("dislikes").alias("thread_dislikes"))
    return each.join(threads, "root_id", "left").select("comment_id", "root_id", "likes", "dislikes", "thread_likes", "thread_dislikes")


def comment_likes_report(spark: SparkSession, base: str) -> DataFrame:
    """Likes and dislikes of every comment and of its whole thread."""
    return likes_by_thread(read_table(spark, base, "video_comments"), read_table(spark, base, "comment_likes"))


def comment_thread_roots(spark: SparkSession, base: str) -> DataFrame:
    """For every comment, the top comment of its thread and its depth."""
    return thread_roots(read_table(spark, base, "video_comments"))


def comment_thread_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Size, depth and deleted count of every thread, keyed by its top comment."""
    comments = read_table(spark, base, "video_comments")
    roots = thread_roots(comments)
    members = roots.join(comments.select(F.col("id").alias("comment_id"), "is_deleted"), "comment_id")
    per_root = (members.where(F.col("root_id").isNotNull())
                       .groupBy("root_id")
                       .agg(F.count(F.lit(1)).alias("comments"),
                            F.max("depth").alias("max_depth"),
                            F.count(F.when(F.col("is_deleted") == F.lit(True), 1)).alias("deleted")))
    tops = comments.where(F.col("parent_comment").isNull() | (F.col("parent_comment") == 0)).select(
        F.col("id").alias("root_id"), "video_id")
    return tops.join(per_root, "root_id").select("root_id", "video_id", "comments", "max_depth", "deleted")


def video_discussions(spark: SparkSession, base: str) -> DataFrame:
    """Per video with comments: comments, threads (top comments), replies and the depth of
    its deepest reply chain, counting only chains that reach a top comment."""
    comments = read_table(spark, base, "video_comments")
    roots = thread_roots(comments)
    tagged = comments.select(F.col("id").alias("comment_id"), "video_id").join(roots, "comment_id")
    return tagged.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("depth") == 0, 1)).alias("threads"),
        F.count(F.when(F.col("depth") > 0, 1)).alias("replies"),
        F.coalesce(F.max(F.when(F.col("root_id").isNotNull(), F.col("depth"))), F.lit(0)).alias("max_depth"))


DANGLING_COMMENT_PARENTS_SQL = """
SELECT id AS comment_id, parent_comment FROM video_comments
WHERE parent_comment IS NOT NULL AND parent_comment <> 0
  AND parent_comment NOT IN (SELECT id FROM video_comments)
"""


def dangling_comment_parents(spark: SparkSession, base: str) -> DataFrame:
    """Comments whose parent pointer names a comment that does not exist."""
    comments = read_table(spark, base, "video_comments")
    ids = comments.select(F.col("id").alias("parent_comment"))
    return (comments.where(F.col("parent_comment").isNotNull() & (F.col("parent_comment") != 0))
                    .join(ids, "parent_comment", "left_anti")
                    .select(F.col("id").alias("comment_id"), "parent_comment"))
