"""Maintenance jobs that change tables: backfills, normalisation, row moves, cascades,
re-keying, counter rebuilds and merges. Each reads one snapshot and writes new ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from relworks import schemas
from relworks.functions.dates import DEFAULT_AS_OF, ntz
from relworks.functions.text import text_key
from relworks.operators.changes import (Reference, assign_and_touch, backfill, cascade_delete, rekey, upsert,
                                        validate_mapping)
from relworks.session import run_dir
from relworks.sources.sinks import append_archive, read_back, read_if_exists, run_concurrently, write_snapshot
from relworks.sources.tables import read_table, read_tables


def backfill_timestamps(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, only_null: bool = False,
                        out_dir: str | None = None) -> DataFrame:
    """Set users.created_at and updated_at to ``as_of`` (everywhere, or only where NULL);
    the new snapshot is written to a new location and returned as written."""
    out_dir = out_dir or run_dir(spark, "backfill_timestamps")
    users = read_table(spark, base, "users")
    write_snapshot(backfill(users, ["created_at", "updated_at"], ntz(as_of), only_null), f"{out_dir}/users",
                   schemas.USERS)
    return read_back(spark, f"{out_dir}/users", schemas.USERS)


def normalize_emails(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Trim and lower-case emails; only rows that really change get updated_at = as_of."""
    out_dir = out_dir or run_dir(spark, "normalize_emails")
    users = read_table(spark, base, "users")
    touched = assign_and_touch(users, {"email": text_key("email")}, ntz(as_of))
    write_snapshot(touched, f"{out_dir}/users", schemas.USERS)
    return touched.select("id", "email", "updated_at", F.coalesce("changed", F.lit(False)).alias("changed"))


def move_deleted_users(spark: SparkSession, base: str, archive: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Move users flagged deleted from the live table into an archive table.

    Both outputs come from one read of the users snapshot. If a moved id is already in the
    archive the job fails before writing anything. Returns (id, location) per input row.
    """
    out_dir = out_dir or run_dir(spark, "move_deleted_users")
    archive = archive or f"{out_dir}/users_archive"
    users = read_table(spark, base, "users").checkpoint(eager=True)
    moving = F.coalesce(F.col("is_deleted"), F.lit(False))
    moved, live = users.where(moving), users.where(~moving)
    existing = read_if_exists(spark, archive, schemas.USERS)
    if existing is not None and not moved.join(existing.select("id"), "id", "left_semi").isEmpty():
        raise ValueError("a moved user id is already in the archive")
    write_snapshot(live, f"{out_dir}/users", schemas.USERS)
    append_archive(moved, archive)
    return users.select("id", F.when(moving, "archive").otherwise("live").alias("location"))


# The cascading references of the video model (every one deletes and updates its children).
MODEL_REFERENCES = [
    Reference("user_data", "user_id", "users"),
    Reference("channels", "user_id", "users"),
    Reference("videos", "channel_id", "channels"),
    Reference("video_likes", "user_id", "users"),
    Reference("video_likes", "video_id", "videos"),
    Reference("video_comments", "user_id", "users"),
    Reference("video_comments", "video_id", "videos"),
    Reference("channel_subscriptions", "user_id", "users"),
    Reference("channel_subscriptions", "channel_id", "channels"),
    Reference("video_categories_relations", "video_id", "videos"),
    Reference("video_categories_relations", "category_id", "video_categories"),
]


def delete_with_dependents(spark: SparkSession, base: str, names: Sequence[str], refs: Sequence[Reference],
                           conditions: dict[str, Column], out_dir: str) -> DataFrame:
    """Delete the rows where their table's condition holds, and all that depends on them.

    Each table is written once, to ``{out_dir}/{name}``, partitioned by the ``fate`` of its rows: the
    surviving table is the partition ``fate=left``, the others keep what was removed. Returns
    (table_name, rows_before, flagged, cascaded, rows_left), one row per table.
    """
    def keep(name: str, df: DataFrame) -> DataFrame:
        return read_back(spark, write_snapshot(df, f"{out_dir}/{name}", partition_by=["fate"]), df.schema)

    marked = cascade_delete({name: read_table(spark, base, name) for name in names}, refs, conditions, keep)
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
                     *[F.count_if(F.col("fate") == fate).alias(c) for fate, c in (("flagged", "flagged"), ("cascaded", "cascaded"), ("left", "rows_left"))])
              for name, df in marked.items()]
    return reduce(DataFrame.unionByName, counts)


def cascade_delete_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Delete users flagged deleted and everything that depends on them; write the surviving
    tables to new locations and report rows before and after per table."""
    return delete_with_dependents(spark, base, schemas.VIDEO_MODEL, MODEL_REFERENCES, {"users": F.col("is_deleted")},
                                  out_dir or run_dir(spark, "cascade_delete_users")).select("table_name", "rows_before", "rows_left")


def purge_deleted_content(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Remove for good all users, channels, videos, comments and categories flagged deleted, with
    everything that depends on them down to reactions to comments. Replies to a removed
    comment stay. Reports per table how many rows were flagged, removed with others, and left."""
    names = [*schemas.VIDEO_MODEL, "comment_likes"]
    refs = [*MODEL_REFERENCES, Reference("comment_likes", "user_id", "users"), Reference("comment_likes", "comment_id", "video_comments")]
    flagged = {name: F.col("is_deleted") for name in names if "is_deleted" in schemas.TABLES[name].fieldNames()}
    return delete_with_dependents(spark, base, names, refs, flagged, out_dir or run_dir(spark, "purge_deleted_content"))


# Every column that holds a user id, per table.
USER_ID_COLUMNS = {
    "users": ["id"],
    "user_data": ["user_id"],
    "channels": ["user_id"],
    "video_likes": ["user_id"],
    "video_comments": ["user_id"],
    "channel_subscriptions": ["user_id"],
    "like_requests": ["user_id"],
    "friend_requests": ["initiator_user_id", "target_user_id"],
    "messages": ["from_user_id", "to_user_id"],
}


def rekey_users(spark: SparkSession, base: str, mapping: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Change user ids by ``mapping`` (old_id, new_id) and rewrite every column that holds
    a user id, all at once (swaps work). Mappings that would collide are rejected and
    written with their reason; the rest are applied. Each table is written once, and its counts
    are those of what was written. Returns one row per (table, column)
    with the rows read and the rows rewritten."""
    out_dir = out_dir or run_dir(spark, "cascade_rekey_users")
    checked = read_back(spark, write_snapshot(validate_mapping(mapping, read_table(spark, base, "users")), f"{out_dir}/mapping", partition_by=["outcome"]))
    write_snapshot(checked.where("outcome != 'ok'"), f"{out_dir}/mapping_rejects")
    accepted = checked.where("outcome = 'ok'").select("old_id", "new_id")

    def rewrite(name: str) -> list[tuple[str, str, int, int]]:
        df, counts = read_table(spark, base, name), {"rows": F.count(F.lit(1))}
        for c in USER_ID_COLUMNS[name]:
            df, hit = rekey(df, c, accepted)
            counts[c] = F.count_if(hit)
        seen = Observation()  # counts what is written, while it is written
        write_snapshot(df.observe(seen, *[n.alias(c) for c, n in counts.items()]), f"{out_dir}/{name}", schemas.TABLES[name])
        return [(name, c, seen.get["rows"], seen.get[c]) for c in USER_ID_COLUMNS[name]]

    report = run_concurrently([lambda n=name: rewrite(n) for name in USER_ID_COLUMNS])
    return spark.createDataFrame([row for rows in report for row in rows], "table_name string, column_name string, rows bigint, rewritten bigint")


def counters_from_reactions(videos: DataFrame, likes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Videos with likes_count_old, likes_count_new (stored reactions, dislikes included),
    changed and the new updated_at; reactions are counted per video before the join."""
    per_video = likes.groupBy("video_id").agg(F.count(F.lit(1)).alias("_n"))
    j = videos.join(per_video.withColumnRenamed("video_id", "id"), "id", "left")
    new = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    changed = F.col("likes_count").isNull() | (F.col("likes_count") != new)
    return (j.withColumn("likes_count_old", F.col("likes_count"))
             .withColumn("likes_count_new", new)
             .withColumn("changed", changed)
             .withColumn("updated_at", F.when(changed, ntz(as_of)).otherwise(F.col("updated_at")))
             .drop("_n"))


def recompute_likes_count(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Rebuild each video's like counter from the stored reactions and write the videos table."""
    out_dir = out_dir or run_dir(spark, "recompute_likes_count")
    videos, likes = read_tables(spark, base, "videos", "video_likes")
    rebuilt = counters_from_reactions(videos, likes, as_of).checkpoint(eager=True)
    write_snapshot(rebuilt.withColumn("likes_count", F.col("likes_count_new")), f"{out_dir}/videos", schemas.VIDEOS)
    return rebuilt.select(F.col("id").alias("video_id"), "likes_count_old", "likes_count_new", "changed", "updated_at")


def likes_count_drift(spark: SparkSession, base: str) -> DataFrame:
    """Videos whose stored counter differs from their reactions, and reactions on unknown videos."""
    videos, likes = read_tables(spark, base, "videos", "video_likes")
    per_video = likes.groupBy("video_id").agg(F.count(F.lit(1)).alias("actual"))
    v = videos.select(F.col("id").alias("video_id"), F.col("likes_count").alias("stored"), F.lit(True).alias("known"))
    j = v.join(per_video, "video_id", "full_outer")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    known = F.coalesce(F.col("known"), F.lit(False))
    return (j.select("video_id", "stored", actual.alias("actual"), known.alias("known"))
             .where(~F.col("known") | (F.coalesce(F.col("stored"), F.lit(0)) != F.col("actual"))))


def upsert_users_batch(spark: SparkSession, base: str, batch: DataFrame, as_of: str = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Merge a batch of changed and new user rows into users by id; write the merged table
    and return it with each row's action (inserted, updated or unchanged).

    Columns that the batch leaves out keep their values in known users; new users take the
    defaults (``is_deleted`` false, ``created_at`` the merge's instant, others null)."""
    out_dir = out_dir or run_dir(spark, "upsert_users")
    users = read_table(spark, base, "users")
    omitted = [c for c in users.columns if c not in batch.columns]
    if omitted:
        current = users.select("id", *omitted, F.lit(True).alias("_known"))
        batch = batch.join(current, "id", "left")
        if "is_deleted" in omitted:
            batch = batch.withColumn("is_deleted", F.when(F.col("_known").isNull(), F.lit(False)).otherwise(F.col("is_deleted")))
    merged = upsert(users, batch.select(*users.columns), "id", ntz(as_of)).checkpoint(eager=True)
    write_snapshot(merged, f"{out_dir}/users", schemas.USERS)
    return merged


def upsert_users(spark: SparkSession, base: str) -> DataFrame:
    """Merge the change batch in ``user_changes`` into users."""
    return upsert_users_batch(spark, base, read_table(spark, base, "user_changes"))


def cascade_rekey_users(spark: SparkSession, base: str) -> DataFrame:
    """Change user ids by ``user_id_mapping`` in every table that holds them."""
    return rekey_users(spark, base, read_table(spark, base, "user_id_mapping"))


BACKFILL_TIMESTAMPS_SQL = """
SELECT id, firstname, lastname, username, email, password_hash, TIMESTAMP '2025-01-01 00:00:00' AS created_at,
       TIMESTAMP '2025-01-01 00:00:00' AS updated_at, is_deleted FROM users
"""

NORMALIZE_EMAILS_SQL = """
WITH n AS (SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS new_email FROM users)
SELECT id, new_email AS email,
       CASE WHEN new_email IS DISTINCT FROM email THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at,
       new_email IS DISTINCT FROM email AS changed
FROM n
"""

MOVE_DELETED_USERS_SQL = "SELECT id, CASE WHEN is_deleted THEN 'archive' ELSE 'live' END AS location FROM users"

_CASCADE_CTES = """
WITH du AS (SELECT id FROM users WHERE is_deleted),
dc AS (SELECT id FROM channels WHERE user_id IN (SELECT id FROM du)),
dv AS (SELECT id FROM videos WHERE channel_id IN (SELECT id FROM dc))
"""

CASCADE_DELETE_USERS_SQL = _CASCADE_CTES + """
SELECT 'users' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM du)) AS rows_left FROM users
UNION ALL SELECT 'user_data', count(*), count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM du))
  FROM user_data
UNION ALL SELECT 'channels', count(*), count(*) FILTER (WHERE id NOT IN (SELECT id FROM dc)) FROM channels
UNION ALL SELECT 'videos', count(*), count(*) FILTER (WHERE id NOT IN (SELECT id FROM dv)) FROM videos
UNION ALL SELECT 'video_likes', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM du)
  AND video_id NOT IN (SELECT id FROM dv)) FROM video_likes
UNION ALL SELECT 'video_comments', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM du)
  AND video_id NOT IN (SELECT id FROM dv)) FROM video_comments
UNION ALL SELECT 'channel_subscriptions', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM du)
  AND channel_id NOT IN (SELECT id FROM dc)) FROM channel_subscriptions
UNION ALL SELECT 'video_categories_relations', count(*), count(*) FILTER (WHERE video_id NOT IN (SELECT id FROM dv))
  FROM video_categories_relations
UNION ALL SELECT 'video_categories', count(*), count(*) FROM video_categories
"""

PURGE_DELETED_CONTENT_SQL = """
WITH du AS (SELECT id FROM users WHERE is_deleted),
dc AS (SELECT id FROM channels WHERE is_deleted OR user_id IN (SELECT id FROM du)),
dv AS (SELECT id FROM videos WHERE is_deleted OR channel_id IN (SELECT id FROM dc)),
dm AS (SELECT id FROM video_comments WHERE is_deleted OR user_id IN (SELECT id FROM du) OR video_id IN (SELECT id FROM dv)),
dg AS (SELECT id FROM video_categories WHERE is_deleted),
fates AS (
SELECT 'users' AS table_name, is_deleted AS flagged, false AS gone FROM users
UNION ALL SELECT 'user_data', false, user_id IN (SELECT id FROM du) FROM user_data
UNION ALL SELECT 'channels', is_deleted, id IN (SELECT id FROM dc) FROM channels
UNION ALL SELECT 'videos', is_deleted, id IN (SELECT id FROM dv) FROM videos
UNION ALL SELECT 'video_likes', false, user_id IN (SELECT id FROM du) OR video_id IN (SELECT id FROM dv) FROM video_likes
UNION ALL SELECT 'video_comments', is_deleted, id IN (SELECT id FROM dm) FROM video_comments
UNION ALL SELECT 'channel_subscriptions', false, user_id IN (SELECT id FROM du) OR channel_id IN (SELECT id FROM dc)
  FROM channel_subscriptions
UNION ALL SELECT 'comment_likes', false, user_id IN (SELECT id FROM du) OR comment_id IN (SELECT id FROM dm) FROM comment_likes
UNION ALL SELECT 'video_categories', is_deleted, false FROM video_categories
UNION ALL SELECT 'video_categories_relations', false, video_id IN (SELECT id FROM dv) OR category_id IN (SELECT id FROM dg)
  FROM video_categories_relations)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE flagged) AS flagged,
       count(*) FILTER (WHERE gone AND NOT coalesce(flagged, false)) AS cascaded,
       count(*) FILTER (WHERE NOT coalesce(gone, false) AND NOT coalesce(flagged, false)) AS rows_left
FROM fates GROUP BY table_name
"""

RECOMPUTE_LIKES_COUNT_SQL = """
WITH n AS (SELECT v.id, v.likes_count, v.updated_at, (SELECT count(*) FROM video_likes l WHERE l.video_id = v.id) AS c
           FROM videos v)
SELECT id AS video_id, likes_count AS likes_count_old, c AS likes_count_new,
       likes_count IS NULL OR likes_count <> c AS changed,
       CASE WHEN likes_count IS NULL OR likes_count <> c THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at
FROM n
"""

LIKES_COUNT_DRIFT_SQL = """
WITH a AS (SELECT video_id, count(*) AS actual FROM video_likes GROUP BY video_id)
SELECT v.id AS video_id, v.likes_count AS stored, coalesce(a.actual, 0) AS actual, true AS known
FROM videos v LEFT JOIN a ON a.video_id = v.id WHERE coalesce(v.likes_count, 0) <> coalesce(a.actual, 0)
UNION ALL
SELECT a.video_id, NULL, a.actual, false FROM a WHERE a.video_id NOT IN (SELECT id FROM videos)
"""
