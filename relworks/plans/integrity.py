"""Integrity reports over the whole video model: orphans, repeated keys, insert guards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.functions.text import strip_space, text_key
from relworks.operators.quality import all_null, raise_on_reject, require_any
from relworks.session import run_dir
from relworks.sources.sinks import write_snapshot
from relworks.sources.tables import read_table

# Every reference of the video model: (child table, child column, parent table, parent column).
REFERENCES = [
    ("user_data", "user_id", "users", "id"),
    ("channels", "user_id", "users", "id"),
    ("video_likes", "user_id", "users", "id"),
    ("video_comments", "user_id", "users", "id"),
    ("channel_subscriptions", "user_id", "users", "id"),
    ("videos", "channel_id", "channels", "id"),
    ("channel_subscriptions", "channel_id", "channels", "id"),
    ("video_likes", "video_id", "videos", "id"),
    ("video_comments", "video_id", "videos", "id"),
    ("video_categories_relations", "video_id", "videos", "id"),
    ("video_categories_relations", "category_id", "video_categories", "id"),
]

# Declared or intended unique keys: (table, key columns, whether the key is compared as text).
UNIQUE_KEYS = [
    ("users", ["id"], False),
    ("users", ["email"], True),
    ("user_data", ["user_id"], False),
    ("channels", ["id"], False),
    ("channels", ["channel_name"], True),
    ("videos", ["id"], False),
    ("videos", ["uniq_id"], True),
    ("video_comments", ["id"], False),
    ("video_categories", ["id"], False),
    ("video_likes", ["user_id", "video_id"], False),
    ("channel_subscriptions", ["user_id", "channel_id"], False),
    ("video_categories_relations", ["video_id", "category_id"], False),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(missing_id, rows): child keys absent from the parent. Child keys are counted first,
    so the anti-join sees one row per distinct key however hot it is."""
    counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.join(parent.select(F.col(parent_column).alias("missing_id")), "missing_id", "left_anti")


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every reference that points to a missing parent row, with the number of child rows."""
    parts = []
    for child, col, parent, pcol in REFERENCES:
        found = orphans(read_table(spark, base, child), col, read_table(spark, base, parent), pcol)
        parts.append(found.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                  "missing_id", "rows"))
    return _union(parts)


def key_value(cols: list[str], as_text: bool) -> Column:
    if as_text:
        return text_key(cols[0])
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every value of a unique key held by two or more rows (rows with a NULL part skipped)."""
    parts = []
    for table, cols, as_text in UNIQUE_KEYS:
        df = read_table(spark, base, table).where(~F.greatest(*[F.col(c).isNull() for c in cols], F.lit(False)))
        counted = (df.groupBy(key_value(cols, as_text).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") > 1))
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                                    "key_value", "rows"))
    return _union(parts)


def name_or_description(videos: DataFrame, mode: str = "flag") -> DataFrame:
    """(video_id, accepted): false when both video_name and description are NULL.
    In ``raise`` mode any such row fails the job with SQLSTATE 45000."""
    bad = all_null(["video_name", "description"])
    if mode == "raise":
        videos = raise_on_reject(videos, bad, "video_name and description are both NULL")
    return videos.select(F.col("id").alias("video_id"), (~bad).alias("accepted"))


def lookalike_channel_names(spark: SparkSession, base: str) -> DataFrame:
    """Channels whose name differs from an earlier channel's only by case, accents or outer white space.

    Names are compared by the root collation at its primary level, so inner white space and
    punctuation count. The channel with the lowest id is the original; all others with a name like it are listed.
    """
    channels = read_table(spark, base, "channels").select("id", "channel_name", F.collate(strip_space("channel_name"), "UNICODE_CI_AI").alias("alike"))
    first = channels.where("alike IS NOT NULL").groupBy("alike").agg(F.min(F.struct("id", "channel_name")).alias("original"), F.max("id").alias("last"))
    several = first.where("original.id != last").select("alike", "original")
    return channels.join(several, "alike").where("id != original.id").select(
        F.col("id").alias("channel_id"), "channel_name", F.col("original.id").alias("original_id"), F.col("original.channel_name").alias("original_name"))


def require_name_or_description(spark: SparkSession, base: str, mode: str = "flag",
                                out_dir: str | None = None) -> DataFrame:
    """Reject videos with neither a name nor a description; rejects are written with a reason."""
    out_dir = out_dir or run_dir(spark, "require_name_or_description")
    videos = read_table(spark, base, "videos")
    _, rejects = require_any(videos, ["video_name", "description"], "name_and_description_null")
    write_snapshot(rejects, f"{out_dir}/videos_rejects")
    return name_or_description(videos, mode)


CHECK_FOREIGN_KEYS_SQL = "\n UNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS missing_id, count(*) AS rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pc in REFERENCES)


def _key_sql(cols: list[str], as_text: bool) -> str:
    if as_text:
        return f"lower(regexp_replace({cols[0]}, '^\\s+|\\s+$', '', 'g'))"
    return " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


CHECK_UNIQUE_KEYS_SQL = "\n UNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, {_key_sql(cols, txt)} AS key_value, "
    f"count(*) AS rows FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} GROUP BY 3 HAVING count(*) > 1"
    for t, cols, txt in UNIQUE_KEYS)

REQUIRE_NAME_OR_DESCRIPTION_SQL = """
SELECT id AS video_id, NOT (video_name IS NULL AND description IS NULL) AS accepted FROM videos
"""
