"""Keeping the videos' like counters right while accounts are merged and deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks import schemas
from relworks.functions.dates import DEFAULT_AS_OF, ntz
from relworks.operators.changes import cascade_delete
from relworks.plans.accounts import ACCOUNT_COLUMNS, ONE_PER_ACCOUNT, merge_rows, shared_accounts
from relworks.plans.maintenance import MODEL_REFERENCES, counters_from_reactions
from relworks.session import run_dir
from relworks.sources.sinks import read_back, run_concurrently, write_snapshot
from relworks.sources.tables import read_table

TABLES = ("users", "channels", "videos", "video_likes")


def adjust_counters(videos: DataFrame, removed: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``videos`` with ``likes_count`` lowered by the reactions in ``removed``, and a column for each of its
    names with their number. Only removed reactions are read, however many are left; they are
    counted per video before the join. ``updated_at`` is set where the counter changes."""
    counted = reduce(DataFrame.unionByName, [rows.select("video_id", F.lit(name).alias("why")) for name, rows in removed.items()])
    changes = counted.groupBy("video_id").agg(*[F.count_if(F.col("why") == name).alias(name) for name in removed])
    joined = videos.drop(*removed).join(changes.withColumnRenamed("video_id", "_video"), F.col("id") == F.col("_video"), "left").drop("_video")
    joined = joined.withColumns({name: F.coalesce(name, F.lit(0)) for name in removed})
    fewer = reduce(lambda a, b: a + b, [F.col(name) for name in removed])
    return joined.withColumns({"likes_count": F.col("likes_count") - fewer, "updated_at": F.when(fewer != 0, ntz(as_of)).otherwise(F.col("updated_at"))})


def counters_after_account_cleanup(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Merge accounts that share an email, then delete users flagged deleted with all that depends on them,
    and correct each remaining video's like counter from the reactions that this removed.

    Counters start in step with the stored reactions. Every table is written by step
    (``{out_dir}/merged``, ``{out_dir}/cleaned``), partitioned by the ``fate`` of its rows, so that removed reactions are a
    partition of their own. The results are ``{out_dir}/videos`` and ``{out_dir}/video_likes``. Returns (video_id, likes_before,
    merged, deleted, likes_count), one row for each video that is left.
    """
    out_dir = out_dir or run_dir(spark, "counters_after_account_cleanup")
    tables = {name: read_table(spark, base, name) for name in TABLES}
    accounts = read_back(spark, write_snapshot(shared_accounts(tables["users"]), f"{out_dir}/accounts"))
    start = counters_from_reactions(tables["videos"], tables["video_likes"], as_of).withColumn("likes_count", F.col("likes_count_new"))
    tables["videos"] = start.select(*schemas.VIDEOS.fieldNames())

    def keep(step: str, name: str, rows: DataFrame) -> DataFrame:
        return read_back(spark, write_snapshot(rows, f"{out_dir}/{step}/{name}", partition_by=["fate"]), rows.schema)

    def merge(name: str) -> DataFrame:
        if name not in ACCOUNT_COLUMNS:
            return tables[name]
        return keep("merged", name, merge_rows(tables[name], ACCOUNT_COLUMNS[name], accounts, ONE_PER_ACCOUNT.get(name)))

    merged = dict(zip(TABLES, run_concurrently([lambda n=name: merge(n) for name in TABLES])))
    remaining = {name: rows.where("fate != 'dropped'").drop("fate") if "fate" in rows.columns else rows for name, rows in merged.items()}
    references = [r for r in MODEL_REFERENCES if r.child in TABLES and r.parent in TABLES]
    cleaned = cascade_delete(remaining, references, {"users": F.col("is_deleted")}, lambda name, rows: keep("cleaned", name, rows))

    videos = cleaned["videos"].where("fate = 'left'").drop("fate").withColumn("likes_before", F.col("likes_count"))
    adjusted = adjust_counters(videos, {"merged": merged["video_likes"].where("fate = 'dropped'"), "deleted": cleaned["video_likes"].where("fate != 'left'")}, as_of)
    done = read_back(spark, write_snapshot(adjusted, f"{out_dir}/videos"), adjusted.schema)
    write_snapshot(cleaned["video_likes"].where("fate = 'left'"), f"{out_dir}/video_likes", schemas.VIDEO_LIKES)
    return done.select(F.col("id").alias("video_id"), "likes_before", "merged", "deleted", "likes_count")


COUNTERS_AFTER_ACCOUNT_CLEANUP_SQL = """
WITH keyed AS (SELECT id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email FROM users),
accounts AS (SELECT id, min(id) OVER (PARTITION BY email) AS survivor FROM keyed WHERE email <> ''),
gone AS (SELECT id FROM users WHERE is_deleted AND id NOT IN (SELECT id FROM accounts WHERE id <> survivor)),
gone_channels AS (SELECT c.id FROM channels c LEFT JOIN accounts a ON a.id = c.user_id WHERE coalesce(a.survivor, c.user_id) IN (SELECT id FROM gone)),
reactions AS (SELECT l.video_id, coalesce(a.survivor, l.user_id) AS owner,
                     l.user_id <> min(l.user_id) OVER (PARTITION BY coalesce(a.survivor, l.user_id), l.video_id) AS merged
              FROM video_likes l LEFT JOIN accounts a ON a.id = l.user_id),
counted AS (SELECT video_id, count(*) AS before, count(*) FILTER (WHERE merged) AS merged,
                   count(*) FILTER (WHERE NOT merged AND owner IN (SELECT id FROM gone)) AS deleted FROM reactions GROUP BY video_id)
SELECT v.id AS video_id, coalesce(before, 0) AS likes_before, coalesce(merged, 0) AS merged, coalesce(deleted, 0) AS deleted,
       coalesce(before - merged - deleted, 0) AS likes_count
FROM videos v LEFT JOIN counted c ON c.video_id = v.id WHERE v.channel_id NOT IN (SELECT id FROM gone_channels)
"""
