"""Audit log of inserted rows: one log row per inserted user, channel and video.

The log is the set-based form of after-insert triggers that record the table name, the new
row id and its name. Log ids are dense and continue after the largest id in the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks import schemas
from relworks.functions.dates import DEFAULT_AS_OF, ntz
from relworks.operators.ids import dense_ids
from relworks.session import run_dir
from relworks.sources.sinks import append_archive, read_if_exists
from relworks.sources.tables import read_tables

# The audited tables and the column logged as each row's name.
AUDITED = {"users": "username", "channels": "channel_name", "videos": "video_name"}

LOG_SCHEMA = schemas.struct_of(("id", schemas.L), ("added_at", schemas.TS), ("tablename", schemas.S),
                               ("row_id", schemas.L), ("name_field", schemas.S))


def log_rows(inserted: dict[str, DataFrame], added_at: Column) -> DataFrame:
    """(added_at, tablename, row_id, name_field) for every inserted row, without ids."""
    parts = [df.select(added_at.alias("added_at"), F.lit(name).alias("tablename"), F.col("id").alias("row_id"),
                       F.col(AUDITED[name]).alias("name_field"))
             for name, df in inserted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numbered_log(rows: DataFrame, start: int | Column = 0) -> DataFrame:
    """Dense log ids after ``start``, ordered by table name then row id."""
    ids = dense_ids(rows, [F.col("tablename"), F.col("row_id"), F.col("name_field")], "id", start=start)
    return ids.select("id", "added_at", "tablename", "row_id", "name_field")


def audit_log_batch(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, archive: str | None = None) -> DataFrame:
    """Log every row of users, channels and videos as inserted at ``as_of`` and append the
    log to a zstd Parquet archive partitioned by date; returns the appended log rows."""
    archive = archive or f"{run_dir(spark, 'audit_log')}/logs"
    inserted = dict(zip(AUDITED, read_tables(spark, base, *AUDITED)))
    previous = read_if_exists(spark, archive)
    start = F.lit(0) if previous is None else F.coalesce(previous.agg(F.max("id")).scalar(), F.lit(0))
    log = numbered_log(log_rows(inserted, ntz(as_of)), start).checkpoint(eager=True)
    append_archive(log.withColumn("added_date", F.to_date("added_at")), archive, partition_by=["added_date"])
    return log


AUDIT_LOG_BATCH_SQL = """
WITH l AS (
  SELECT 'users' AS tablename, id AS row_id, username AS name_field FROM users
  UNION ALL SELECT 'channels', id, channel_name FROM channels
  UNION ALL SELECT 'videos', id, video_name FROM videos)
SELECT row_number() OVER (ORDER BY tablename, row_id, name_field) AS id, TIMESTAMP '2025-01-01 00:00:00' AS added_at,
       tablename, row_id, name_field FROM l
"""
