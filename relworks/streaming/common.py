"""Stream sources, runs and versioned outputs shared by the streaming jobs."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from relworks import schemas
from relworks.sources.sinks import read_if_exists
from relworks.sources.tables import table_path

COMPACT_EVERY = 20


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of Parquet files, with its declared schema.

    ``{base}/{name}.parquet`` may be a folder of files (new files are picked up as they
    land) or a single file, which is then the only file the stream sees.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now (in as many micro-batches as the source allows),
    then stop. Progress lives in ``checkpoint``, so a rerun resumes where a stop left off."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, location: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own ``batch_id=N`` folder, replacing any earlier
    attempt, so a re-run batch after a failure never duplicates rows."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").option("compression", "zstd").partitionBy(*partition_by).parquet(f"{location}/batch_id={batch_id}")


def latest_per_key(df: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Rows of the highest ``version`` per key: the current state of a versioned output."""
    newest = df.groupBy(*keys).agg(F.max(version).alias("_latest"))
    return (df.join(newest, keys)
              .where(F.col(version) == F.col("_latest"))
              .drop("_latest"))


def publish(df: DataFrame, location: str, batch_id: int, keys: list[str]) -> None:
    """Write the rows that a micro-batch changed; every ``COMPACT_EVERY`` micro-batches also write the
    whole current table, so that readers never go through the stream's history."""
    write_batch(df, f"{location}/changed", batch_id)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        write_batch(current_rows(df.sparkSession, location, keys, batch_id).drop("batch_id"), f"{location}/whole", batch_id)


def store(df: DataFrame, location: str, batch_id: int, schema: T.StructType, partition_by: Sequence[str] = (),
          needed: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Add a micro-batch's rows to a stored set. Every ``COMPACT_EVERY`` micro-batches the set is also written whole, as
    far as later micro-batches need it."""
    write_batch(df, f"{location}/changed", batch_id, partition_by)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        whole = needed(stored_rows(df.sparkSession, location, batch_id, schema).drop("batch_id"))
        write_batch(whole, f"{location}/whole", batch_id, partition_by)


def stored_rows(spark: SparkSession, location: str, until: int, schema: T.StructType | None = None) -> DataFrame | None:
    """The last whole output up to micro-batch ``until`` with all later changes, or None before the first."""
    full = None if schema is None else T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    changed, whole = (read_if_exists(spark, f"{location}/{part}", full) for part in ("changed", "whole"))
    if changed is None or until < 0:
        return None
    changed = changed.where(F.col("batch_id") <= until)
    # A whole output of the last micro-batch itself may be about to be replaced.
    start = None if whole is None else whole.where(F.col("batch_id") < until).agg(F.max("batch_id")).first()[0]
    if start is not None:
        changed = changed.where(F.col("batch_id") > start).unionByName(whole.where(F.col("batch_id") == start))
    return changed


def current_rows(spark: SparkSession, location: str, keys: list[str], until: int = sys.maxsize) -> DataFrame:
    """The current table of a published output."""
    return latest_per_key(stored_rows(spark, location, until), keys)
