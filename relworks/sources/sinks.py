"""Sinks: typed snapshots, compressed append-only archives and named views.

Tables are immutable snapshots: a change is written to a new location, never over its input,
so a retried job recomputes the same result from the same snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

T_ = TypeVar("T_")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_snapshot(df: DataFrame, location: str, schema: T.StructType | None = None,
                   partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Create a Parquet table at ``location`` (zstd-compressed).

    Snapshots go to new locations, so by default an existing location is an error rather
    than something to replace; pass ``mode="overwrite"`` to replace deliberately.
    """
    if schema is not None:
        df = conform(df, schema)
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location


def append_archive(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a compressed, append-only archive, partitioned by a date column."""
    writer = df.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location


def read_back(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def read_if_exists(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``location``, or None when nothing has been written there yet."""
    try:
        return read_back(spark, location, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def run_concurrently(tasks: list[Callable[[], T_]], max_workers: int = 8) -> list[T_]:
    """Run independent Spark actions (such as writes of unrelated tables) from several
    threads, so their jobs share the cluster instead of queueing one after another.
    Results come back in task order; the first failure is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def register_view(name: str, df: DataFrame) -> DataFrame:
    """A named, replaceable, lazily evaluated query (a temp view)."""
    df.createOrReplaceTempView(name)
    return df
