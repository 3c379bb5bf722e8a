"""What several operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relworks.session import run_dir

#: A side of at most so many rows of a few numbers each (tens of MB) is sent to every executor.
BROADCAST_ROWS = 200_000


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint folder and read it back, so
    that later uses neither recompute it nor depend on the executors that made it."""
    location = run_dir(df.sparkSession, job)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def small(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df``, of which the caller has counted ``rows``, for a broadcast if it is small
    enough; beyond that the join is left to shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
