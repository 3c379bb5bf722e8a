"""Dense, ordered surrogate ids without a single-partition window.

The input is range-partitioned and sorted by the order keys, each row takes Spark's
partition-local monotonically increasing id, and the result is cut from its lineage with a
reliable checkpoint so the ids never change on recomputation. A per-partition row count
(one row per partition, a bounded and therefore broadcastable table) gives each partition
its offset; the final id is ``start + offset + local index + 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relworks.session import checkpoint_root

_LOCAL_BITS = 33


def dense_ids(df: DataFrame, order: Sequence[Column], id_col: str, start: int | Column = 0) -> DataFrame:
    """Add ``id_col`` = start+1, start+2, ... following ``order`` (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    out = (sorted_df.join(F.broadcast(offsets), part == F.col("_part"))
                    .withColumn(id_col, (base + F.col("_offset") + local + 1).cast("bigint")))
    return out.drop("_mid", "_part", "_offset")
