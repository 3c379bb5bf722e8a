"""Ordering, top-N and filtering operators.

Results that have an order expose it as a position column, so they stay correct when read
back without an ORDER BY. Orders always end in a unique key, so positions are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relworks.operators.ids import dense_ids


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed TakeOrderedAndProject (each task keeps its
    own best ``n``), so only ``n`` rows per task reach the final merge; the numbering window
    then runs over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank", salt: Column | None = None, buckets: int | None = None) -> DataFrame:
    """The first ``n`` rows of every group of ``keys`` in ``order``, ranked from 1.

    ``row_number() <= n`` over a partitioned window plans as a partial WindowGroupLimit on
    the map side, so each task ships at most ``n`` rows per group into the shuffle and a
    hot group reaches its final task as at most ``n`` rows per map task. For ``n`` above
    the optimiser's group-limit threshold, pass ``buckets`` to split each group by ``salt``
    (default: a hash of every column) into sub-groups that keep their own best ``n`` first.
    """
    keys = list(keys)
    pre = df
    if buckets:
        if salt is None:
            salt = F.xxhash64(*df.columns)
        bucket = F.pmod(salt, F.lit(buckets))
        local = Window.partitionBy(*keys, bucket).orderBy(*order)
        pre = (df.withColumn("_bucket", bucket)
                 .withColumn("_local", F.row_number().over(local))
                 .where(F.col("_local") <= n)
                 .drop("_bucket", "_local"))
    final = Window.partitionBy(*keys).orderBy(*order)
    return (pre.withColumn(rank, F.row_number().over(final).cast("int"))
               .where(F.col(rank) <= n))


def ordered_positions(df: DataFrame, order: Sequence[Column], position: str = "position",
                      start: int = 0) -> DataFrame:
    """Number every row 1..N (plus ``start``) in ``order`` without a single-task window."""
    return dense_ids(df, order, position, start=start)


def zeros_last(c: str) -> list[Column]:
    """Sort keys: NULL first, then non-zero values ascending, then zeros."""
    col = F.col(c)
    return [F.when(col.isNull(), 0).when(col == 0, 2).otherwise(1), col]


def in_list_with_position(df: DataFrame, c: str, values: Sequence, position: str = "position") -> DataFrame:
    """Rows whose ``c`` is in ``values``, with the 1-based place of the value in the list."""
    arr = F.array(*[F.lit(v) for v in values])
    return (df.where(F.col(c).isin(list(values)))
              .withColumn(position, F.array_position(arr, F.col(c)).cast("int")))


def filter_regex(df: DataFrame, c: str | Column, pattern: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose text matches ``pattern`` (Java regex)."""
    col = F.col(c) if isinstance(c, str) else c
    return df.where(col.rlike(("(?i)" if ignore_case else "") + pattern))
