"""Table changes as snapshot-to-snapshot DataFrame operators.

Plain Parquet tables have no UPDATE, DELETE or MERGE, so every change reads one snapshot
and returns new DataFrames that the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relworks.operators.graph import connected_components
from relworks.sources.sinks import run_concurrently


@dataclass(frozen=True)
class Reference:
    """``child.column`` references ``parent.parent_column`` (cascading on delete and update)."""
    child: str
    column: str
    parent: str
    parent_column: str = "id"


def backfill(df: DataFrame, cols: Sequence[str], value: Column, only_null: bool = False) -> DataFrame:
    """Set ``cols`` to ``value`` on every row, or only where they are NULL."""
    return df.withColumns({c: F.coalesce(F.col(c), value) if only_null else value for c in cols})


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add columns the input omits, with their defaults (``NOW()``, ``FALSE``, ``0`` ...).

    Only absent columns are filled: an explicit NULL in a present column stays NULL, as in
    an INSERT that names the column.
    """
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def insert_select(target: DataFrame, source: DataFrame, where: Column | None = None) -> DataFrame:
    """Append a query's rows to a table (matched by column name)."""
    rows = source if where is None else source.where(F.coalesce(where, F.lit(False)))
    return target.unionByName(rows.select(*target.columns))


def assign_ids(new: DataFrame, existing: DataFrame, order_by: Sequence[Column], id_col: str = "id") -> DataFrame:
    """Auto-increment keys: rows with a NULL ``id_col`` get consecutive ids after the larger
    of the current maximum in ``existing`` and the explicit ids in ``new``; explicit ids
    are kept."""
    from relworks.operators.ids import dense_ids
    top = existing.select(id_col).unionByName(new.select(id_col)).agg(F.max(id_col)).scalar()
    explicit = new.where(F.col(id_col).isNotNull())
    numbered = dense_ids(new.where(F.col(id_col).isNull()).drop(id_col), order_by, id_col,
                         start=F.coalesce(top, F.lit(0)))
    return explicit.unionByName(numbered.select(*new.columns))


def changed_any(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """True when any new value differs from its old one (NULL-safe)."""
    cond = F.lit(False)
    for o, n in zip(old, new):
        cond = cond | ~o.eqNullSafe(n)
    return cond


def assign_and_touch(df: DataFrame, assignments: dict[str, Column], as_of: Column,
                     stamp: str = "updated_at", flag: str | None = "changed") -> DataFrame:
    """Apply assignments; rows whose values really changed get ``stamp`` = ``as_of``."""
    changed = changed_any([F.col(c) for c in assignments], list(assignments.values()))
    out = df.withColumn("_changed", changed).withColumns(assignments)
    out = out.withColumn(stamp, F.when(F.col("_changed"), as_of).otherwise(F.col(stamp)))
    return out.withColumnRenamed("_changed", flag) if flag else out.drop("_changed")


def touch_updated_at(before: DataFrame, after: DataFrame, key: str, as_of: Column,
                     stamp: str = "updated_at") -> DataFrame:
    """Stamp ``stamp`` = ``as_of`` on rows of ``after`` whose values differ from the same key
    in ``before`` (NULL-safe, all columns but the key and the stamp); new keys are stamped,
    unchanged rows keep their stamp, as an ON UPDATE CURRENT_TIMESTAMP column would."""
    values = [c for c in after.columns if c not in (key, stamp)]
    old = before.select(key, F.struct(*[F.col(c) for c in values]).alias("_old"), F.lit(True).alias("_seen"))
    j = after.join(old, key, "left")
    changed = F.col("_seen").isNull() | ~F.col("_old").eqNullSafe(F.struct(*[F.col(c) for c in values]))
    return j.withColumn(stamp, F.when(changed, as_of).otherwise(F.col(stamp))).select(*after.columns)


def upsert(target: DataFrame, batch: DataFrame, key: str, as_of: Column,
           created: str = "created_at", updated: str = "updated_at") -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key`` and tag each row with ``action``.

    Matched rows take the batch values; ``updated`` becomes ``as_of`` only when a value
    actually changed and ``created`` keeps the stored value. New keys are inserted with
    ``created`` defaulting to ``as_of``. Untouched rows are kept as they are. A key repeated
    in the batch is rejected by failing the job, as a primary key would.
    """
    cols = target.columns
    values = [c for c in cols if c not in (key, created, updated)]
    counted = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    batch = (batch.join(counted, key)
                  .where(F.when(F.col("_n") > 1, F.raise_error(F.lit("key repeated in the batch"))).otherwise(True))
                  .drop("_n"))
    b = batch.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols if c != key], F.lit(True).alias("_in_batch"))
    t = target.withColumn("_in_target", F.lit(True))
    j = t.join(b, key, "full_outer")
    in_t, in_b = F.col("_in_target").isNotNull(), F.col("_in_batch").isNotNull()
    changed = changed_any([F.col(c) for c in values], [F.col(f"_b_{c}") for c in values])
    action = (F.when(in_t & in_b & changed, "updated").when(in_t & in_b, "unchanged")
               .when(in_b, "inserted").otherwise("unchanged"))
    pick = {c: F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(c)) for c in values}
    pick[created] = F.when(in_t, F.col(created)).otherwise(F.coalesce(F.col(f"_b_{created}"), as_of))
    pick[updated] = (F.when(in_t & in_b & changed, as_of).when(in_t, F.col(updated))
                      .otherwise(F.col(f"_b_{updated}")))
    return j.select(key, *[pick[c].alias(c) for c in cols if c != key], action.alias("action")).select(*cols, "action")


def levels(tables: Sequence[str], refs: Sequence[Reference]) -> list[list[str]]:
    """Tables grouped so that every table comes after those it references."""
    order: list[list[str]] = []
    pending = list(tables)
    while pending:
        ready = [t for t in pending if not any(r.child == t and r.parent in pending for r in refs)]
        if not ready:
            raise ValueError("references form a cycle")
        order.append(ready)
        pending = [t for t in pending if t not in ready]
    return order


def cascade_delete(tables: dict[str, DataFrame], refs: Sequence[Reference], conditions: dict[str, Column],
                   keep: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Every table with the ``fate`` of its rows: 'flagged' where its condition holds, 'cascaded'
    where a row references a removed one, directly or through others, else 'left'.

    Rows that referenced parents missing before the delete are left. ``keep`` stores a table under
    its name and returns it as read back, so its children look removed keys up in what was
    stored instead of repeating its joins. Tables that don't depend on each other run at once.
    """
    marked: dict[str, DataFrame] = {}

    def mark(name: str) -> DataFrame:
        df, gone = tables[name], F.lit(False)
        for i, r in enumerate(r for r in refs if r.child == name and r.parent in marked):
            keys = marked[r.parent].where(F.col("fate") != "left").select(F.col(r.parent_column).alias(f"_gone{i}")).distinct()
            df = df.join(keys, F.col(r.column) == F.col(f"_gone{i}"), "left")
            gone = gone | F.col(f"_gone{i}").isNotNull()
        flagged = F.coalesce(conditions.get(name, F.lit(False)), F.lit(False))
        fate = F.when(flagged, "flagged").when(gone, "cascaded").otherwise("left")
        return keep(name, df.select(*tables[name].columns, fate.alias("fate")))

    for level in levels(list(tables), refs):
        marked.update(zip(level, run_concurrently([lambda n=name: mark(n) for name in level])))
    return marked


def rekey(df: DataFrame, column: str, mapping: DataFrame) -> tuple[DataFrame, Column]:
    """Rewrite ``column`` through ``mapping`` (old_id, new_id); unmapped values stay.
    All values are mapped at once, so swaps work. Returns the DataFrame and a flag column
    expression telling whether the row was rewritten."""
    m = mapping.select(F.col("old_id").alias(column), F.col("new_id").alias(f"_new_{column}"))
    j = df.join(m, column, "left")
    hit = F.col(f"_new_{column}").isNotNull()
    out = j.withColumn(f"_hit_{column}", hit).withColumn(column, F.coalesce(f"_new_{column}", column))
    return out.drop(f"_new_{column}"), F.col(f"_hit_{column}")


def validate_mapping(mapping: DataFrame, keys: DataFrame) -> DataFrame:
    """Tag each (old_id, new_id) with ``outcome``: unknown_key, duplicate_old, duplicate_new,
    collision (the new id stays taken by a key that is not moved away) or ok.

    Without duplicates the mappings form paths and cycles. Rejecting one leaves its old key in
    place and so blocks the one before it: a path that ends at a key that stays is rejected as
    a whole, any other path or cycle moves as a whole.
    """
    existing = keys.select(F.col("id").alias("old_id"), F.lit(True).alias("_exists")).distinct()
    olds = mapping.groupBy("old_id").agg(F.count(F.lit(1)).alias("_n_old"))
    news = mapping.groupBy("new_id").agg(F.count(F.lit(1)).alias("_n_new"))
    tagged = (mapping.join(existing, "old_id", "left").join(olds, "old_id").join(news, "new_id")
                     .withColumn("outcome", F.when(F.col("_exists").isNull(), "unknown_key")
                                             .when(F.col("_n_old") > 1, "duplicate_old")
                                             .when(F.col("_n_new") > 1, "duplicate_new")
                                             .otherwise("ok"))
                     .select("old_id", "new_id", "outcome")).checkpoint(eager=True)
    moving = tagged.where(F.col("outcome") == "ok")
    paths = connected_components(moving.select(F.col("old_id").alias("a"), F.col("new_id").alias("b")))
    staying = keys.select(F.col("id").alias("node")).join(moving.select(F.col("old_id").alias("node")), "node", "left_anti")
    blocked = paths.join(staying, "node", "left_semi").select("component", F.lit(True).alias("_blocked")).distinct()
    of_key = paths.join(blocked, "component").select(F.col("node").alias("old_id"), "_blocked")
    return (tagged.join(of_key, "old_id", "left")
                  .withColumn("outcome", F.when((F.col("outcome") == "ok") & F.col("_blocked").isNotNull(), "collision")
                                          .otherwise(F.col("outcome")))
                  .select("old_id", "new_id", "outcome"))
