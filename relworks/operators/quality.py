"""Integrity rules as data-quality operators.

A rule never aborts a statement the way a database constraint does; each row gets an
outcome (the first rule it breaks, or 'ok') and the caller splits valid rows from rejects
with their reason. ``raise_on_reject`` restores the all-or-nothing behaviour when wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def too_long(limits: dict[str, int]) -> Column:
    """True when any listed text column is longer (in characters) than its limit."""
    return F.coalesce(F.greatest(*[F.length(c) > n for c, n in limits.items()], F.lit(False)), F.lit(False))


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def all_null(cols: Sequence[str]) -> Column:
    """True when every one of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def out_of_range(c: str, low: int | None = None, high: int | None = None) -> Column:
    col = F.col(c)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (col < low)
    if high is not None:
        cond = cond | (col > high)
    return F.coalesce(cond, F.lit(False))


def bad_json(c: str) -> Column:
    """True when the text is not NULL and is not exactly one well-formed JSON value.

    JSON readers stop after the first value. Inside brackets, anything behind it is a second element or
    an error, and as an object's member it can't close the brackets itself. Objects may repeat a key.
    """
    text = F.col(c)
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    strict = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string, broken string", strict)
    return text.isNotNull() & ~F.coalesce((elements == 1) & member["broken"].isNull(), F.lit(False))


def with_reference_flag(df: DataFrame, cols: str | Sequence[str], parent: DataFrame,
                        parent_cols: str | Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the (non-NULL) key in ``cols`` is missing from ``parent``.

    A NULL key passes, as with a foreign key. Parent keys are de-duplicated by an aggregate
    whose output is already partitioned for the join, so it costs no extra exchange.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    parent_cols = [parent_cols] if isinstance(parent_cols, str) else list(parent_cols)
    keys = (parent.select(*[F.col(p).alias(f"_k{i}") for i, p in enumerate(parent_cols)])
                  .distinct().withColumn("_found", F.lit(True)))
    cond = [F.col(c) == F.col(f"_k{i}") for i, c in enumerate(cols)]
    joined = df.join(keys, cond, "left")
    missing = ~any_null(cols) & F.col("_found").isNull()
    return joined.withColumn(flag, missing).drop("_found", *[f"_k{i}" for i in range(len(cols))])


def with_repeat_flag(df: DataFrame, key: Column, order_col: str, eligible: Column, flag: str) -> DataFrame:
    """Add boolean ``flag``: among ``eligible`` rows with a non-NULL ``key``, a row with a
    lower ``order_col`` has the same key (the first row wins).

    The first row per key comes from an aggregate (map-side partial, skew-safe) and is
    joined back on (key, order value), a key that spreads evenly even for a hot key.
    """
    tagged = df.withColumn("_key", key).withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    firsts = (tagged.where(F.col("_eligible") & F.col("_key").isNotNull())
                    .groupBy(F.col("_key").alias("_fkey")).agg(F.min(order_col).alias("_first"))
                    .withColumn("_is_first", F.lit(True)))
    joined = tagged.join(firsts, (F.col("_key") == F.col("_fkey")) & (F.col(order_col) == F.col("_first")), "left")
    repeat = F.col("_eligible") & F.col("_key").isNotNull() & F.col("_is_first").isNull()
    return joined.withColumn(flag, repeat).drop("_key", "_fkey", "_first", "_eligible", "_is_first")


def first_failure(rules: Sequence[tuple[str, Column]], ok: str = "ok") -> Column:
    """The reason of the first rule whose condition holds, else ``ok``."""
    expr = None
    for reason, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr.otherwise(ok) if expr is not None else F.lit(ok)


def split(df: DataFrame, outcome: str = "outcome", ok: str = "ok") -> tuple[DataFrame, DataFrame]:
    """(valid rows without the outcome column, rejects with a ``reason`` column)."""
    valid = df.where(F.col(outcome) == ok).drop(outcome)
    rejects = df.where(F.col(outcome) != ok).withColumnRenamed(outcome, "reason")
    return valid, rejects


def raise_on_reject(df: DataFrame, bad: Column, message: str, state: str = "45000") -> DataFrame:
    """Fail the job in the executors if any row is bad (SQLSTATE-style message)."""
    return df.where(F.when(bad, F.raise_error(F.lit(f"[{state}] {message}"))).otherwise(F.lit(True)))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Required columns are present; rejects carry reason 'null_required'."""
    return split(df.withColumn("outcome", first_failure([("null_required", any_null(cols))])))


def check_unique(df: DataFrame, key: Column, order_col: str, existing: DataFrame | None = None,
                 existing_key: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Primary or unique key: the first row per key (lowest ``order_col``) wins; a key that
    already exists in ``existing`` rejects every new row with it. NULL keys pass."""
    flagged = with_repeat_flag(df, key, order_col, F.lit(True), "_dup")
    rules = [("duplicate_key", F.col("_dup"))]
    if existing is not None:
        known = existing.select((existing_key if existing_key is not None else key).alias("_ek")).distinct()
        flagged = (flagged.withColumn("_nk", key).join(known, F.col("_nk") == F.col("_ek"), "left")
                          .withColumn("_exists", F.col("_ek").isNotNull()).drop("_nk", "_ek"))
        rules.insert(0, ("existing_key", F.col("_exists")))
    out = flagged.withColumn("outcome", first_failure(rules)).drop("_dup", "_exists")
    return split(out)


def check_foreign_key(child: DataFrame, parent: DataFrame, cols: str | Sequence[str],
                      ref: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Orphans are rejected with reason 'missing_parent'; a NULL key passes."""
    flagged = with_reference_flag(child, cols, parent, ref, "_orphan")
    return split(flagged.withColumn("outcome", first_failure([("missing_parent", F.col("_orphan"))])).drop("_orphan"))


def check_restrict(parents: DataFrame, key: str, children: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Parent rows that cannot be deleted or re-keyed because a child still references them."""
    refs = None
    for child, col in children:
        keys = child.select(F.col(col).alias(key)).where(F.col(key).isNotNull())
        refs = keys if refs is None else refs.unionByName(keys)
    return parents.join(refs, key, "left_semi")


def check_domain(df: DataFrame, lengths: dict[str, int] | None = None,
                 ranges: dict[str, tuple[int | None, int | None]] | None = None,
                 json_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Maximum text lengths, numeric ranges (unsigned columns) and well-formed JSON."""
    rules = []
    if ranges:
        cond = F.lit(False)
        for c, (lo, hi) in ranges.items():
            cond = cond | out_of_range(c, lo, hi)
        rules.append(("out_of_range", cond))
    if lengths:
        rules.append(("too_long", too_long(lengths)))
    for c in json_cols:
        rules.append(("bad_json", bad_json(c)))
    return split(df.withColumn("outcome", first_failure(rules)))


def require_any(df: DataFrame, cols: Sequence[str], reason: str, mode: str = "split") -> tuple[DataFrame, DataFrame]:
    """Reject rows whose ``cols`` are all NULL; in ``raise`` mode fail the job instead."""
    if mode == "raise":
        df = raise_on_reject(df, all_null(cols), f"{' and '.join(cols)} are all NULL")
    return split(df.withColumn("outcome", first_failure([(reason, all_null(cols))])))
