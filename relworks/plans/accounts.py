"""Merging accounts that share an email address."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.functions.text import text_key
from relworks.plans.maintenance import USER_ID_COLUMNS
from relworks.session import run_dir
from relworks.sources.sinks import read_back, run_concurrently, write_snapshot
from relworks.sources.tables import read_table

ACCOUNT_COLUMNS = USER_ID_COLUMNS | {"comment_likes": ["user_id"]}
# Tables in which an account has one row, or one for each value of the named columns.
ONE_PER_ACCOUNT = {"users": [], "user_data": [], "video_likes": ["video_id"], "channel_subscriptions": ["channel_id"],
                   "comment_likes": ["comment_id"]}


def shared_accounts(users: DataFrame) -> DataFrame:
    """(id, survivor) of every account whose email, without case and surrounding white space, is
    also another's; the lowest id survives. Blank emails match nothing."""
    keyed = users.select("id", text_key("email").alias("email")).where("email != ''")
    shared = (keyed.groupBy("email").agg(F.min("id").alias("survivor"), F.max("id").alias("last"))
                   .where("survivor != last").drop("last"))
    return keyed.join(shared, "email").select("id", "survivor")


def merge_rows(df: DataFrame, columns: Sequence[str], accounts: DataFrame, once: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the account ids in ``columns`` replaced by their survivors, and each row's ``fate``:
    'left', 'rewritten' or 'dropped'.

    With ``once``, an account has one row for each value of those columns: of rows that the merge
    brings together, those of the lowest id before stay and the others are dropped as they were.
    Only rows of shared accounts are grouped for that, so no large group forms.
    """
    own = df.columns
    for c in columns:
        df = df.join(accounts.select(F.col("id").alias(f"_old_{c}"), F.col("survivor").alias(f"_new_{c}")), F.col(c) == F.col(f"_old_{c}"), "left")
    dropped = F.lit(False)
    if once is not None:
        [c] = columns
        keys = {f"_new_{c}": "_owner", **{k: f"_same_{k}" for k in once}}
        clashes = (df.where(F.col(f"_new_{c}").isNotNull()).groupBy(*[F.col(k).alias(name) for k, name in keys.items()])
                     .agg(F.min(c).alias("_first"), F.max(c).alias("_last")).where("_first != _last").drop("_last"))
        df = df.join(clashes, [F.col(k) == F.col(name) for k, name in keys.items()], "left")
        dropped = F.coalesce(F.col(c) != F.col("_first"), F.lit(False))

    def merged(c: str) -> Column:
        return F.coalesce(F.col(f"_new_{c}"), F.col(c))

    moved = reduce(Column.__or__, [F.coalesce(merged(c) != F.col(c), F.lit(False)) for c in columns])
    fate = F.when(dropped, "dropped").when(moved, "rewritten").otherwise("left")
    values = [F.when(dropped, F.col(c)).otherwise(merged(c)).alias(c) if c in columns else F.col(c) for c in own]
    return df.select(*values, fate.alias("fate"))


def merge_duplicate_accounts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts that share an email address and move all they own to the surviving one.

    Each table is written once, to ``{out_dir}/{name}``, partitioned by the ``fate`` of its rows; all but the
    partition ``fate=dropped`` is the merged table. Dropped rows are also gathered in
    ``{out_dir}/dropped`` as JSON with their table's name. Returns (table_name, rows_before, dropped,
    rewritten, rows_left), one row per table.
    """
    out_dir = out_dir or run_dir(spark, "merge_duplicate_accounts")
    at = write_snapshot(shared_accounts(read_table(spark, base, "users")), f"{out_dir}/accounts")
    accounts = read_back(spark, at)

    def merge(name: str) -> DataFrame:
        rows = merge_rows(read_table(spark, base, name), ACCOUNT_COLUMNS[name], accounts, ONE_PER_ACCOUNT.get(name))
        return read_back(spark, write_snapshot(rows, f"{out_dir}/{name}", partition_by=["fate"]), rows.schema)

    merged = dict(zip(ACCOUNT_COLUMNS, run_concurrently([lambda n=name: merge(n) for name in ACCOUNT_COLUMNS])))
    dropped = [merged[name].where("fate = 'dropped'").drop("fate").select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("row"))
               for name in ONE_PER_ACCOUNT]
    write_snapshot(reduce(DataFrame.unionByName, dropped), f"{out_dir}/dropped")
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("fate") == "dropped").alias("dropped"),
                     F.count_if(F.col("fate") == "rewritten").alias("rewritten"), F.count_if(F.col("fate") != "dropped").alias("rows_left"))
              for name, df in merged.items()]
    return reduce(DataFrame.unionByName, counts)


def _merged_sql(table: str) -> str:
    columns, once = ACCOUNT_COLUMNS[table], ONE_PER_ACCOUNT.get(table)
    joins = " ".join(f"LEFT JOIN accounts a{i} ON a{i}.id = t.{c}" for i, c in enumerate(columns))
    moved = " OR ".join(f"coalesce(a{i}.survivor, t.{c}) <> t.{c}" for i, c in enumerate(columns))
    dropped = "false"
    if once is not None:
        same = ", ".join([f"coalesce(a0.survivor, t.{columns[0]})", *[f"t.{k}" for k in once]])
        dropped = f"t.{columns[0]} <> min(t.{columns[0]}) OVER (PARTITION BY {same})"
    return f"SELECT '{table}' AS table_name, {dropped} AS dropped, {moved} AS moved FROM {table} t {joins}"


MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
WITH keyed AS (SELECT id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email FROM users),
accounts AS (SELECT id, min(id) OVER (PARTITION BY email) AS survivor FROM keyed WHERE email <> ''),
fates AS ({" UNION ALL ".join(map(_merged_sql, ACCOUNT_COLUMNS))})
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE dropped) AS dropped,
       count(*) FILTER (WHERE moved AND NOT dropped) AS rewritten, count(*) FILTER (WHERE NOT dropped) AS rows_left
FROM fates GROUP BY table_name
"""
