"""Moving accounts with all they own from one database to another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks import schemas
from relworks.operators.changes import Reference, cascade_delete
from relworks.plans.maintenance import MODEL_REFERENCES
from relworks.session import run_dir
from relworks.sources.sinks import read_back, run_concurrently, write_snapshot
from relworks.sources.tables import scan_table

#: The tables that move, and the columns that make up their keys.
KEYS = {"users": ["id"], "user_data": ["user_id"], "channels": ["id"], "videos": ["id"], "video_likes": ["user_id", "video_id"],
        "video_comments": ["id"], "channel_subscriptions": ["user_id", "channel_id"], "comment_likes": ["user_id", "comment_id"],
        "video_categories_relations": ["video_id", "category_id"]}
REFERENCES = [r for r in MODEL_REFERENCES if r.parent in KEYS] + [
    Reference("comment_likes", "user_id", "users"), Reference("comment_likes", "comment_id", "video_comments")]


def largest_country(profiles: DataFrame) -> str | None:
    """The country with most profiles, on a tie the first by code point."""
    row = profiles.where("country IS NOT NULL").groupBy("country").count().orderBy(F.desc("count"), "country").first()
    return row and row["country"]


def relocate_accounts(spark: SparkSession, source: str, target: str, country: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Move the users with a profile in ``country`` (by default the one with most profiles), and every row that
    references a moved one, from database ``source`` to ``target``, which has tables of the same names and columns.

    All new tables are written beside the old ones first, from one snapshot. Only then both databases'
    tables are pointed to them, so a run that stops before can simply be repeated. If a moved key is already
    in the target, the job fails while both databases are as they were. Old files stay. Returns
    (table_name, rows_before, rows_moved, rows_left), one row per table.
    """
    out_dir = out_dir or run_dir(spark, "relocate_accounts")
    tables = {name: scan_table(spark, f"{source}.{name}") for name in KEYS}
    country = largest_country(tables["user_data"]) if country is None else country
    movers = tables["user_data"].where(F.col("country") == country).select(F.col("user_id").alias("_mover")).distinct()
    tables["users"] = tables["users"].join(movers, F.col("id") == F.col("_mover"), "left")

    def keep(name: str, rows: DataFrame) -> DataFrame:
        rows = rows.drop("_mover")
        return read_back(spark, write_snapshot(rows, f"{out_dir}/{source}/{name}", partition_by=["fate"]), rows.schema)

    marked = cascade_delete(tables, REFERENCES, {"users": F.col("_mover").isNotNull()}, keep)
    moved = {name: rows.where("fate != 'left'").drop("fate") for name, rows in marked.items()}
    present = {name: scan_table(spark, f"{target}.{name}") for name in KEYS}
    taken = run_concurrently([lambda n=name: not moved[n].join(present[n], KEYS[n], "left_semi").isEmpty() for name in KEYS])
    if any(taken):
        raise ValueError(f"keys of moved rows are already in {target}: {[name for name, clash in zip(KEYS, taken) if clash]}")
    run_concurrently([lambda n=name: write_snapshot(present[n].unionByName(moved[n]), f"{out_dir}/{target}/{n}", schemas.TABLES[n]) for name in KEYS])
    run_concurrently([lambda n=name: write_snapshot(marked[n].where("fate = 'left'"), f"{out_dir}/{source}_left/{n}", schemas.TABLES[n]) for name in KEYS])
    for name in KEYS:  # arrivals first, so that no row is ever in neither database
        spark.sql(f"ALTER TABLE {target}.{name} SET LOCATION '{out_dir}/{target}/{name}'")
    for name in KEYS:
        spark.sql(f"ALTER TABLE {source}.{name} SET LOCATION '{out_dir}/{source}_left/{name}'")
    counts = [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("fate") != "left").alias("rows_moved"),
                       F.count_if(F.col("fate") == "left").alias("rows_left")) for name, rows in marked.items()]
    return reduce(DataFrame.unionByName, counts)
