"""Each user's top messaging friend, kept current while messages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.plans.social import friendships
from relworks.session import run_dir
from relworks.sources.tables import read_table
from relworks.streaming.common import current_rows, publish, run_available, stream_table, write_batch

PAIR_SCHEMA = "user_id long, friend_id long, messages long"


def top_friend_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each user's top messaging friend current as messages arrive.

    Two chained streaming aggregations, all state in Spark's state store. The first counts
    messages from friends (a stream-static semi-join) per (recipient, sender) and appends
    every changed pair total to an intermediate Parquet stream. Totals only grow, so a
    user's best friend is the maximum, over every total ever published for that user, of
    (count, lowest friend id); the second query keeps exactly that maximum per user and
    publishes the changed users, with usernames, to the micro-batch's own folder. The
    current answer is the newest version per user.
    """
    out_dir = out_dir or run_dir(spark, "top_friend_stream")
    friends = friendships(read_table(spark, base, "friend_requests"))
    names = read_table(spark, base, "users").select(F.col("id").alias("friend_id"),
                                                    F.col("username").alias("friend_username"))
    totals_at, top_at = f"{out_dir}/pair_totals", f"{out_dir}/top"

    messages = stream_table(spark, base, "messages", max_files_per_trigger)
    pair_totals = (messages.select(F.col("to_user_id").alias("user_id"), F.col("from_user_id").alias("friend_id"))
                           .join(friends, ["user_id", "friend_id"], "left_semi")
                           .groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("messages")))
    run_available(pair_totals.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, totals_at, batch_id)), f"{out_dir}/_checkpoint_pairs")

    totals = spark.readStream.schema(PAIR_SCHEMA).option("recursiveFileLookup", "true").parquet(totals_at)
    best = (totals.groupBy("user_id")
                  .agg(F.max(F.struct(F.col("messages"), (-F.col("friend_id")).alias("neg_friend"))).alias("b"))
                  .select("user_id", (-F.col("b.neg_friend")).alias("friend_id"), F.col("b.messages").alias("messages")))

    def name_friends(changed: DataFrame, batch_id: int) -> None:
        publish(changed.join(names, "friend_id", "left").select("user_id", "friend_id", "messages", "friend_username"),
                top_at, batch_id, ["user_id"])

    run_available(best.writeStream.outputMode("update").foreachBatch(name_friends), f"{out_dir}/_checkpoint")
    return current_rows(spark, top_at, ["user_id"]).select("user_id", "friend_id", "messages", "friend_username")
