"""Streaming jobs over the raw reaction request stream."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relworks import schemas
from relworks.functions.dates import ntz, utc_instant
from relworks.plans.reactions import OUTCOME_SCHEMA, distinct_requests, outcomes, with_latest_before
from relworks.session import run_dir
from relworks.sources.sinks import read_back, read_if_exists
from relworks.sources.tables import read_table
from relworks.streaming.archive import append_requests, read_archive
from relworks.streaming.common import current_rows, latest_per_key, publish, run_available, store, stored_rows, stream_table, write_batch


#: Parts of the stored set of counted pairs; each holds an equal share, so more serve a longer history.
PAIR_PARTS = 64
PAIR_SCHEMA = schemas.struct_of(("user_id", schemas.L), ("video_id", schemas.L), ("part", T.IntegerType()))
COUNT_SCHEMA = schemas.struct_of(("video_id", schemas.L), ("reactions", schemas.L))
ARRIVED_SCHEMA = schemas.struct_of(("seq", schemas.L), ("video_id", schemas.L), ("requested_at", schemas.TS))
WINDOW_SCHEMA = schemas.struct_of(("window_start", schemas.TS), ("video_id", schemas.L), ("requests", schemas.L))
#: Outcomes are stored in parts of so many consecutive seqs, of which a micro-batch reads those that its own seqs fall into.
SEQ_PART = 10_000_000
JUDGED_SCHEMA = T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("part", T.LongType())])
LATEST_SCHEMA = schemas.struct_of(("latest", schemas.TS), ("batch_id", schemas.L))


def archive_like_requests(spark: SparkSession, base: str, out_dir: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append raw requests to a compressed, append-only archive partitioned by request date.

    Exact replays are archived once. A retried micro-batch replaces exactly its own folder, so a restart
    never writes a row twice, and no state grows with the stream (see ``relworks.streaming.archive``).
    Returns the archive as read back.
    """
    out_dir = out_dir or run_dir(spark, "archive_like_requests")
    requests = stream_table(spark, base, "like_requests", max_files_per_trigger)
    run_available(requests.writeStream.foreachBatch(lambda batch, batch_id: append_requests(batch, out_dir, batch_id)), f"{out_dir}/_checkpoint")
    return read_archive(spark, out_dir)


def hourly_video_requests_stream(spark: SparkSession, base: str, late_days: int = 31,
                                 out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per video per hour of request time, accepting rows up to ``late_days`` late.

    A row is dropped when it is more than ``late_days`` older than the latest request before it in
    seq order, in its own micro-batch or an earlier one. The stream's state only recognises
    replays, within the same horizon. Each micro-batch writes its counts per window; windows that
    no later row can change are then summed and written to ``closed_windows`` once. Now and then the
    open windows are summed too, and earlier counts aren't read again. Every output
    has its own ``batch_id=N`` folder, which a retried micro-batch replaces. Returns the closed
    windows and those still open.
    """
    out_dir = out_dir or run_dir(spark, "hourly_video_requests_stream")
    counts_at, closed_at, latest_at = (f"{out_dir}/{name}" for name in ("counts", "closed_windows", "latest"))
    horizon = F.make_dt_interval(F.lit(late_days))

    def latest_until(batch_id: int) -> dt.datetime | None:
        """The latest request time in micro-batches before ``batch_id``, as the last of them wrote it."""
        last = read_if_exists(spark, f"{latest_at}/batch_id={batch_id - 1}", LATEST_SCHEMA)
        if last is not None:
            return last.first()["latest"]
        seen = read_if_exists(spark, latest_at, LATEST_SCHEMA)
        return None if seen is None else seen.where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]

    def is_closed(latest: dt.datetime | None) -> Column:
        return F.lit(False) if latest is None else F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= ntz(latest) - horizon

    def summed(windows: DataFrame) -> DataFrame:
        return windows.groupBy("window_start", "video_id").agg(F.sum("requests").alias("requests"))

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ARRIVED_SCHEMA.fieldNames()), f"{out_dir}/arrived", batch_id)
        arrived = read_back(spark, f"{out_dir}/arrived/batch_id={batch_id}", ARRIVED_SCHEMA)
        newest = arrived.agg(F.max("requested_at")).first()[0]
        if newest is None:
            return
        before = latest_until(batch_id)
        latest = newest if before is None else max(before, newest)
        limit = F.greatest("latest_before", F.lit(None).cast("timestamp_ntz") if before is None else ntz(before)) - horizon
        kept = with_latest_before(arrived).where(F.col("video_id").isNotNull() & F.coalesce(F.col("requested_at") >= limit, F.lit(True)))
        new = (kept.groupBy(F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("window_start"), "video_id")
                   .agg(F.count(F.lit(1)).alias("requests")).sortWithinPartitions("window_start"))
        store(new, counts_at, batch_id, WINDOW_SCHEMA, needed=lambda rows: summed(rows.where(~is_closed(latest))))
        counts = stored_rows(spark, counts_at, batch_id, WINDOW_SCHEMA)
        write_batch(summed(counts.where(is_closed(latest) & ~is_closed(before))), closed_at, batch_id)
        write_batch(spark.createDataFrame([(latest,)], "latest timestamp_ntz"), latest_at, batch_id)

    requests = (stream_table(spark, base, "like_requests", max_files_per_trigger)
                .withColumn("event_time", utc_instant("requested_at"))
                # A second more than the horizon: the watermark itself drops rows that are exactly as old.
                .withWatermark("event_time", f"{late_days * 86400 + 1} seconds")
                .dropDuplicates(["seq", "event_time"]))
    run_available(requests.writeStream.foreachBatch(count), f"{out_dir}/_checkpoint")
    counts = stored_rows(spark, counts_at, sys.maxsize, WINDOW_SCHEMA)
    if counts is None:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    still_open = summed(counts.where(~is_closed(latest_until(sys.maxsize))))
    return read_back(spark, closed_at, WINDOW_SCHEMA).drop("batch_id").unionByName(still_open)


def like_counter_stream(spark: SparkSession, base: str, out_dir: str | None = None,
        max_files_per_trigger: int | None = None, dedupe_within: str | None = None) -> DataFrame:
    """Count distinct known (user, video) pairs per video as requests stream in.

    A pair never counts twice, whatever its reaction and however late it repeats. The pairs counted so
    far are a stored set, partitioned by a hash of the pair; a micro-batch collapses its own copies
    before any shuffle and then reads only the parts of the set that its pairs fall into, so no
    state grows in the executors. Each micro-batch writes to folders of its own, which a
    retried one replaces, and publishes the changed counts; the current count is the newest per video.
    ``dedupe_within`` (for example "30 days") remembers pairs only so long, in the stream's state, at the price of
    counting a pair again when it repeats after that horizon.
    """
    out_dir = out_dir or run_dir(spark, "like_counter_stream")
    users, videos = read_table(spark, base, "users"), read_table(spark, base, "videos")
    requests = stream_table(spark, base, "like_requests", max_files_per_trigger).where("user_id IS NOT NULL AND video_id IS NOT NULL")
    if dedupe_within:
        requests = (requests.withColumn("event_time", utc_instant("requested_at")).withWatermark("event_time", dedupe_within)
                            .dropDuplicatesWithinWatermark(["user_id", "video_id"]))

    def count(batch: DataFrame, batch_id: int) -> None:
        pairs = (batch.select("user_id", "video_id").distinct()
                      .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
                      .join(videos.select(F.col("id").alias("video_id")), "video_id", "left_semi"))
        if not dedupe_within:
            write_batch(pairs.withColumn("part", F.pmod(F.xxhash64("user_id", "video_id"), F.lit(PAIR_PARTS)).cast("int")), f"{out_dir}/arrived", batch_id)
            arrived = read_back(spark, f"{out_dir}/arrived/batch_id={batch_id}", PAIR_SCHEMA)
            parts = [r[0] for r in arrived.select("part").distinct().collect()]
            earlier = stored_rows(spark, f"{out_dir}/pairs", batch_id - 1, PAIR_SCHEMA)
            if earlier is not None:
                arrived = arrived.join(earlier.where(F.col("part").isin(parts)), ["user_id", "video_id"], "left_anti")
            store(arrived, f"{out_dir}/pairs", batch_id, PAIR_SCHEMA, ["part"])
            pairs = read_back(spark, f"{out_dir}/pairs/changed/batch_id={batch_id}", PAIR_SCHEMA)
        added = pairs.groupBy("video_id").agg(F.count(F.lit(1)).alias("added"))
        before = stored_rows(spark, f"{out_dir}/counts", batch_id - 1, COUNT_SCHEMA)
        if before is not None:
            added = added.join(latest_per_key(before, ["video_id"]), "video_id", "left")
        total = F.col("added") + (F.coalesce("reactions", F.lit(0)) if before is not None else 0)
        publish(added.select("video_id", total.alias("reactions")), f"{out_dir}/counts", batch_id, ["video_id"])

    run_available(requests.writeStream.foreachBatch(count), f"{out_dir}/_checkpoint")
    return current_rows(spark, f"{out_dir}/counts", ["video_id"]).select("video_id", "reactions")


def like_outcomes_stream(spark: SparkSession, base: str, out_dir: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply requests as they arrive, giving each the outcome the batch job would.

    Copies of a request collapse before any shuffle, and requests that an earlier micro-batch has
    judged are recognised among the stored outcomes of their range of seqs, so no state
    grows in the executors. The rest is judged against the stored reactions of its own pairs, those
    accepted by earlier micro-batches included; its outcomes and accepted reactions go to
    ``batch_id=N`` folders that a retried batch overwrites, so no request is lost or applied twice.
    The stored reactions after the stream are the static table plus the ``accepted`` folder.
    """
    out_dir = out_dir or run_dir(spark, "like_outcomes_stream")
    likes, users, videos = (read_table(spark, base, n) for n in ("video_likes", "users", "videos"))
    accepted_at, outcomes_at = f"{out_dir}/accepted", f"{out_dir}/outcomes"
    part = F.floor(F.coalesce("seq", F.lit(0)) / SEQ_PART).cast("bigint")

    def unjudged(arrived: DataFrame, batch_id: int) -> DataFrame:
        judged = read_if_exists(spark, outcomes_at, JUDGED_SCHEMA)
        if judged is None:
            return arrived
        parts = [r[0] for r in arrived.select(part).distinct().collect()]
        known = judged.where((F.col("batch_id") < batch_id) & F.col("part").isin(parts)).select(F.col("seq").alias("known_seq"))
        write_batch(arrived.join(known, F.col("seq").eqNullSafe(F.col("known_seq")), "left_anti"), f"{out_dir}/new", batch_id)
        return read_back(spark, f"{out_dir}/new/batch_id={batch_id}", schemas.LIKE_REQUESTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(distinct_requests(batch), f"{out_dir}/arrived", batch_id)
        arrived = unjudged(read_back(spark, f"{out_dir}/arrived/batch_id={batch_id}", schemas.LIKE_REQUESTS), batch_id)
        earlier = read_if_exists(spark, accepted_at)
        current = likes.select("user_id", "video_id", "is_dislike")
        if earlier is not None:
            current = current.unionByName(earlier.where(F.col("batch_id") < batch_id)
                                                 .select("user_id", "video_id", "is_dislike"))
        current = current.join(arrived.select("user_id", "video_id").distinct(), ["user_id", "video_id"], "left_semi")
        write_batch(outcomes(arrived, current, users, videos).withColumn("part", part), outcomes_at, batch_id, ["part"])
        judged = read_back(spark, outcomes_at, JUDGED_SCHEMA).where(F.col("batch_id") == batch_id)
        write_batch(judged.where(F.col("outcome") == "ok")
                          .select("user_id", "video_id", F.coalesce("is_dislike", F.lit(False)).alias("is_dislike")),
                    accepted_at, batch_id)

    requests = stream_table(spark, base, "like_requests", max_files_per_trigger)
    run_available(requests.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    judged = read_if_exists(spark, outcomes_at, JUDGED_SCHEMA)
    return spark.createDataFrame([], OUTCOME_SCHEMA) if judged is None else judged.select(*OUTCOME_SCHEMA.fieldNames())


ARCHIVE_LIKE_REQUESTS_SQL = """
SELECT DISTINCT seq, user_id, video_id, is_dislike, client, requested_at, CAST(requested_at AS DATE) AS request_date
FROM like_requests
"""

HOURLY_VIDEO_REQUESTS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM like_requests),
m AS (SELECT *, max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT date_trunc('hour', requested_at) AS window_start, video_id, count(*) AS requests
FROM m WHERE video_id IS NOT NULL AND (prior IS NULL OR requested_at >= prior - INTERVAL 31 DAY)
GROUP BY 1, 2
"""

LIKE_COUNTER_STREAM_SQL = """
SELECT video_id, count(DISTINCT user_id) AS reactions FROM like_requests
WHERE user_id IN (SELECT id FROM users) AND video_id IN (SELECT id FROM videos)
GROUP BY video_id
"""
