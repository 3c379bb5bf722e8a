"""Reaction requests: cleaning the raw stream and applying it to stored reactions.

The batch that applies requests is the set-based form of a per-request procedure that
inserts a reaction and raises the video's counter inside one transaction. Here a whole
request table gets one outcome per request in one plan, and only 'ok' requests feed the
new reactions and the counters, so nothing needs to be rolled back.

Outcome of a request, first that applies: 'null_key', 'unknown_user', 'unknown_video',
'duplicate' (the pair is already stored, or a request with a lower seq has it), 'ok'.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relworks import schemas
from relworks.functions.dates import DEFAULT_AS_OF, ntz
from relworks.functions.text import text_key
from relworks.operators.ids import dense_ids
from relworks.operators.relational import top_n, top_n_per_group
from relworks.session import run_dir
from relworks.sources.sinks import read_back, write_snapshot
from relworks.sources.tables import read_table, read_tables

REQUEST_COLUMNS = ["seq", "user_id", "video_id", "is_dislike", "client", "requested_at"]
OUTCOME_SCHEMA = schemas.struct_of(("seq", schemas.L), ("user_id", schemas.L), ("video_id", schemas.L),
                                   ("is_dislike", schemas.B), ("outcome", schemas.S))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Exact replays count once. Rows that share a seq are copies, so seq is the key."""
    return requests.dropDuplicates(["seq"])


def first_per_pair(requests: DataFrame) -> DataFrame:
    """(user_id, video_id, first_seq) for every non-null pair (partial aggregation)."""
    return (requests.where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull())
                    .groupBy("user_id", "video_id").agg(F.min("seq").alias("first_seq")))


def outcomes(requests: DataFrame, likes: DataFrame, users: DataFrame, videos: DataFrame,
             keep: Sequence[str] = ()) -> DataFrame:
    """One outcome per distinct request: (seq, user_id, video_id, is_dislike, outcome, *keep).

    Every step tolerates a hot key. Replays collapse in map-side partial aggregation on seq
    before any row is shuffled, however many copies one request has; the first seq of each
    (user, video) pair is a partial-aggregated minimum, not a window; user, video and
    stored-pair existence are checked once per distinct pair; and the pair facts join back
    to the requests on the pair, a join that adaptive execution splits when one pair or one
    hot video's pairs dominate.
    """
    cols = ["seq", "user_id", "video_id", "is_dislike", *keep]
    reqs = distinct_requests(requests.select(*cols))
    pairs = first_per_pair(requests)  # copies can't change a minimum, so they needn't go first
    user_ids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("user_known"))
    video_ids = videos.select(F.col("id").alias("video_id"), F.lit(True).alias("video_known"))
    stored = likes.select("user_id", "video_id", F.lit(True).alias("stored")).dropDuplicates(["user_id", "video_id"])
    facts = (pairs.join(user_ids, "user_id", "left")
                  .join(video_ids, "video_id", "left")
                  .join(stored, ["user_id", "video_id"], "left"))
    judged = reqs.join(facts, ["user_id", "video_id"], "left")
    outcome = (F.when(F.col("user_id").isNull() | F.col("video_id").isNull(), "null_key")
                .when(F.col("user_known").isNull(), "unknown_user")
                .when(F.col("video_known").isNull(), "unknown_video")
                .when(F.col("stored").isNotNull() | (F.col("seq") != F.col("first_seq")), "duplicate")
                .otherwise("ok"))
    return judged.select("seq", "user_id", "video_id", "is_dislike", outcome.alias("outcome"), *keep)


def accepted_per_video(outcome_rows: DataFrame) -> DataFrame:
    """(video_id, added): 'ok' requests per video, likes and dislikes alike."""
    return (outcome_rows.where(F.col("outcome") == "ok")
                        .groupBy("video_id").agg(F.count(F.lit(1)).alias("added")))


def apply_outcomes(outcome_rows: DataFrame, likes: DataFrame, videos: DataFrame,
                   as_of: str | Column = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """New video_likes (stored plus one row per 'ok'; NULL is_dislike stored as false) and
    videos with raised counters; updated_at becomes ``as_of`` where the counter changed."""
    new_likes = (outcome_rows.where(F.col("outcome") == "ok")
                             .select("user_id", "video_id", F.coalesce("is_dislike", F.lit(False)).alias("is_dislike")))
    all_likes = likes.select("user_id", "video_id", "is_dislike").unionByName(new_likes)
    added = accepted_per_video(outcome_rows).withColumnRenamed("video_id", "id")
    changed = F.col("added").isNotNull()
    new_videos = (videos.join(added, "id", "left")
                        .withColumns({"likes_count": F.when(changed, F.coalesce("likes_count", F.lit(0)) + F.col("added"))
                                                      .otherwise(F.col("likes_count")),
                                      "updated_at": F.when(changed, ntz(as_of)).otherwise(F.col("updated_at"))})
                        .select(*schemas.VIDEOS.fieldNames()))
    return all_likes, new_videos


def _batch_inputs(spark: SparkSession, base: str):
    return read_tables(spark, base, "like_requests", "video_likes", "users", "videos")


def store_by_pair(likes: DataFrame, table: str, location: str, buckets: int = 200) -> None:
    """Create catalog table ``table`` with the reactions, in buckets by user and video and sorted within them.

    Jobs that look reactions up by pair then read each bucket where it is needed, without shuffling the
    table. It takes at least as many buckets as the session has shuffle partitions."""
    pair = ["user_id", "video_id"]
    likes.repartition(buckets, *pair).write.bucketBy(buckets, *pair).sortBy(*pair).saveAsTable(table, format="parquet", mode="errorifexists", path=location)


def add_likes_batch(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                    out_dir: str | None = None, stored: str | None = None) -> DataFrame:
    """Apply the request table to stored reactions as one batch. These are the video_likes in
    ``base``, or those in the catalog table ``stored`` (see ``store_by_pair``).

    Outcomes are written first; the new video_likes and videos tables are then derived from
    the written outcomes, so both outputs come from one snapshot even if a task is retried.
    Everything goes to new locations under ``out_dir``; a rerun recomputes the same outputs.
    """
    out_dir = out_dir or run_dir(spark, "add_likes_batch")
    requests, likes, users, videos = _batch_inputs(spark, base)
    likes = likes if stored is None else spark.table(stored)
    write_snapshot(outcomes(requests, likes, users, videos), f"{out_dir}/outcomes", OUTCOME_SCHEMA)
    written = read_back(spark, f"{out_dir}/outcomes", OUTCOME_SCHEMA)
    new_likes, new_videos = apply_outcomes(written, likes, videos, as_of)
    write_snapshot(new_likes, f"{out_dir}/video_likes", schemas.VIDEO_LIKES)
    write_snapshot(new_videos, f"{out_dir}/videos", schemas.VIDEOS)
    return written


def video_counters_after_likes(spark: SparkSession, base: str) -> DataFrame:
    """Every video's like counter after the request batch (stored NULL read as 0)."""
    requests, likes, users, videos = _batch_inputs(spark, base)
    added = accepted_per_video(outcomes(requests, likes, users, videos))
    return (videos.select(F.col("id").alias("video_id"), "likes_count")
                  .join(added, "video_id", "left")
                  .select("video_id",
                          (F.coalesce("likes_count", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("likes_count"),
                          F.coalesce(F.col("added") > 0, F.lit(False)).alias("changed")))


def assign_reaction_ids(spark: SparkSession, base: str, start: int = 0) -> DataFrame:
    """Dense surrogate ids start+1, start+2, ... for accepted requests in seq order."""
    requests, likes, users, videos = _batch_inputs(spark, base)
    ok = outcomes(requests, likes, users, videos).where(F.col("outcome") == "ok").select("seq", "user_id", "video_id")
    return dense_ids(ok, [F.col("seq")], "reaction_id", start=start).select("reaction_id", "seq", "user_id", "video_id")


def daily_accepted_likes(spark: SparkSession, base: str) -> DataFrame:
    """Per request date: requests, accepted likes, accepted dislikes and refusals."""
    requests, likes, users, videos = _batch_inputs(spark, base)
    out = (outcomes(requests, likes, users, videos, keep=["requested_at"])
           .withColumn("request_date", F.to_date("requested_at")))
    ok = F.col("outcome") == "ok"
    disliked = F.coalesce(F.col("is_dislike"), F.lit(False))
    return out.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok & ~disliked, 1)).alias("accepted_likes"),
        F.count(F.when(ok & disliked, 1)).alias("accepted_dislikes"),
        F.count(F.when(~ok, 1)).alias("refused"))


def weekly_trending_videos(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Per ISO week (named by its Monday), the ``n`` videos that gained most accepted likes."""
    requests, likes, users, videos = _batch_inputs(spark, base)
    liked = (outcomes(requests, likes, users, videos, keep=["requested_at"])
             .where((F.col("outcome") == "ok") & ~F.coalesce(F.col("is_dislike"), F.lit(False)))
             .withColumn("week_start", F.date_trunc("week", "requested_at").cast("date")))
    gained = liked.groupBy("week_start", "video_id").agg(F.count(F.lit(1)).alias("gained"))
    ranked = top_n_per_group(gained, ["week_start"], [F.col("gained").desc(), F.col("video_id").asc()], n)
    return ranked.select("week_start", "rank", "video_id", "gained")


def dedupe_like_requests(spark: SparkSession, base: str) -> DataFrame:
    """The first request of every non-null (user, video) pair, replays removed.

    One aggregate keeps each pair's row with the lowest seq; frequent pairs collapse before
    the shuffle.
    """
    requests = read_table(spark, base, "like_requests").where("user_id IS NOT NULL AND video_id IS NOT NULL")
    rest = [c for c in REQUEST_COLUMNS if c not in ("user_id", "video_id", "seq")]
    first = requests.groupBy("user_id", "video_id").agg(F.min(F.struct("seq", *rest)).alias("first"))
    return first.select("user_id", "video_id", "first.*").select(*REQUEST_COLUMNS)


def with_latest_before(requests: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Distinct requests with ``latest_before``, the latest time among requests with lower seq.

    A running maximum in seq order without a single-task window: requests are cut into
    seq buckets as wide as the square root of the range of seq, so that neither the rows of a
    bucket nor the table of buckets grow large; each bucket's maximum feeds a prefix maximum
    over that table, and a window inside each bucket adds the rest.
    """
    if bucket_width is None:
        span = requests.agg(F.max("seq") - F.min("seq")).first()[0] or 0
        bucket_width = max(1 << 12, math.isqrt(span))
    bucketed = distinct_requests(requests).withColumn("_bucket", F.floor(F.col("seq") / F.lit(bucket_width)))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max("requested_at").alias("_bmax"))
    before = per_bucket.select("_bucket", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prefix"))
    inside = F.max("requested_at").over(
        Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    return (bucketed.withColumn("_inside", inside).join(before, "_bucket")
                    .select(*requests.columns, F.greatest("_prefix", "_inside").alias("latest_before")))


def late_requests(requests: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Requests whose time is earlier than the latest time among requests with lower seq."""
    lag = F.timestamp_diff("SECOND", F.col("requested_at"), F.col("latest_before")).cast("bigint")
    return (with_latest_before(requests.select("seq", "requested_at"), bucket_width)
            .where(F.col("requested_at") < F.col("latest_before")).select("seq", "requested_at", lag.alias("lag_seconds")))


def late_like_requests(spark: SparkSession, base: str) -> DataFrame:
    """Reaction requests that arrived late relative to requests received before them."""
    return late_requests(read_table(spark, base, "like_requests"))


def top_requested_videos(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` videos with the most distinct requests (unknown videos count)."""
    reqs = distinct_requests(read_table(spark, base, "like_requests")).where(F.col("video_id").isNotNull())
    per_video = reqs.groupBy("video_id").agg(F.count(F.lit(1)).alias("requests"))
    head = top_n(per_video, [F.col("requests").desc(), F.col("video_id").asc()], n, position="rank")
    return head.select("rank", "video_id", "requests")


def client_request_mix(spark: SparkSession, base: str) -> DataFrame:
    """Requests, dislikes and share of all requests per normalised client name."""
    reqs = distinct_requests(read_table(spark, base, "like_requests"))
    per_client = reqs.groupBy(text_key("client").alias("client")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("is_dislike") == F.lit(True), 1)).alias("dislikes"))
    total = F.sum("requests").over(Window.partitionBy())  # over one row per client
    return per_client.withColumn("share", (F.col("requests") / total).cast("double"))


def client_acceptance(spark: SparkSession, base: str) -> DataFrame:
    """Per normalised client application: distinct requests, how many the batch accepts,
    and the acceptance rate, to spot clients that send replays, unknown ids or repeats."""
    requests, likes, users, videos = _batch_inputs(spark, base)
    judged = outcomes(requests, likes, users, videos, keep=["client"])
    return (judged.groupBy(text_key("client").alias("client"))
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count(F.when(F.col("outcome") == "ok", 1)).alias("accepted"))
                  .withColumn("acceptance", (F.col("accepted") / F.col("requests")).cast("double")))


_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM like_requests),
p AS (SELECT user_id, video_id, min(seq) AS first_seq FROM r
      WHERE user_id IS NOT NULL AND video_id IS NOT NULL GROUP BY 1, 2),
o AS (
  SELECT r.*, CASE
    WHEN r.user_id IS NULL OR r.video_id IS NULL THEN 'null_key'
    WHEN r.user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
    WHEN r.video_id NOT IN (SELECT id FROM videos) THEN 'unknown_video'
    WHEN EXISTS (SELECT 1 FROM video_likes l WHERE l.user_id = r.user_id AND l.video_id = r.video_id)
         OR r.seq <> p.first_seq THEN 'duplicate'
    ELSE 'ok' END AS outcome
  FROM r LEFT JOIN p ON p.user_id = r.user_id AND p.video_id = r.video_id)
"""

ADD_LIKES_BATCH_SQL = _OUTCOMES_SQL + "SELECT seq, user_id, video_id, is_dislike, outcome FROM o"

VIDEO_COUNTERS_AFTER_LIKES_SQL = _OUTCOMES_SQL + """
, a AS (SELECT video_id, count(*) AS added FROM o WHERE outcome = 'ok' GROUP BY video_id)
SELECT v.id AS video_id, coalesce(v.likes_count, 0) + coalesce(a.added, 0) AS likes_count,
       coalesce(a.added > 0, false) AS changed
FROM videos v LEFT JOIN a ON a.video_id = v.id
"""

ASSIGN_REACTION_IDS_SQL = _OUTCOMES_SQL + """
SELECT row_number() OVER (ORDER BY seq) AS reaction_id, seq, user_id, video_id FROM o WHERE outcome = 'ok'
"""

DAILY_ACCEPTED_LIKES_SQL = _OUTCOMES_SQL + """
SELECT CAST(requested_at AS DATE) AS request_date, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'ok' AND is_dislike IS NOT TRUE) AS accepted_likes,
       count(*) FILTER (WHERE outcome = 'ok' AND is_dislike IS TRUE) AS accepted_dislikes,
       count(*) FILTER (WHERE outcome <> 'ok') AS refused
FROM o GROUP BY 1
"""

WEEKLY_TRENDING_VIDEOS_SQL = _OUTCOMES_SQL + """
, g AS (SELECT CAST(date_trunc('week', requested_at) AS DATE) AS week_start, video_id, count(*) AS gained
        FROM o WHERE outcome = 'ok' AND is_dislike IS NOT TRUE GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY gained DESC, video_id) AS rank FROM g)
SELECT week_start, CAST(rank AS INTEGER) AS rank, video_id, gained FROM k WHERE rank <= 10
"""

DEDUPE_LIKE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM like_requests WHERE user_id IS NOT NULL AND video_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, video_id ORDER BY seq) AS rn FROM r)
SELECT seq, user_id, video_id, is_dislike, client, requested_at FROM k WHERE rn = 1
"""

LATE_LIKE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, requested_at FROM like_requests),
m AS (SELECT *, max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT seq, requested_at, CAST(epoch(prior) - epoch(requested_at) AS BIGINT) AS lag_seconds
FROM m WHERE requested_at < prior
"""

TOP_REQUESTED_VIDEOS_SQL = """
WITH r AS (SELECT DISTINCT * FROM like_requests WHERE video_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, video_id) AS INTEGER) AS rank, video_id, count(*) AS requests
FROM r GROUP BY video_id ORDER BY count(*) DESC, video_id LIMIT 20
"""

CLIENT_REQUEST_MIX_SQL = """
WITH r AS (SELECT DISTINCT * FROM like_requests)
SELECT lower(trim(client, ' \t\n\r')) AS client, count(*) AS requests,
       count(*) FILTER (WHERE is_dislike IS TRUE) AS dislikes,
       count(*)::DOUBLE / (SELECT count(*) FROM r) AS share
FROM r GROUP BY 1
"""

CLIENT_ACCEPTANCE_SQL = _OUTCOMES_SQL + """
SELECT lower(trim(client, ' \t\n\r')) AS client, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'ok') AS accepted,
       (count(*) FILTER (WHERE outcome = 'ok'))::DOUBLE / count(*) AS acceptance
FROM o GROUP BY 1
"""
