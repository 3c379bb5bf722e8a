"""Loading the video-model tables under their declared rules.

Every table is read with its declared schema (a stored type that differs fails the load
instead of being coerced). Each row gets an outcome, the first rule it breaks or 'ok';
rows are written unchanged to the table's new location, partitioned by outcome, and rejects also,
with all columns and a ``reason``, to a quarantine beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks import schemas
from relworks.functions.dates import DEFAULT_AS_OF, ntz
from relworks.functions.text import text_key
from relworks.operators.changes import assign_ids
from relworks.operators.quality import (any_null, bad_json, first_failure, out_of_range, split, too_long,
                                        with_reference_flag, with_repeat_flag)
from relworks.session import run_dir
from relworks.sources.dumps import read_dump
from relworks.sources.sinks import read_back, run_concurrently, write_snapshot
from relworks.sources.tables import read_table

LIMITS = schemas.LENGTH_LIMITS


def users_outcomes(users: DataFrame) -> DataFrame:
    """Users with ``outcome``: null_required, too_long, duplicate_email (the lowest id wins
    among rows that passed the earlier rules; emails compare trimmed and case-blind) or ok."""
    missing = any_null(["username", "email", "password_hash"])
    long_text = too_long(LIMITS["users"])
    flagged = with_repeat_flag(users, text_key("email"), "id", ~missing & ~long_text, "_dup")
    return flagged.withColumn("outcome", first_failure([
        ("null_required", missing), ("too_long", long_text), ("duplicate_email", F.col("_dup"))])).drop("_dup")


def imported_users(lines: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Text rows of new users converted to the columns of users, with line and ``outcome``.

    ``omitted`` names the columns that a line leaves out; they take their defaults (created_at
    ``as_of``, is_deleted false, others null), while null text in other columns stays null. Outcomes are
    bad_value, null_required, too_long, duplicate_id, duplicate_email or ok; a value counts as taken
    by a user or by a lower line that passed all earlier checks."""
    def given(column: str, pattern: str, value: Column) -> tuple[Column, Column]:
        text = F.col(column)
        value = F.when(text.rlike(pattern), value)
        return value, text.isNotNull() & value.isNull()

    time = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    number = F.col("id").try_cast("bigint")
    checked = {"id": given("id", r"\A[0-9]{1,18}\z", F.when(number > 0, number)),
               "created_at": given("created_at", time, F.col("created_at").try_cast("timestamp_ntz")),
               "updated_at": given("updated_at", time, F.col("updated_at").try_cast("timestamp_ntz")),
               "is_deleted": given("is_deleted", r"\A[01]\z", F.col("is_deleted") == "1")}
    bad = F.lit(False)
    for _, wrong in checked.values():
        bad = bad | wrong
    defaults = {"created_at": ntz(as_of), "is_deleted": F.lit(False)}
    left_out = {c: F.coalesce(F.array_contains("omitted", c), F.lit(False)) for c in defaults}
    values = {c: F.when(left_out[c], defaults[c]).otherwise(v) if c in defaults else v for c, (v, _) in checked.items()}
    rows = lines.select("line", bad.alias("_bad"), *[values.get(c, F.col(c)).alias(c) for c in users.columns])
    missing, long_text = any_null(["username", "email", "password_hash"]), too_long(LIMITS["users"])
    passed = ~F.col("_bad") & ~missing & ~long_text
    rows = rows.join(users.select(F.col("id").alias("_uid"), F.lit(True).alias("_id_taken")).distinct(), F.col("id") == F.col("_uid"), "left")
    emails = users.select(text_key("email").alias("_uemail"), F.lit(True).alias("_email_taken")).distinct()
    rows = with_repeat_flag(rows.join(emails, text_key("email") == F.col("_uemail"), "left"), F.col("id"), "line", passed, "_same_id")
    same_id = F.col("_id_taken").isNotNull() | F.col("_same_id")
    rows = with_repeat_flag(rows, text_key("email"), "line", passed & ~same_id, "_same_email")
    return rows.withColumn("outcome", first_failure([
        ("bad_value", F.col("_bad")), ("null_required", missing), ("too_long", long_text), ("duplicate_id", same_id),
        ("duplicate_email", F.col("_email_taken").isNotNull() | F.col("_same_email"))])).select("line", *users.columns, "outcome")


def import_user_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the text rows in ``user_imports``: write users with the good rows appended and the
    rejects with their text and reason; return each line's outcome and stored values."""
    out_dir = out_dir or run_dir(spark, "import_user_rows")
    users, lines = read_table(spark, base, "users"), read_table(spark, base, "user_imports")
    judged = imported_users(lines, users).checkpoint(eager=True)
    good = assign_ids(judged.where("outcome = 'ok'"), users, [F.col("line")]).checkpoint(eager=True)
    rejects = judged.where("outcome != 'ok'").select("line", "outcome")
    write_snapshot(users.unionByName(good.select(*users.columns)), f"{out_dir}/users", schemas.USERS)
    write_snapshot(lines.join(rejects.withColumnRenamed("outcome", "reason"), "line"), f"{out_dir}/rejects")
    stored = ("id", "created_at", "updated_at", "is_deleted")
    return good.select("line", "outcome", *stored).unionByName(rejects, allowMissingColumns=True)


def user_data_outcomes(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Profiles with ``outcome``: unknown_user, too_long or ok."""
    flagged = with_reference_flag(profiles, "user_id", users, "id", "_no_user")
    return flagged.withColumn("outcome", first_failure([
        ("unknown_user", F.col("_no_user")), ("too_long", too_long(LIMITS["user_data"]))])).drop("_no_user")


def channels_outcomes(channels: DataFrame, users: DataFrame) -> DataFrame:
    """Channels with ``outcome``: unknown_user, too_long, duplicate_name (case-blind, the
    lowest id wins among rows that passed the earlier rules) or ok."""
    flagged = with_reference_flag(channels, "user_id", users, "id", "_no_user")
    long_text = too_long(LIMITS["channels"])
    flagged = with_repeat_flag(flagged, F.lower("channel_name"), "id", ~F.col("_no_user") & ~long_text, "_dup")
    return flagged.withColumn("outcome", first_failure([
        ("unknown_user", F.col("_no_user")), ("too_long", long_text),
        ("duplicate_name", F.col("_dup"))])).drop("_no_user", "_dup")


def videos_outcomes(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Videos with ``outcome``: unknown_channel, out_of_range, too_long, bad_json or ok."""
    flagged = with_reference_flag(videos, "channel_id", channels, "id", "_no_channel")
    bad_range = out_of_range("viewcount", low=0) | out_of_range("video_length", 0, schemas.MEDIUMINT_UNSIGNED_MAX)
    return flagged.withColumn("outcome", first_failure([
        ("unknown_channel", F.col("_no_channel")), ("out_of_range", bad_range),
        ("too_long", too_long(LIMITS["videos"])), ("bad_json", bad_json("metadata"))])).drop("_no_channel")


def comments_outcomes(comments: DataFrame, users: DataFrame, videos: DataFrame) -> DataFrame:
    """Comments with ``outcome``: unknown_user, unknown_video, too_long or ok.
    The parent pointer is not a reference and is not checked."""
    flagged = with_reference_flag(comments, "user_id", users, "id", "_no_user")
    flagged = with_reference_flag(flagged, "video_id", videos, "id", "_no_video")
    return flagged.withColumn("outcome", first_failure([
        ("unknown_user", F.col("_no_user")), ("unknown_video", F.col("_no_video")),
        ("too_long", too_long(LIMITS["video_comments"]))])).drop("_no_user", "_no_video")


def bridge_outcomes(rows: DataFrame, refs: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows of a bridge table with ``outcome``: missing_reference when a referenced id is
    missing from its parent, else ok."""
    missing = F.lit(False)
    for i, (col, parent) in enumerate(refs):
        rows = with_reference_flag(rows, col, parent, "id", f"_miss{i}")
        missing = missing | F.col(f"_miss{i}")
    return rows.withColumn("outcome", first_failure([("missing_reference", missing)])).drop(
        *[f"_miss{i}" for i in range(len(refs))])


def write_tagged(df: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Write the rows of one table with their ``outcome`` and return them as written.

    All rows go once to ``{out_dir}/{table}``, partitioned by outcome, so the rules run once; the
    partition ``outcome=ok`` is the loaded table. The rejects are then copied from there, with all
    columns and a ``reason``, to ``{out_dir}/{table}_rejects``.
    """
    rows = df.select(*schemas.TABLES[table].fieldNames(), "outcome")
    location = write_snapshot(rows, f"{out_dir}/{table}", partition_by=["outcome"])
    written = read_back(df.sparkSession, location, rows.schema)
    write_snapshot(split(written)[1], f"{location}_rejects")
    return written


def _ingest(spark: SparkSession, outcomes: DataFrame, table: str, key: str, out_key: str,
            out_dir: str | None) -> DataFrame:
    written = write_tagged(outcomes, out_dir or run_dir(spark, f"ingest_{table}"), table)
    return written.select(F.col(key).alias(out_key), "outcome")


def ingest_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load users under their rules; returns (id, outcome) as written."""
    users = read_table(spark, base, "users", check=True)
    return _ingest(spark, users_outcomes(users), "users", "id", "id", out_dir)


def ingest_user_data(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load profiles: the owner must exist and text must fit; returns (user_id, outcome)."""
    profiles = read_table(spark, base, "user_data", check=True)
    users = read_table(spark, base, "users", check=True)
    return _ingest(spark, user_data_outcomes(profiles, users), "user_data", "user_id", "user_id", out_dir)


def ingest_channels(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load channels: existing owner, fitting lengths, unique name; returns (channel_id, outcome)."""
    channels = read_table(spark, base, "channels", check=True)
    users = read_table(spark, base, "users", check=True)
    return _ingest(spark, channels_outcomes(channels, users), "channels", "id", "channel_id", out_dir)


def ingest_videos(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load videos: existing channel, unsigned ranges, lengths, JSON; returns (video_id, outcome)."""
    videos = read_table(spark, base, "videos", check=True)
    channels = read_table(spark, base, "channels", check=True)
    return _ingest(spark, videos_outcomes(videos, channels), "videos", "id", "video_id", out_dir)


def ingest_video_comments(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load comments: existing author and video, text length; returns (comment_id, outcome)."""
    comments = read_table(spark, base, "video_comments", check=True)
    users = read_table(spark, base, "users", check=True)
    videos = read_table(spark, base, "videos", check=True)
    return _ingest(spark, comments_outcomes(comments, users, videos), "video_comments", "id", "comment_id", out_dir)


def model_outcomes(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Outcome-tagged rows of every table of the model, checked against the tables as given."""
    t = {name: read_table(spark, base, name, check=True) for name in schemas.VIDEO_MODEL}
    return {
        "users": users_outcomes(t["users"]),
        "user_data": user_data_outcomes(t["user_data"], t["users"]),
        "channels": channels_outcomes(t["channels"], t["users"]),
        "videos": videos_outcomes(t["videos"], t["channels"]),
        "video_likes": bridge_outcomes(t["video_likes"], [("user_id", t["users"]), ("video_id", t["videos"])]),
        "video_comments": comments_outcomes(t["video_comments"], t["users"], t["videos"]),
        "channel_subscriptions": bridge_outcomes(t["channel_subscriptions"],
                                                 [("user_id", t["users"]), ("channel_id", t["channels"])]),
        "video_categories": t["video_categories"].withColumn("outcome", F.lit("ok")),
        "video_categories_relations": bridge_outcomes(t["video_categories_relations"],
                                                      [("video_id", t["videos"]),
                                                       ("category_id", t["video_categories"])]),
    }


def load_video_hosting_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: validate and write every table of the model, quarantining rejects.

    Returns one row per table with rows read, accepted and rejected, counted from the input
    and from what was written (only file footers are read for this).
    """
    out_dir = out_dir or run_dir(spark, "load_video_hosting_tables")
    tagged = model_outcomes(spark, base)
    written = run_concurrently([lambda n=name, df=df: write_tagged(df, out_dir, n) for name, df in tagged.items()])
    parts = []
    for name, rows in zip(tagged, written):
        kind = F.when(F.col("outcome") == "ok", "accepted").otherwise("rejected")
        parts += [read_table(spark, base, name).select(F.lit(name).alias("table_name"), F.lit("read").alias("kind")),
                  rows.select(F.lit(name).alias("table_name"), kind.alias("kind"))]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"rows_{k}") for k in ("read", "accepted", "rejected")])


_LEN = "coalesce(length({c}) > {n}, false)"


def _too_long_sql(table: str) -> str:
    return " OR ".join(_LEN.format(c=c, n=n) for c, n in schemas.LENGTH_LIMITS[table].items())


COMMENT_DUMP = schemas.struct_of(("id", schemas.L), ("user_id", schemas.L), ("video_id", schemas.L), ("parent_comment", schemas.L), ("comment_text", schemas.S))


def load_comment_dump(spark: SparkSession, dump: str, out_dir: str | None = None) -> DataFrame:
    """Load comments from a text dump (see ``relworks.sources.dumps``): one row per record with its ``outcome``, 'ok' or
    'broken', and for 'ok' its values.

    Accepted comments are written to ``{out_dir}/video_comments``, broken records with their full original text to
    ``{out_dir}/quarantine``. A broken record keeps its comment_id where that can be read.
    """
    out_dir = out_dir or run_dir(spark, "load_comment_dump")
    records = read_dump(spark, dump, COMMENT_DUMP)
    write_snapshot(records.where("NOT broken"), f"{out_dir}/video_comments", COMMENT_DUMP)
    write_snapshot(records.where("broken").select("id", "line"), f"{out_dir}/quarantine")
    broken = read_back(spark, f"{out_dir}/quarantine").select("id", F.lit("broken").alias("outcome"))
    loaded = read_back(spark, f"{out_dir}/video_comments", COMMENT_DUMP).withColumn("outcome", F.lit("ok"))
    return loaded.unionByName(broken, allowMissingColumns=True).select(F.col("id").alias("comment_id"), "outcome", "user_id", "video_id", "parent_comment", "comment_text")


INGEST_USERS_SQL = f"""
WITH f AS (SELECT *, username IS NULL OR email IS NULL OR password_hash IS NULL AS missing,
                  {_too_long_sql('users')} AS long FROM users),
e AS (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS k, min(id) AS first_id
      FROM f WHERE NOT missing AND NOT long GROUP BY 1)
SELECT f.id, CASE WHEN missing THEN 'null_required' WHEN long THEN 'too_long'
                  WHEN f.id <> e.first_id THEN 'duplicate_email' ELSE 'ok' END AS outcome
FROM f LEFT JOIN e ON e.k = lower(regexp_replace(f.email, '^\\s+|\\s+$', '', 'g'))
"""

INGEST_USER_DATA_SQL = f"""
SELECT user_id, CASE WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
                     WHEN {_too_long_sql('user_data')} THEN 'too_long' ELSE 'ok' END AS outcome
FROM user_data
"""

INGEST_CHANNELS_SQL = f"""
WITH f AS (SELECT *, user_id NOT IN (SELECT id FROM users) AS no_user, {_too_long_sql('channels')} AS long
           FROM channels),
n AS (SELECT lower(channel_name) AS k, min(id) AS first_id FROM f WHERE NOT no_user AND NOT long GROUP BY 1)
SELECT f.id AS channel_id, CASE WHEN no_user THEN 'unknown_user' WHEN long THEN 'too_long'
                                WHEN f.id <> n.first_id THEN 'duplicate_name' ELSE 'ok' END AS outcome
FROM f LEFT JOIN n ON n.k = lower(f.channel_name)
"""

INGEST_VIDEOS_SQL = f"""
SELECT id AS video_id,
  CASE WHEN channel_id NOT IN (SELECT id FROM channels) THEN 'unknown_channel'
       WHEN viewcount < 0 OR video_length < 0 OR video_length > 16777215 THEN 'out_of_range'
       WHEN {_too_long_sql('videos')} THEN 'too_long'
       WHEN metadata IS NOT NULL AND NOT coalesce(json_valid(metadata), false) THEN 'bad_json'
       ELSE 'ok' END AS outcome
FROM videos
"""

INGEST_VIDEO_COMMENTS_SQL = f"""
SELECT id AS comment_id,
  CASE WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
       WHEN video_id NOT IN (SELECT id FROM videos) THEN 'unknown_video'
       WHEN {_too_long_sql('video_comments')} THEN 'too_long' ELSE 'ok' END AS outcome
FROM video_comments
"""
