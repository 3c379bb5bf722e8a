"""The social side: friendships, direct messages and friend-request housekeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.functions.dates import parse_legacy_timestamp
from relworks.functions.names import greeting
from relworks.functions.text import approved
from relworks.operators.graph import connected_components
from relworks.operators.overlap import most_in_common
from relworks.session import run_dir
from relworks.sources.sinks import read_back, write_snapshot
from relworks.sources.tables import read_table, read_tables
from relworks import schemas


def friendships(requests: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) in both directions of every approved request."""
    ok = requests.where(approved("status")).select("initiator_user_id", "target_user_id")
    both = (ok.select(F.col("initiator_user_id").alias("user_id"), F.col("target_user_id").alias("friend_id"))
              .unionByName(ok.select(F.col("target_user_id").alias("user_id"),
                                     F.col("initiator_user_id").alias("friend_id"))))
    return both.distinct()


def friends_of(spark: SparkSession, base: str) -> DataFrame:
    """All friendships from approved friend requests, in both directions."""
    return friendships(read_table(spark, base, "friend_requests"))


def suggest_friends(requests: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, suggested_id, common): for each user the ``n`` people who share most friends
    with them and aren't their friends yet; ties go to the smaller id."""
    friends = friendships(requests)
    best = most_in_common(friends.select(F.col("user_id").alias("item"), F.col("friend_id").alias("grp")), n,
                          taken=friends.select(F.col("user_id").alias("item"), F.col("friend_id").alias("other")))
    return best.select(F.col("item").alias("user_id"), "rank", F.col("other").alias("suggested_id"), "common")


def friend_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Ten people for every user to befriend, by the number of friends they share."""
    return suggest_friends(read_table(spark, base, "friend_requests"))


def top_friends(requests: DataFrame, messages: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, the friend who sent them most messages (lowest friend id on ties).

    Messages are counted per (recipient, sender) pair first, the pair counts are
    semi-joined to friendships, and the best friend per user is a max over a struct,
    which aggregates partially instead of sorting each user's friends in one task.
    """
    per_pair = (messages.groupBy(F.col("to_user_id").alias("user_id"), F.col("from_user_id").alias("friend_id"))
                        .agg(F.count(F.lit(1)).alias("messages")))
    from_friends = per_pair.join(friendships(requests), ["user_id", "friend_id"], "left_semi")
    best = (from_friends.groupBy("user_id")
                        .agg(F.max(F.struct(F.col("messages"), (-F.col("friend_id")).alias("neg_friend"))).alias("b"))
                        .select("user_id", (-F.col("b.neg_friend")).alias("friend_id"), F.col("b.messages").alias("messages")))
    names = users.select(F.col("id").alias("friend_id"), F.col("username").alias("friend_username"))
    return best.join(names, "friend_id", "left").select("user_id", "friend_id", "messages", "friend_username")


def top_friend(spark: SparkSession, base: str) -> DataFrame:
    """For every user, the friend who sent that user the most direct messages."""
    requests, messages, users = read_tables(spark, base, "friend_requests", "messages", "users")
    return top_friends(requests, messages, users)


def conversation_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per unordered pair of users, by direction, with first and last time."""
    messages = read_table(spark, base, "messages")
    a = F.least("from_user_id", "to_user_id")
    b = F.greatest("from_user_id", "to_user_id")
    return (messages.groupBy(a.alias("user_a"), b.alias("user_b"))
                    .agg(F.count(F.when(F.col("from_user_id") == a, 1)).alias("a_to_b"),
                         F.count(F.when(F.col("from_user_id") == b, 1)).alias("b_to_a"),
                         F.min("created_at").alias("first_at"),
                         F.max("created_at").alias("last_at")))


def mutual_friend_requests(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of different users who each sent the other a request (any status).

    One aggregation per unordered pair counts both directions, so no self-join is needed.
    """
    requests = read_table(spark, base, "friend_requests").where(
        F.col("initiator_user_id") != F.col("target_user_id"))
    a = F.least("initiator_user_id", "target_user_id")
    b = F.greatest("initiator_user_id", "target_user_id")
    forward = F.col("initiator_user_id") < F.col("target_user_id")
    return (requests.groupBy(a.alias("user_a"), b.alias("user_b"))
                    .agg(F.count(F.when(forward, 1)).alias("up"), F.count(F.when(~forward, 1)).alias("down"),
                         F.count(F.lit(1)).alias("requests"))
                    .where((F.col("up") > 0) & (F.col("down") > 0))
                    .select("user_a", "user_b", "requests"))


def friend_components(spark: SparkSession, base: str) -> DataFrame:
    """Friendship circles: connected components of the approved friendship graph."""
    requests = read_table(spark, base, "friend_requests")
    ok = requests.where(approved("status"))
    edges = ok.select(F.col("initiator_user_id").alias("a"), F.col("target_user_id").alias("b"))
    nodes = (ok.select(F.col("initiator_user_id").alias("node"))
               .unionByName(ok.select(F.col("target_user_id").alias("node"))))
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
                .select(F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"))


def counted_lookup(table: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value, matches): one row per key with how many rows of ``table`` carry it."""
    return table.groupBy(key).agg(F.first(value).alias(value), F.count(F.lit(1)).alias("matches"))


def single_match(value: str, matches: str, what: str, key: str) -> Column:
    """``value``, failing the job in the executors when the looked-up key matched more than
    one row (evaluated after the join, so only keys that are actually looked up count)."""
    return (F.when(F.col(matches) > 1,
                   F.raise_error(F.concat(F.lit(f"{what} matches more than one row: "), F.col(key).cast("string"))))
             .otherwise(F.col(value)))


def messages_with_party_names(spark: SparkSession, base: str) -> DataFrame:
    """Sender and recipient usernames of every message, one users lookup in two roles.

    The lookup is aggregated per id, so a message can never be repeated by a repeated id;
    a message whose sender or recipient id is held by several users fails the job instead.
    """
    messages, users = read_tables(spark, base, "messages", "users")
    names = counted_lookup(users, "id", "username")
    sender = names.select(F.col("id").alias("from_user_id"), F.col("username").alias("from_name"),
                          F.col("matches").alias("from_matches"))
    recipient = names.select(F.col("id").alias("to_user_id"), F.col("username").alias("to_name"),
                             F.col("matches").alias("to_matches"))
    joined = (messages.select(F.col("id").alias("message_id"), "from_user_id", "to_user_id")
                      .join(sender, "from_user_id", "left")
                      .join(recipient, "to_user_id", "left"))
    return joined.select("message_id",
                         single_match("from_name", "from_matches", "users.id", "from_user_id").alias("from_username"),
                         single_match("to_name", "to_matches", "users.id", "to_user_id").alias("to_username"))


def greeting_by_message_hour(spark: SparkSession, base: str) -> DataFrame:
    """The greeting matching the hour each message was sent."""
    messages = read_table(spark, base, "messages")
    return messages.select(F.col("id").alias("message_id"), greeting("created_at").alias("greeting"))


def migrate_dates(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert legacy ``d.M.yyyy H:mm`` text to a timestamp in place.

    Returns (rows, rejects). NULL text stays NULL and is valid; any other text that is not a
    valid date and time is rejected with its original text and a reason.
    """
    parsed = requests.withColumn("_parsed", parse_legacy_timestamp("requested_at"))
    bad = F.col("requested_at").isNotNull() & F.col("_parsed").isNull()
    rows = (parsed.where(~bad)
                  .select("initiator_user_id", "target_user_id", "status", F.col("_parsed").alias("requested_at")))
    rejects = parsed.where(bad).drop("_parsed").withColumn("reason", F.lit("invalid_datetime"))
    return rows, rejects


def migrate_request_dates(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Migrate friend_requests.requested_at to a timestamp; writes the migrated table and
    the rejects under ``out_dir`` and returns the migrated table as written."""
    out_dir = out_dir or run_dir(spark, "migrate_request_dates")
    rows, rejects = migrate_dates(read_table(spark, base, "friend_requests"))
    write_snapshot(rejects, f"{out_dir}/friend_requests_rejects")
    write_snapshot(rows, f"{out_dir}/friend_requests")
    migrated = schemas.struct_of(("initiator_user_id", schemas.L), ("target_user_id", schemas.L),
                               ("status", schemas.S), ("requested_at", schemas.TS))
    return read_back(spark, f"{out_dir}/friend_requests", migrated)


FRIENDS_OF_SQL = """
WITH ok AS (SELECT initiator_user_id a, target_user_id b FROM friend_requests
            WHERE lower(trim(status)) = 'approved')
SELECT a AS user_id, b AS friend_id FROM ok UNION SELECT b, a FROM ok
"""

FRIEND_SUGGESTIONS_SQL = """
WITH ok AS (SELECT initiator_user_id a, target_user_id b FROM friend_requests
            WHERE lower(trim(status)) = 'approved'),
fr AS (SELECT a AS user_id, b AS friend_id FROM ok UNION SELECT b, a FROM ok),
p AS (SELECT x.user_id, y.user_id AS suggested_id, count(*) AS common FROM fr x JOIN fr y USING (friend_id)
      WHERE x.user_id != y.user_id GROUP BY 1, 2)
SELECT user_id, (row_number() OVER w)::int AS rank, suggested_id, common FROM p
WHERE NOT EXISTS (SELECT 1 FROM fr WHERE fr.user_id = p.user_id AND fr.friend_id = p.suggested_id)
WINDOW w AS (PARTITION BY user_id ORDER BY common DESC, suggested_id) QUALIFY row_number() OVER w <= 10
"""

TOP_FRIEND_SQL = """
WITH ok AS (SELECT initiator_user_id a, target_user_id b FROM friend_requests
            WHERE lower(trim(status)) = 'approved'),
fr AS (SELECT a AS user_id, b AS friend_id FROM ok UNION SELECT b, a FROM ok),
cnt AS (SELECT f.user_id, f.friend_id, count(*) AS messages
        FROM fr f JOIN messages m ON m.from_user_id = f.friend_id AND m.to_user_id = f.user_id
        GROUP BY f.user_id, f.friend_id),
best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY messages DESC, friend_id) rn FROM cnt)
SELECT b.user_id, b.friend_id, b.messages, u.username AS friend_username
FROM best b LEFT JOIN users u ON u.id = b.friend_id WHERE rn = 1
"""

CONVERSATION_PAIR_COUNTS_SQL = """
SELECT least(from_user_id, to_user_id) AS user_a, greatest(from_user_id, to_user_id) AS user_b,
       count(*) FILTER (WHERE from_user_id = least(from_user_id, to_user_id)) AS a_to_b,
       count(*) FILTER (WHERE from_user_id = greatest(from_user_id, to_user_id)) AS b_to_a,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM messages GROUP BY 1, 2
"""

MUTUAL_FRIEND_REQUESTS_SQL = """
SELECT least(initiator_user_id, target_user_id) AS user_a, greatest(initiator_user_id, target_user_id) AS user_b,
       count(*) AS requests
FROM friend_requests WHERE initiator_user_id <> target_user_id
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE initiator_user_id < target_user_id) > 0
   AND count(*) FILTER (WHERE initiator_user_id > target_user_id) > 0
"""

MESSAGES_WITH_PARTY_NAMES_SQL = """
SELECT m.id AS message_id, f.username AS from_username, t.username AS to_username
FROM messages m LEFT JOIN users f ON f.id = m.from_user_id LEFT JOIN users t ON t.id = m.to_user_id
"""

GREETING_BY_MESSAGE_HOUR_SQL = """
SELECT id AS message_id,
       CASE WHEN hour(created_at) < 6 THEN 'Доброй ночи' WHEN hour(created_at) < 12 THEN 'Доброе утро'
            WHEN hour(created_at) < 18 THEN 'Добрый день' WHEN hour(created_at) < 24 THEN 'Добрый вечер' END AS greeting
FROM messages
"""

MIGRATE_REQUEST_DATES_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(requested_at, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                 THEN try_strptime(requested_at, '%d.%m.%Y %H:%M') END AS t
  FROM friend_requests)
SELECT initiator_user_id, target_user_id, status, CAST(t AS TIMESTAMP) AS requested_at
FROM p WHERE requested_at IS NULL OR t IS NOT NULL
"""
