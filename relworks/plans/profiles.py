"""People reports: ages, birthdays, genders, display names and the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.functions.dates import DEFAULT_AS_OF, completed_years, month_name, ntz, same_day_in_year, weekday_name
from relworks.functions.names import fullname
from relworks.operators.relational import filter_regex
from relworks.sources.tables import read_table, read_tables


def with_age(profiles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profiles with a known birthday and their age in completed years at ``as_of``."""
    return (profiles.where(F.col("birthday").isNotNull())
                    .withColumn("age", completed_years("birthday", ntz(as_of))))


def younger_than(spark: SparkSession, base: str, years: int = 10, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profiles whose owners are younger than ``years`` completed years at ``as_of``."""
    profiles = read_table(spark, base, "user_data")
    return with_age(profiles, as_of).where(F.col("age") < years).select("user_id", "birthday", "age")


def average_age(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean age in completed years over profiles with a birthday (unrounded)."""
    profiles = read_table(spark, base, "user_data")
    return with_age(profiles, as_of).agg(F.avg("age").cast("double").alias("average_age"))


def average_birth_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean calendar year of birth, rounded half away from zero."""
    profiles = read_table(spark, base, "user_data")
    return profiles.agg(F.round(F.avg(F.year("birthday"))).cast("bigint").alias("average_year"))


def filter_birth_months(spark: SparkSession, base: str, pattern: str = "^(may|august)$") -> DataFrame:
    """Profiles whose birth month name matches an anchored pattern (May or August by default)."""
    profiles = read_table(spark, base, "user_data").withColumn("month_name", month_name("birthday"))
    return filter_regex(profiles, "month_name", pattern).select("user_id", "birthday", "month_name")


def birthdays_by_weekday(spark: SparkSession, base: str, year: int = 2019) -> DataFrame:
    """Birthdays per weekday once moved into ``year``; 29 February in a common year is NULL."""
    profiles = read_table(spark, base, "user_data").where(F.col("birthday").isNotNull())
    day = weekday_name(same_day_in_year("birthday", year)).alias("day_name")
    return profiles.groupBy(day).agg(F.count(F.lit(1)).alias("birthdays"))


def gender_totals(spark: SparkSession, base: str) -> DataFrame:
    """Profiles per stored gender value, compared exactly; NULL is its own group."""
    profiles = read_table(spark, base, "user_data")
    return profiles.groupBy("gender").agg(F.count(F.lit(1)).alias("total"))


def likes_per_gender(likes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Likes given per gender of the liking user; the NULL gender group counts 0.

    Likes are summed per user before the join, so a very active user is one row.
    """
    per_user = (likes.where(~F.coalesce(F.col("is_dislike"), F.lit(False)))
                     .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    joined = per_user.join(profiles.select("user_id", "gender"), "user_id")
    return joined.groupBy("gender").agg(
        F.coalesce(F.sum(F.when(F.col("gender").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("likes"))


def likes_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Number of likes given by users of each gender."""
    likes, profiles = read_tables(spark, base, "video_likes", "user_data")
    return likes_per_gender(likes, profiles)


def likes_received_by_young_users(spark: SparkSession, base: str, years: int = 10,
                                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Likes received on videos whose channel owner is under ``years`` at ``as_of``.

    Likes are first counted per video (partial aggregation absorbs hot videos); the
    young-owner filter then runs as semi-joins on channels and videos.
    """
    likes, videos, channels, profiles = read_tables(spark, base, "video_likes", "videos", "channels", "user_data")
    young = with_age(profiles, as_of).where(F.col("age") < years).select("user_id")
    young_channels = channels.join(young, "user_id", "left_semi").select(F.col("id").alias("channel_id"))
    young_videos = videos.join(young_channels, "channel_id", "left_semi").select(F.col("id").alias("video_id"))
    per_video = (likes.where(~F.coalesce(F.col("is_dislike"), F.lit(False)))
                      .groupBy("video_id").agg(F.count(F.lit(1)).alias("n")))
    received = per_video.join(young_videos, "video_id", "left_semi")
    return received.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_of_likes_below_10"))


def register_directory_views(spark: SparkSession, base: str) -> None:
    """Register the user directory (``full_user_info``) and the per-gender profile count
    (``gender_aggregate_info``) as named views for SQL users."""
    from relworks.sources.sinks import register_view
    users, profiles = read_tables(spark, base, "users", "user_data")
    register_view("full_user_info", directory(users, profiles).drop("user_id"))
    register_view("gender_aggregate_info", profiles.groupBy("gender").agg(F.count(F.lit(1)).alias("total")))


def publish_user_views(spark: SparkSession, base: str) -> DataFrame:
    """Publish the directory views and report each one's columns and rows, as SQL users see them."""
    register_directory_views(spark, base)
    reports = [spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("view_name"), F.array(*map(F.lit, spark.table(name).columns)).alias("column_names"), "rows")
        for name in ("full_user_info", "gender_aggregate_info")]
    return reports[0].unionByName(reports[1])


def user_fullname(spark: SparkSession, base: str) -> DataFrame:
    """Display name per user: first name, nickname in double quotes, last name."""
    users = read_table(spark, base, "users")
    return users.select(F.col("id").alias("user_id"), fullname().alias("fullname"))


def directory(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users that have a profile, with display name, email and profile fields."""
    u = users.select(F.col("id").alias("user_id"), fullname().alias("fullname"), "email", "is_deleted")
    p = profiles.select("user_id", "gender", "birthday", "country", "hometown", "bio")
    return (u.join(p, "user_id")
             .select("user_id", "fullname", "email", "gender", "birthday", "country", "hometown", "bio", "is_deleted"))


def full_user_info(spark: SparkSession, base: str) -> DataFrame:
    """The user directory view (users with a profile; deleted users kept)."""
    users, profiles = read_tables(spark, base, "users", "user_data")
    return directory(users, profiles)


def users_without_profile(spark: SparkSession, base: str) -> DataFrame:
    """Users with no profile row, who are missing from the directory view."""
    users, profiles = read_tables(spark, base, "users", "user_data")
    return (users.join(profiles.select(F.col("user_id").alias("id")), "id", "left_anti")
                 .select(F.col("id").alias("user_id"), "username", "is_deleted"))


def users_with_channels(spark: SparkSession, base: str) -> DataFrame:
    """Users who own at least one channel, once each."""
    users, channels = read_tables(spark, base, "users", "channels")
    return (users.join(channels.select(F.col("user_id").alias("id")), "id", "left_semi")
                 .select(F.col("id").alias("user_id"), "username"))


def channel_owner_directory(spark: SparkSession, base: str) -> DataFrame:
    """Channel owners with display name and how many channels and videos they run."""
    users, channels, videos = read_tables(spark, base, "users", "channels", "videos")
    per_channel = videos.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n_videos"))
    per_owner = (channels.select(F.col("id").alias("channel_id"), "user_id")
                         .join(per_channel, "channel_id", "left")
                         .groupBy("user_id")
                         .agg(F.count(F.lit(1)).alias("channels"),
                              F.coalesce(F.sum("n_videos"), F.lit(0)).cast("bigint").alias("videos")))
    owners = users.select(F.col("id").alias("user_id"), fullname().alias("fullname"))
    return owners.join(per_owner, "user_id").select("user_id", "fullname", "channels", "videos")


_AGE_SQL = ("(year(TIMESTAMP '2025-01-01 00:00:00') - year(birthday) - CASE WHEN 101 < "
            "month(birthday) * 100 + day(birthday) THEN 1 ELSE 0 END)")

YOUNGER_THAN_SQL = f"""
SELECT user_id, birthday, CAST({_AGE_SQL} AS INTEGER) AS age
FROM user_data WHERE birthday IS NOT NULL AND {_AGE_SQL} < 10
"""

AVERAGE_AGE_SQL = f"SELECT avg({_AGE_SQL})::DOUBLE AS average_age FROM user_data WHERE birthday IS NOT NULL"

AVERAGE_BIRTH_YEAR_SQL = "SELECT CAST(round(avg(year(birthday))) AS BIGINT) AS average_year FROM user_data"

FILTER_BIRTH_MONTHS_SQL = """
SELECT user_id, birthday, lower(monthname(birthday)) AS month_name
FROM user_data WHERE month(birthday) IN (5, 8)
"""

BIRTHDAYS_BY_WEEKDAY_SQL = """
SELECT CASE WHEN month(birthday) = 2 AND day(birthday) = 29 THEN NULL
            ELSE dayname(make_date(2019, month(birthday), day(birthday))) END AS day_name,
       count(*) AS birthdays
FROM user_data WHERE birthday IS NOT NULL GROUP BY 1
"""

GENDER_TOTALS_SQL = "SELECT gender, count(*) AS total FROM user_data GROUP BY gender"

LIKES_BY_GENDER_SQL = """
SELECT p.gender, count(p.gender) AS likes
FROM video_likes l JOIN user_data p ON p.user_id = l.user_id
WHERE l.is_dislike IS NOT TRUE GROUP BY p.gender
"""

LIKES_RECEIVED_BY_YOUNG_USERS_SQL = f"""
SELECT count(*) AS n_of_likes_below_10 FROM video_likes l
WHERE l.is_dislike IS NOT TRUE AND l.video_id IN (
  SELECT v.id FROM videos v WHERE v.channel_id IN (
    SELECT c.id FROM channels c WHERE c.user_id IN (
      SELECT user_id FROM user_data WHERE birthday IS NOT NULL AND {_AGE_SQL} < 10)))
"""

_FULLNAME_SQL = """CASE WHEN username IS NULL THEN NULL
  WHEN firstname IS NULL AND lastname IS NULL THEN '"' || username || '"'
  WHEN firstname IS NULL THEN '"' || username || '" ' || lastname
  WHEN lastname IS NULL THEN firstname || ' "' || username || '"'
  ELSE firstname || ' "' || username || '" ' || lastname END"""

USER_FULLNAME_SQL = f"SELECT id AS user_id, {_FULLNAME_SQL} AS fullname FROM users"

FULL_USER_INFO_SQL = f"""
SELECT u.id AS user_id, {_FULLNAME_SQL} AS fullname, u.email, p.gender, p.birthday, p.country,
       p.hometown, p.bio, u.is_deleted
FROM users u JOIN user_data p ON p.user_id = u.id
"""

USERS_WITHOUT_PROFILE_SQL = """
SELECT id AS user_id, username, is_deleted FROM users
WHERE id NOT IN (SELECT user_id FROM user_data WHERE user_id IS NOT NULL)
"""

USERS_WITH_CHANNELS_SQL = "SELECT id AS user_id, username FROM users WHERE id IN (SELECT user_id FROM channels)"

CHANNEL_OWNER_DIRECTORY_SQL = f"""
SELECT u.id AS user_id, {_FULLNAME_SQL} AS fullname,
       (SELECT count(*) FROM channels c WHERE c.user_id = u.id) AS channels,
       (SELECT count(*) FROM videos v JOIN channels c ON c.id = v.channel_id WHERE c.user_id = u.id) AS videos
FROM users u WHERE u.id IN (SELECT user_id FROM channels)
"""
