"""How long users stay active after signing up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.sources.tables import read_table, read_tables


def _month(time: str) -> Column:
    return (F.year(time) * 12 + F.month(time) - 1).alias("month")


def cohort_retention(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Active users of each sign-up month in each calendar month since, from ``activities``
    (user_id, month counted from year 0). Each user's month counts once, however active they were."""
    cohorts = users.where("created_at IS NOT NULL").select(F.col("id").alias("user_id"), _month("created_at").alias("joined"))
    sizes = cohorts.groupBy("joined").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (activities.where("user_id IS NOT NULL AND month IS NOT NULL").distinct().join(cohorts, "user_id")
                        .where("month >= joined").groupBy("joined", (F.col("month") - F.col("joined")).cast("int").alias("months_since"))
                        .agg(F.count(F.lit(1)).alias("active_users")))
    first_day = F.make_date(F.floor(F.col("joined") / 12).cast("int"), F.col("joined") % 12 + 1, F.lit(1))
    return active.join(sizes, "joined").select(first_day.alias("cohort_month"), "months_since", "cohort_users", "active_users",
                                               (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def signup_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Retention by comments, messages and reaction requests."""
    comments, messages, requests = read_tables(spark, base, "video_comments", "messages", "like_requests")
    activities = (comments.select("user_id", _month("created_at"))
                  .unionByName(messages.select(F.col("from_user_id").alias("user_id"), _month("created_at")))
                  .unionByName(requests.select("user_id", _month("requested_at"))))
    return cohort_retention(read_table(spark, base, "users"), activities)


SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (SELECT id, date_trunc('month', created_at)::date AS m FROM users WHERE created_at IS NOT NULL),
s AS (SELECT m, count(*) AS n FROM c GROUP BY m),
a AS (SELECT user_id AS u, created_at AS t FROM video_comments UNION ALL SELECT from_user_id, created_at FROM messages
      UNION ALL SELECT user_id, requested_at FROM like_requests)
SELECT c.m, datediff('month', c.m, a.t::date)::int, any_value(s.n), count(DISTINCT c.id), count(DISTINCT c.id) / any_value(s.n)
FROM a JOIN c ON c.id = a.u JOIN s ON s.m = c.m WHERE a.t >= c.m GROUP BY 1, 2
"""
