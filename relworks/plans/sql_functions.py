"""The site's display names and greetings as functions that SQL users call by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relworks.functions.names import GREETING_AFTERNOON, GREETING_EVENING, GREETING_MORNING, GREETING_NIGHT
from relworks.sources.tables import table_path


def publish_functions(spark: SparkSession, base: str) -> None:
    """Create ``get_fullname(user_id)`` and ``hello(moment)`` in the current database, replacing older ones.

    ``get_fullname`` looks the user up in the users table in ``base``: null for a null or unknown id. Spark
    turns the lookup into one join, however many rows it is called on, so a whole column costs no more than
    joining the tables by hand. ``hello`` greets by the hour: null for null.
    """
    users = f"parquet.`{table_path(base, 'users').replace('`', '``')}`"
    # An id names one user; the minimum only tells Spark that a lookup gives one value.
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION get_fullname(user_id BIGINT) RETURNS STRING
        COMMENT 'First name, username in double quotes and last name of a user'
        RETURN SELECT min(CASE WHEN u.username IS NOT NULL THEN concat_ws(' ', u.firstname, concat('"', u.username, '"'), u.lastname) END)
               FROM {users} u WHERE u.id = get_fullname.user_id""")
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION hello(moment TIMESTAMP_NTZ) RETURNS STRING
        COMMENT 'Greeting for the time of day'
        RETURN CASE WHEN hour(moment) < 6 THEN '{GREETING_NIGHT}' WHEN hour(moment) < 12 THEN '{GREETING_MORNING}'
                    WHEN hour(moment) < 18 THEN '{GREETING_AFTERNOON}' WHEN hour(moment) < 24 THEN '{GREETING_EVENING}' END""")


def greet_message_recipients(spark: SparkSession, base: str) -> DataFrame:
    """Every message's recipient by display name, with the greeting for the hour it was sent."""
    publish_functions(spark, base)
    return spark.sql("SELECT id AS message_id, get_fullname(to_user_id) AS fullname, hello(created_at) AS greeting FROM {messages}",
                     messages=spark.read.parquet(table_path(base, "messages")))


GREET_MESSAGE_RECIPIENTS_SQL = """
SELECT m.id AS message_id,
       CASE WHEN u.username IS NOT NULL THEN concat_ws(' ', u.firstname, '"' || u.username || '"', u.lastname) END AS fullname,
       CASE WHEN hour(m.created_at) < 6 THEN 'Доброй ночи' WHEN hour(m.created_at) < 12 THEN 'Доброе утро'
            WHEN hour(m.created_at) < 18 THEN 'Добрый день' WHEN hour(m.created_at) < 24 THEN 'Добрый вечер' END AS greeting
FROM messages m LEFT JOIN users u ON u.id = m.to_user_id
"""
