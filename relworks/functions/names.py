"""Display names and greetings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fullname(first: str | Column = "firstname", username: str | Column = "username",
             last: str | Column = "lastname") -> Column:
    """``First "username" Last``; a missing first or last name drops out with its space.

    A missing username makes the whole name NULL. Empty strings are kept as they are.
    """
    first, username, last = (F.col(c) if isinstance(c, str) else c for c in (first, username, last))
    quoted = F.concat(F.lit('"'), username, F.lit('"'))
    return F.when(username.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", first, quoted, last))


# Greeting texts by part of day: hours 0-5, 6-11, 12-17 and 18-23.
GREETING_NIGHT = "Доброй ночи"
GREETING_MORNING = "Доброе утро"
GREETING_AFTERNOON = "Добрый день"
GREETING_EVENING = "Добрый вечер"


def greeting(ts: str | Column) -> Column:
    """Greeting for the hour of ``ts``; NULL time gives NULL."""
    hour = F.hour(F.col(ts) if isinstance(ts, str) else ts)
    return (F.when(hour < 6, GREETING_NIGHT)
            .when(hour < 12, GREETING_MORNING)
            .when(hour < 18, GREETING_AFTERNOON)
            .when(hour < 24, GREETING_EVENING))
