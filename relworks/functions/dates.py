"""Date and time expressions: instants, completed years, legacy text timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Legacy day.month.year text: day and month with or without a leading zero, four-digit year,
# hour with or without a leading zero, two-digit minute.
LEGACY_TIMESTAMP_PATTERN = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | dt.datetime | Column | None = None) -> Column:
    """A TIMESTAMP_NTZ literal. ``None`` means the current local time, truncated to seconds."""
    if value is None:
        return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_instant(ts: str | Column) -> Column:
    """The zoned instant whose UTC wall clock is the zone-less ``ts`` (for event-time
    watermarks and windows, which need zoned timestamps), in any session time zone."""
    seconds = F.timestamp_diff("SECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), _col(ts))
    return F.timestamp_seconds(seconds)


def completed_years(birthday: str | Column, as_of: str | Column) -> Column:
    """Whole years from ``birthday`` to ``as_of``: the year difference, less one when the
    (month, day) of ``as_of`` comes before that of the birthday. A 29 February birthday
    completes its year on 1 March in common years; future birthdays give negative ages."""
    b, a = _col(birthday), _col(as_of)
    not_reached = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(not_reached, 1).otherwise(0)).cast("int")


def same_day_in_year(d: str | Column, year: int | Column) -> Column:
    """The date with the month and day of ``d`` in ``year``; NULL for 29 February in a common year."""
    d = _col(d)
    y = F.lit(year) if isinstance(year, int) else year
    return F.try_make_timestamp_ntz(y, F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: str | Column) -> Column:
    """Full English month name in lower case ('may')."""
    return F.lower(F.date_format(_col(d), "MMMM"))


def parse_legacy_timestamp(text: str | Column) -> Column:
    """Parse ``d.M.yyyy H:mm`` text to TIMESTAMP_NTZ; anything else, or a date or time that
    does not exist such as 31.2.2021 or 24:00, gives NULL. Parts are assembled directly,
    so the result does not depend on the session time zone."""
    t = _col(text)
    part = [F.regexp_extract(t, LEGACY_TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 6)]
    day, month, year, hour, minute = part
    built = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(t.rlike(LEGACY_TIMESTAMP_PATTERN), built)
