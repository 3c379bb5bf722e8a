"""Text normalisation used for keys that compare without case or surrounding space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def text_key(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(strip_space(c))


def approved(status: str | Column) -> Column:
    """True when a friend request status is 'approved' in any case or padding; NULL is not."""
    return F.coalesce(text_key(status) == F.lit("approved"), F.lit(False))
