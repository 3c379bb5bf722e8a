"""Aggregate expressions beyond Spark's built-ins: products in two flavours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def product_exact(x: Column) -> Column:
    """Product of ``x`` as a double: any zero gives 0 (so 0 * infinity never yields NaN),
    overflow gives an infinity of the right sign, and an empty group gives NULL."""
    has_zero = F.max(F.when(x == 0, 1).otherwise(0)) == 1
    return F.when(has_zero, F.lit(0.0)).otherwise(F.product(x.cast("double")) + F.lit(0.0))


def log_product(x: Column) -> Column:
    """Product as the exponent of summed natural logarithms, rounded half away from zero.

    Values of 0 or below contribute nothing, as their logarithm is undefined; a group with
    no positive value gives NULL."""
    logs = F.sum(F.when(x > 0, F.ln(x.cast("double"))))
    return F.round(F.exp(logs)).cast("double")
