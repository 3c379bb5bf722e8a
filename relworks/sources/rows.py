"""Bulk loading of text rows into a typed table.

Values arrive as text (positional or by column name) and are cast to the declared types;
a non-NULL value that does not convert makes the row a reject with the failing columns
named, instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load_rows(raw: DataFrame, schema: T.StructType, by_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): ``raw`` text columns cast to ``schema``.

    With ``by_position`` the i-th raw column feeds the i-th schema field; otherwise columns
    are matched by name and missing ones are NULL. Booleans accept true/false and 1/0.
    Rejects keep the raw text plus ``reason`` listing the columns that failed to convert.
    """
    names = raw.columns
    casts, failures = [], []
    for i, field in enumerate(schema.fields):
        if by_position:
            source = F.col(names[i]) if i < len(names) else F.lit(None).cast("string")
        else:
            source = F.col(field.name) if field.name in names else F.lit(None).cast("string")
        text = F.trim(source.cast("string"))
        if isinstance(field.dataType, T.BooleanType):
            value = (F.when(F.lower(text).isin("1", "true"), F.lit(True))
                      .when(F.lower(text).isin("0", "false"), F.lit(False)))
        else:
            value = text.try_cast(field.dataType)
        casts.append(value.alias(field.name))
        failures.append(F.when(text.isNotNull() & value.isNull(), F.lit(field.name)))
    tagged = raw.select("*", F.concat_ws(",", *failures).alias("_failed"), *[c.alias(f"_v{i}") for i, c in
                                                                          enumerate(casts)])
    bad = F.col("_failed") != ""
    rows = tagged.where(~bad).select(*[F.col(f"_v{i}").alias(f.name) for i, f in enumerate(schema.fields)])
    rejects = tagged.where(bad).select(*names, F.concat(F.lit("bad_value:"), F.col("_failed")).alias("reason"))
    return rows, rejects
