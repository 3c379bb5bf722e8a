r"""Text dumps: one record a line, fields separated by tabs.

A null field is ``\N``. Backslashes, tabs and line breaks inside a field are written ``\\``, ``\t``, ``\n`` and
``\r``, so a line is always one whole record, and a damaged record can't reach into the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that separate records and fields, and how they are written within a field.
ESCAPED = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
NULL = "\\N"


def record(df: DataFrame) -> Column:
    """The line of each row of ``df``."""
    def field(name: str) -> Column:
        text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit("\\\\"))
        return F.coalesce(reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPED.items(), text), F.lit(NULL))

    return F.concat_ws("\t", *map(field, df.columns))


def _plain(field: Column) -> Column:
    """A field as it was. Between doubled backslashes every other one begins an escape."""
    parts = F.transform(F.split(field, r"\\\\"), lambda p: reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), ESCAPED.items(), p))
    return F.when(field != NULL, F.array_join(parts, "\\"))


def read_dump(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The records of a dump with the types of ``schema``, and with ``line``, their full text, and ``broken``: the
    record has too few or too many fields, or one that doesn't convert. Fields that are there and convert have values also then."""
    fields = F.split("value", "\t", -1)
    lines = spark.read.text(location).select(F.col("value").alias("line"), fields.alias("fields"))
    values = {f.name: _plain(F.get("fields", F.lit(i))).try_cast(f.dataType) for i, f in enumerate(schema.fields)}
    typed = lines.select(*[v.alias(name) for name, v in values.items()], "line", "fields")
    unread = [F.coalesce(F.get("fields", F.lit(i)) != NULL, F.lit(True)) & F.col(f.name).isNull() for i, f in enumerate(schema.fields)]
    return typed.withColumn("broken", reduce(Column.__or__, unread, F.size("fields") != len(schema.fields))).drop("fields")
