"""Table scans.

A table lives at ``{base}/{name}.parquet`` (a file or a folder of part files). Tables of the
video model are read with their declared schema, so a type change in storage fails loudly
instead of being inferred, and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relworks import schemas


class SchemaMismatch(ValueError):
    """Stored column types differ from the declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of a Parquet table or of a registered table/view name (``db.table`` allowed)."""
    if "/" in location or location.endswith(".parquet"):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)
    return spark.table(location)


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Compare the stored schema (Parquet footers only) with the declared one."""
    declared = schemas.TABLES[name]
    stored = spark.read.parquet(table_path(base, name)).schema
    if _comparable(stored) != _comparable(declared):
        raise SchemaMismatch(f"{name}: stored {stored.simpleString()} != declared {declared.simpleString()}")


def read_table(spark: SparkSession, base: str, name: str, check: bool = False) -> DataFrame:
    """Read one table of the model, with its declared schema when it has one."""
    if check:
        check_schema(spark, base, name)
    return scan_table(spark, table_path(base, name), schemas.TABLES.get(name))


def read_tables(spark: SparkSession, base: str, *names: str, check: bool = False) -> list[DataFrame]:
    return [read_table(spark, base, name, check=check) for name in names]
