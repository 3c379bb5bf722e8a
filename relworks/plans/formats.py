"""What the videos' JSON metadata says about their encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.functions.text import strip_space, text_key
from relworks.operators.quality import bad_json
from relworks.sources.tables import read_table


def _typed(value: Column, kind: str) -> Column:
    """A variant's value as text if it is of type ``kind``, else null."""
    return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", "string"))


def video_formats(videos: DataFrame) -> DataFrame:
    """``videos`` with ``state`` (missing, malformed or ok), ``codec`` and ``resolution`` of their metadata.

    The codec is text, without case and surrounding white space. The resolution is a whole number of
    up to nine digits, also when written as text or with a final p: 720, "720" and "720P " are one. Anything else is
    null. Of a repeated key the last value counts.
    """
    # Each key's value is read with its type, so that text and numbers stay apart.
    keys = F.from_json("metadata", "codec variant, resolution variant")
    state = F.when(F.col("metadata").isNull(), "missing").when(bad_json("metadata"), "malformed").otherwise("ok")
    out = videos.withColumn("state", state).withColumn("_keys", F.when(F.col("state") == "ok", keys))
    written = F.coalesce(_typed(F.col("_keys.resolution"), "BIGINT"),
                         F.regexp_replace(strip_space(_typed(F.col("_keys.resolution"), "STRING")), "[pP]$", ""))
    resolution = F.when(written.rlike(r"\A[0-9]{1,9}\z"), written).try_cast("int")
    return out.withColumns({"codec": text_key(_typed(F.col("_keys.codec"), "STRING")), "resolution": resolution}).drop("_keys")


def video_format_report(spark: SparkSession, base: str) -> DataFrame:
    """Videos and views per codec and resolution, to plan transcoding."""
    formats = video_formats(read_table(spark, base, "videos").select("metadata", "viewcount"))
    return formats.groupBy("state", "codec", "resolution").agg(F.count(F.lit(1)).alias("videos"), F.sum("viewcount").alias("views"))
