"""The word index behind the site's search box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.session import run_dir
from relworks.sources.sinks import read_back, write_snapshot
from relworks.sources.tables import read_table

#: A letter or number with all letters, numbers and marks that directly follow it.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"


def video_search_index(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Which videos hold a word in their name or description, and how often: word, video_id, in_name, in_description.

    The index is written in order of words, so a lookup of one word reads only the few row groups whose
    range of words it falls into. Words are in lower case; accents are kept and no word is left out.
    """
    out_dir = out_dir or run_dir(spark, "video_search_index")
    videos = read_table(spark, base, "videos")
    texts = F.array(*[F.struct(F.lit(name).alias("place"), F.regexp_extract_all(column, F.lit(WORD), F.lit(0)).alias("words"))
                      for name, column in (("name", "video_name"), ("description", "description"))])
    words = videos.select(F.col("id").alias("video_id"), F.explode(texts).alias("text")).select("video_id", "text.place", F.explode("text.words").alias("word"))
    index = words.groupBy(F.lower("word").alias("word"), "video_id").agg(
        F.count_if(F.col("place") == "name").alias("in_name"), F.count_if(F.col("place") == "description").alias("in_description"))
    ordered = index.repartitionByRange("word", "video_id").sortWithinPartitions("word", "video_id")
    return read_back(spark, write_snapshot(ordered, f"{out_dir}/index"), index.schema)


VIDEO_SEARCH_INDEX_SQL = r"""
WITH words AS (
SELECT id, 'name' AS place, lower(unnest(regexp_extract_all(video_name, '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*'))) AS word FROM videos
UNION ALL SELECT id, 'description', lower(unnest(regexp_extract_all(description, '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*'))) FROM videos)
SELECT word, id AS video_id, count(*) FILTER (WHERE place = 'name') AS in_name, count(*) FILTER (WHERE place = 'description') AS in_description
FROM words GROUP BY word, id
"""
