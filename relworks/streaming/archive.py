"""The archive of reaction requests: appended by date, and merged into fewer files while it is read.

Each append has its own folder, ``archive/batch_id=N/request_date=D``. Merging writes the rows of a date once
more, to ``merged/generation=G/request_date=D``, and then a single small file in ``switches`` that names the dates
and the last append they hold. That file appears whole or not at all, and readers take each date
from where the newest switch says, so they find its old files or its merged ones. Nothing is deleted:
files that were replaced can be removed once nobody reads them any more. Appends and merging take turns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relworks import schemas
from relworks.sources.sinks import read_if_exists

#: Rows of a date that one task writes at most, about.
FILE_ROWS = 5_000_000
#: The folder name of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
SWITCHES = "request_date string, through bigint, generation int"


def _day() -> Column:
    return F.coalesce(F.col("request_date").cast("string"), F.lit(NO_DATE))


class Contents(NamedTuple):
    """What readers of the archive see: its rows, and for each date the append of each file (-1: merged)."""
    rows: DataFrame
    files: dict[str, list[int]]
    last_append: int
    last_generation: int


def _stored(spark: SparkSession, location: str, number: str) -> tuple[DataFrame, list[tuple[int, str]]]:
    """The rows under ``location``, and number and date of each file, from one listing."""
    schema = T.StructType([*schemas.LIKE_REQUESTS.fields, T.StructField(number, T.LongType()), T.StructField("request_date", T.DateType())])
    rows = read_if_exists(spark, location, schema)
    if rows is None:
        return spark.createDataFrame([], schema), []
    found = (re.search(rf"/{number}=(\d+)/request_date=([^/]+)/[^/]+$", name) for name in rows.inputFiles())
    return rows, [(int(f[1]), f[2]) for f in found if f]


def contents(spark: SparkSession, at: str) -> Contents:
    """The archive as it is now; conditions on its request_date and batch_id (-1: merged) leave other files unread."""
    switches = read_if_exists(spark, f"{at}/switches", SWITCHES)
    newest = {} if switches is None else {
        r["request_date"]: r["last"] for r in switches.groupBy("request_date").agg(F.max(F.struct("generation", "through")).alias("last")).collect()}
    appended, append_files = _stored(spark, f"{at}/archive", "batch_id")
    merged, merged_files = _stored(spark, f"{at}/merged", "generation")
    replaced, current = F.lit(False), F.lit(False)
    for generation, through in {tuple(last) for last in newest.values()}:
        dates = _day().isin([date for date, last in newest.items() if last["generation"] == generation])
        replaced |= dates & (F.col("batch_id") <= through)
        current |= dates & (F.col("generation") == generation)
    files = defaultdict(list)
    for batch_id, date in append_files:
        if date not in newest or batch_id > newest[date]["through"]:
            files[date].append(batch_id)
    for generation, date in merged_files:
        if date in newest and generation == newest[date]["generation"]:
            files[date].append(-1)
    rows = appended.where(~replaced).unionByName(merged.where(current).drop("generation").withColumn("batch_id", F.lit(-1).cast("bigint")))
    return Contents(rows, dict(files), max((n for n, _ in append_files), default=-1), max((n for n, _ in merged_files), default=0))


def read_archive(spark: SparkSession, at: str) -> DataFrame:
    """All archived requests with their request_date."""
    return contents(spark, at).rows.drop("batch_id")


def _write(rows: DataFrame, location: str, mode: str, busiest: int) -> None:
    """Zstandard files by date. ``busiest`` is the number of rows of the busiest date at most; the rows of
    each date are dealt to as many tasks as that many rows need."""
    spread = F.pmod("seq", F.lit(1 + busiest // FILE_ROWS))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(tasks, "request_date", spread)
         .write.mode(mode).option("compression", "zstd").partitionBy("request_date").parquet(location))


def append_requests(requests: DataFrame, at: str, batch_id: int) -> None:
    """Append requests that aren't archived yet; a repeated append replaces exactly its own folder.

    Copies collapse in a partial aggregate on seq before any shuffle. They share their request
    time, so only the archived dates that the batch touches are looked at."""
    spark = requests.sparkSession
    rows = requests.dropDuplicates(["seq"]).withColumn("request_date", F.to_date("requested_at"))
    dates = {str(r[0] or NO_DATE): r[1] for r in requests.groupBy(F.to_date("requested_at")).count().collect()}
    earlier = contents(spark, at).rows.where(_day().isin(list(dates)) & (F.col("batch_id") < batch_id)).select("seq", "request_date")
    _write(rows.join(earlier, ["seq", "request_date"], "left_anti"), f"{at}/archive/batch_id={batch_id}", "overwrite", max(dates.values(), default=0))


def merge_closed_dates(spark: SparkSession, at: str) -> DataFrame:
    """Merge the files of every date but the latest that has several, and report each date's
    requests and its number of files before and after.

    A run that is stopped before its last write changes nothing for readers, and the next one starts anew.
    """
    before = after = contents(spark, at)
    latest = max((date for date in before.files if date[0].isdigit()), default=None)
    several = [date for date, files in before.files.items() if len(files) > 1 and date != latest]
    if several:
        generation = before.last_generation + 1
        rows = before.rows.where(_day().isin(several)).drop("batch_id")
        busiest = rows.groupBy("request_date").count().agg(F.max("count")).first()[0]
        _write(rows, f"{at}/merged/generation={generation}", "errorifexists", busiest)
        switch = spark.createDataFrame([(date, before.last_append) for date in several], "request_date string, through bigint")
        switch.coalesce(1).write.parquet(f"{at}/switches/generation={generation}")
        after = contents(spark, at)
    files = spark.createDataFrame([(date, len(before.files[date]), len(after.files[date])) for date in before.files], "day string, files_before bigint, files_after bigint")
    requests = after.rows.groupBy("request_date").agg(F.count(F.lit(1)).alias("requests"))
    return requests.join(files, _day() == F.col("day")).select("request_date", "requests", "files_before", "files_after")
