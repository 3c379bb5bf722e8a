"""Dealing records out to shards of near equal size, equal texts together.

Records are ordered by the hash of their text. Splitters are quantiles of a sample of these keys in
which a record's chance grows with its size. They cut the key space into ranges, ranges with too
many records are cut again, and each range is summed up. A record's shard follows from the bytes
before it, its slot from the records before it.

Texts with very many or very large copies are placed first, each whole in the shard with most room.
The few that no shard can hold are divided: their copies are ordered by the hashes of their ids,
among all others. Either way no task gets all copies of a text. There is no Python code on the
executors, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relworks.llm.common import small, written
from relworks.sources.tables import read_table

#: Ranges that the sampled splitters make, keys in the sample, and records in a range at most before it is cut again.
RANGES, SAMPLE, RANGE_ROWS = 128, 50_000, 1_000_000
#: Copies of one text that together exceed this part of a shard are placed before all others.
GROUP_PART = 1 / 32


def _range_of(key: Column, splitters: list[float], first: int = 0) -> Column:
    """The number of splitters up to ``key``, found by halving."""
    if not splitters:
        return F.lit(first)
    half = len(splitters) // 2
    return F.when(key < splitters[half], _range_of(key, splitters[:half], first)).otherwise(
        _range_of(key, splitters[half + 1:], first + half + 1))


def place_groups(groups: Iterable[tuple[int, int]], shards: int, total: int) -> tuple[dict[int, int], list[float]]:
    """The shard of each group (key, size) that one can hold, and the room that is then left in each shard."""
    room, homes = [total / shards] * shards, {}
    for key, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        best = max(range(shards), key=room.__getitem__)
        if size <= room[best]:
            room[best] -= size
            homes[key] = best
    return homes, room


def deal(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, size (UTF-8 bytes and 1), text_crc32, shard (from 0) and slot (from 0, without
    gaps) of every record.

    Shards have near equal sums of sizes. Equal texts share a shard, unless no shard has room for
    them all. Null text has size 1 and no checksum, and is a text of its own kind. Rows that
    repeat an id each have their own slot. Other columns are ignored; an empty table gives no rows.
    """
    text = F.col(text_col)
    rows = written(docs.select(F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash"),
                               F.xxhash64(F.col(id_col), F.lit("key")).alias("own")), "shards")
    sums = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    total, count = sums[0] or 0, sums[1]
    # There are at most 32 groups a shard of such a size, and one group per RANGE_ROWS records.
    large = (rows.groupBy("hash").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
                 .where((F.col("bytes") > total * GROUP_PART / shards) | (F.col("n") > RANGE_ROWS)).select("hash", "bytes").collect())
    homes, room = place_groups([tuple(r) for r in large], shards, total)
    groups = docs.sparkSession.createDataFrame([(r["hash"], homes.get(r["hash"], -1)) for r in large], "hash long, home int")
    keyed = rows.join(small(groups, len(large)), "hash", "left")
    keyed = written(keyed.select("id", "size", "text_crc32", "own", "home", F.when(F.col("home").isNull(), F.col("hash")).otherwise(F.col("own")).alias("key")), "shards")

    placed, left = F.coalesce(F.col("home"), F.lit(-1)) >= 0, sum(room)
    chance = F.col("size") * (SAMPLE / max(left, 1))
    sampled = keyed.where(~placed & (F.pmod(F.xxhash64("own", F.lit("sample")), F.lit(1 << 30)) < chance * (1 << 30)))
    parts = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    splitters = sorted(set(sampled.agg(F.percentile_approx("key", parts, F.lit(20 * RANGES))).first()[0] or []))
    # The groups placed in a shard are a range of their own, numbered below 0.
    keyed = keyed.withColumn("range", F.when(placed, -1 - F.col("home")).otherwise(_range_of(F.col("key"), splitters)))
    ranges = keyed.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    cuts = F.broadcast(ranges.select("range", F.ceil(F.col("n") / RANGE_ROWS).alias("cuts"), F.col("low").cast("double").alias("low"),
                                     (F.col("high").cast("double") - F.col("low").cast("double") + 1).alias("width")))
    cut = F.least(F.col("cuts") - 1, F.floor((F.col("key").cast("double") - F.col("low")) / F.col("width") * F.col("cuts")))
    keyed = keyed.join(cuts, "range").withColumn("cut", F.greatest(cut, F.lit(0)))
    keyed = written(keyed.select("id", "size", "text_crc32", "key", "range", "cut"), "shards")

    def before(*order: str, within: tuple[str, ...] = ()) -> Window:
        return Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    most = RANGES + shards + count // RANGE_ROWS
    sums = keyed.where("range >= 0").groupBy("range", "cut").agg(F.sum("size").alias("bytes"))
    offsets = sums.select("range", "cut", F.coalesce(F.sum("bytes").over(before("range", "cut")), F.lit(0)).alias("bytes_before"))
    inside = Window.partitionBy("range", "cut").orderBy("key")
    up_to = F.sum("size").over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    own = F.sum("size").over(Window.partitionBy("range", "cut", "key"))
    place = F.row_number().over(Window.partitionBy("range", "cut").orderBy("key", "id", "size", "text_crc32"))
    dealt = keyed.withColumns({"middle": up_to - own / 2, "place": place}).join(small(offsets, 2 * most), ["range", "cut"], "left")
    shard = F.when(F.col("range") < 0, -1 - F.col("range")).otherwise(
        _range_of(F.col("bytes_before") + F.col("middle"), list(accumulate(room))[:-1]))
    dealt = written(dealt.select("id", "size", "text_crc32", "range", "cut", shard.cast("int").alias("shard"), "place"), "shards")
    # A cut lies in one shard or goes on in the next: its records there follow those of earlier cuts.
    sums = dealt.groupBy("range", "cut", "shard").agg(F.count(F.lit(1)).alias("n"))
    first = (F.coalesce(F.sum("n").over(before("range", "cut", within=("shard",))), F.lit(0))
             - F.coalesce(F.sum("n").over(before("shard", within=("range", "cut"))), F.lit(0)))
    firsts = small(sums.select("range", "cut", "shard", first.alias("first")), 2 * most + shards)
    return dealt.join(firsts, ["range", "cut", "shard"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard of 16 of near equal bytes, and its slot there."""
    dealt = deal(read_table(spark, base, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
