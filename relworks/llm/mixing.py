"""Mixing sources to target weights.

Each source gives the mix an exact number of words. Its documents are permuted by a hash and
cut into blocks of about the square root of their number, so neither the blocks of a source nor
the documents of a block grow large. A source's quota is drawn as whole passes over its blocks
and a last part pass. Output shards share the drawn blocks by a splitting tree: the quotas of all
sources are split between two halves of the shards by a multivariate hypergeometric draw, and so
on down to single shards, so every shard is a fair sample of the mix. Only small tables of sources
and blocks are joined to the documents; their text is never shuffled to decide what is taken.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relworks.llm.common import small, written
from relworks.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
WEIGHTS = (3.0, 1.0, 2.0)

_SOURCES = T.StructType([T.StructField("source", T.StringType()), T.StructField("source_size", T.LongType()),
                         T.StructField("target", T.DoubleType()), T.StructField("blocks", T.LongType()),
                         T.StructField("passes", T.IntegerType())])
_SHARDS = T.StructType([T.StructField("source", T.StringType()), T.StructField("bounds", T.ArrayType(T.LongType()))])


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Targets in proportion to ``weights`` that sum to ``total``; none exceeds ``most`` times its
    size, and what is cut off goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source each shard gets; rows are shards of equal size (to one block)."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5, most: int = 2, shards: int = 16,
             seed: int = 7) -> DataFrame:
    """What the mix takes of each row of ``sized`` (id, source, size in words): the row with
    source_size, target, taken (words, repeats counted) and draws, an array with shard and words of
    each copy.

    The mix has ``total`` times all words. Sources by code point, null last, have ``weights`` in
    turn; none gives more than ``most`` times its words. At most one document of a source is
    taken in part, so that the target is met to the word. Rows that repeat an id are rows like any
    other. Empty documents are never drawn. The same rows give the same mix, in any order and
    partitioning.
    """
    spark = sized.sparkSession
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sources))], total * sum(sizes), most)
    blocks = [math.isqrt(r["rows"] - 1) + 1 for r in sources]
    passes = [math.ceil(math.floor(t + 0.5) / s) if s else 0 for t, s in zip(targets, sizes)]
    table = small(spark.createDataFrame([(r["source"], s, t, b, p) for r, s, t, b, p in zip(sources, sizes, targets, blocks, passes)],
                                        _SOURCES), len(sources))

    place = F.xxhash64("id", "size", F.lit(seed))
    own = ["source_size", "target", "blocks", "passes"]
    rows = sized.join(table.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from"))).drop("from")
    rows = written(rows.withColumn("place", place).withColumn("block", F.pmod("place", "blocks")), "mix")

    # Words before each block in its source, and the blocks that each pass draws.
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    drawn = (rows.groupBy("source", *own, "block").agg(F.sum("size").alias("words"))
                 .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
                 .withColumn("pass", F.explode(F.expr("sequence(1, greatest(passes, 1))")))
                 .withColumn("room", F.least("words", F.round("target").cast("bigint") - (F.col("pass") - 1) * F.col("source_size") - F.col("before")))
                 .where("room > 0").select("source", "block", "pass", "room"))
    drawn = written(drawn, "mix")
    quotas = {r["source"]: r["n"] for r in drawn.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    leaves = split_quotas(np.array([quotas.get(r["source"], 0) for r in sources], np.int64), shards, np.random.default_rng(seed)) \
        if sources else np.zeros((shards, 0), np.int64)
    ends = small(spark.createDataFrame([(r["source"], e.tolist()) for r, e in zip(sources, leaves.cumsum(axis=0).T)],
                                       _SHARDS).withColumnRenamed("source", "from"), len(sources))
    slot = F.row_number().over(Window.partitionBy("source").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block", "pass"))
    dealt = (drawn.withColumn("slot", slot).join(ends, F.col("source").eqNullSafe(F.col("from")))
                  .select("source", "block", F.struct("pass", F.expr("size(filter(bounds, b -> b < slot))").alias("shard"), "room").alias("draw"))
                  .groupBy("source", "block").agg(F.sort_array(F.collect_list("draw")).alias("drawn"))
                  .withColumnsRenamed({"source": "from", "block": "from_block"}))
    dealt = small(dealt, sum(blocks))

    earlier = (Window.partitionBy("source", "block").orderBy("place", "id", "size")
                     .rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    placed = placed.join(dealt, F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("from_block")), "left")
    draws = F.expr("""filter(transform(coalesce(drawn, array()), d -> named_struct('shard', d.shard,
                      'words', greatest(0L, least(size, d.room - start)))), d -> d.words > 0)""")
    return (placed.withColumn("draws", draws)
                  .withColumn("taken", F.expr("aggregate(draws, 0L, (sum, d) -> sum + d.words)"))
                  .select(*sized.columns, "source_size", "target", "taken", "draws"))


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its word number ``words``."""
    ends = F.split(text, f"(?<=[^{SPACE}])(?=[{SPACE}])")
    return F.array_join(F.slice(ends, F.lit(1), words.cast("int")), "")


def mix(docs: DataFrame, seed: int = 7, whole: bool = False, **how) -> DataFrame:
    """The mixed documents, with the columns of ``docs`` (doc_id, text and source among them): one
    row for each copy taken, ordered by shard and shuffled within each. ``how``: see ``plan_mix``.

    A document taken in part ends after its last taken word, and n_chars, if there is such a
    column, is its new length. With ``whole`` no document is cut: the last one of a source is taken
    whole or not at all, whichever is nearer to the target, which it so misses by half that
    document's words at most. Rows that repeat a doc_id or have none are rows like any other. Null and
    blank texts are never taken, and an empty table gives no rows.
    """
    # Rows without a doc_id are told apart by their text; a null field leaves the hash of the others as it is.
    own_id = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash"))
    row = F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash"))
    sized = docs.select(own_id.alias("id"), F.col("source").cast("string"), count_words(F.col("text")).alias("size"), row.alias("taken_row"))
    draws = F.col("draws")
    if whole:
        draws = F.expr("filter(transform(draws, d -> named_struct('shard', d.shard, 'words', CASE WHEN 2 * d.words >= size THEN size ELSE 0L END)), d -> d.words > 0)")
    plan = written(plan_mix(sized, seed=seed, **how).select("id", "taken_row", "size", draws.alias("draws")), "mix")
    copies = plan.select("id", "taken_row", "size", F.posexplode("draws").alias("copy", "draw"))
    copies = copies.select("taken_row", "size", "draw", F.xxhash64("id", "copy", F.lit(seed + 1)).alias("place"))
    texts = docs.select(F.struct("*").alias("row"), row.alias("own_row"))
    if not plan.groupBy("taken_row").count().where("count > 1").isEmpty():
        texts = texts.dropDuplicates(["own_row"])  # equal rows: each is drawn for itself
    mixed = texts.join(copies, F.col("own_row") == F.col("taken_row"))
    cut = F.col("draw.words") < F.col("size")
    changed = {"text": F.when(cut, first_words(F.col("row.text"), F.col("draw.words"))).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length(changed["text"]).cast(dict(docs.dtypes)["n_chars"])).otherwise(F.col("row.n_chars"))
    values = [changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    ordered = mixed.select(F.struct(*values).alias("row"), "draw.shard", "place").repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
    return ordered.select("row.*")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of 1.5 times all words takes of each document."""
    docs = read_table(spark, base, "documents")
    plan = plan_mix(docs.select(F.col("doc_id").alias("id"), "source", count_words(F.col("text")).alias("size")))
    return plan.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken", "draws")
