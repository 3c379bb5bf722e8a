"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint whose bits are majority votes of its word shingles'
hashes; documents whose fingerprints differ in few bits are linked. Linked fingerprints are
found without comparing pairs:

1. A fingerprint is embedded as 32 counts, the set bits of each 2-bit segment. The Manhattan
   distance of two such points never exceeds the fingerprints' bit distance. Every point
   enters its own cell of the integer grid and the cells one step away, so two points within
   distance 2 meet in the cell between them. Fingerprints that meet nobody are done.
2. Within a shared cell the others are verified exactly: two fingerprints differ in at most 2 bits
   if and only if some 64-bit code lies within one bit of both, and that code's own cell is one
   that both entered. Grouping a cell by such codes gives at most 65 fingerprints a group, each
   linked to the smallest, whatever the number of near copies.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.llm.common import written
from relworks.operators.graph import connected_components
from relworks.sources.tables import read_table

HASH_SEED = 42
#: Bytes of text that are taken apart at a time, so that one huge text needs little memory.
PART_BYTES = 1 << 20
#: Fingerprints that one task places in the grid, about.
SPREAD_ROWS = 20_000
_SPACE = b" \t\n\r\x0b\x0c"


def _parts(data: bytes):
    """``data`` in parts that end between words."""
    start = 0
    while start < len(data):
        end = start + PART_BYTES
        while end < len(data) and data[end] not in _SPACE:
            end += 1
        yield data[start:end]
        start = end


def fingerprint(data: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased; words are runs of anything but ASCII white space. Bit i is set if it
    is set in more than half of the hashes (XXH64, seed 42) of all runs of ``shingle`` words,
    repeats included. A text of fewer words counts as one run, a text without words is 0.
    """
    votes, total, words = np.zeros(64, np.int64), 0, []
    for part in _parts((data or b"").lower()):
        words += part.split()
        runs = zip(*(words[i:] for i in range(shingle)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), "<u8")
        if len(hashes):
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
            total += len(hashes)
            words = words[len(words) - shingle + 1:]
    if not total:
        if not words:
            return 0
        value = xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
        return value - (value >> 63 << 64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """A column of fingerprints (see ``fingerprint``)."""
    @F.arrow_udf("bigint")
    def of_batch(batch: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle) for x in batch], pa.int64())

    return of_batch(text.cast("binary"))


def _signed(bits: int, shift: int) -> int:
    return (bits << shift) - (bits << shift >> 63 << 64)


def _segment_counts(code: Column) -> Column:
    """The set bits of each 2-bit segment, each in the 2 bits of its segment."""
    def half(x: Column) -> Column:
        return x.bitwiseAND(0x55555555) + F.shiftright(x, 1).bitwiseAND(0x55555555)

    return F.shiftleft(half(F.shiftrightunsigned(code, 32)), 32).bitwiseOR(half(code.bitwiseAND(0xFFFFFFFF)))


def _cells(point: Column) -> Column:
    """The grid cell of a point of 32 counts, and those one step away in which a count stays
    between 0 and 2 (nulls stand for the others)."""
    near = [point]
    for shift in range(0, 64, 2):
        count = F.shiftrightunsigned(point, shift).bitwiseAND(3)
        # 0 <-> 1 changes the lower bit of the count, 1 <-> 2 both.
        near += [F.when(count < 2, point.bitwiseXOR(F.lit(_signed(1, shift)))), F.when(count > 0, point.bitwiseXOR(F.lit(_signed(3, shift))))]
    return F.array(*near)


def linked_fingerprints(codes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints differing in at most 2 bits.

    ``codes`` has distinct fingerprints ``code``, each with its own number ``node``; the edges
    are between nodes. Not every pair gets an edge, but linked fingerprints are always
    connected, and no edge joins fingerprints further apart.
    """
    # Each fingerprint becomes some 50 rows, so they are spread before that.
    codes = codes.repartition(codes.count() // SPREAD_ROWS + 1, "node")
    placed = (codes.withColumn("point", _segment_counts(F.col("code")))
                   .select("code", "node", F.explode(_cells(F.col("point"))).alias("cell")).where("cell IS NOT NULL"))
    shared = written(placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell"), "simhash")
    near = placed.join(shared, "cell", "left_semi").select("code", "node").distinct()
    flips = F.array(F.col("code"), *[F.col("code").bitwiseXOR(F.lit(_signed(1, i))) for i in range(64)])
    between = near.select("node", F.explode(flips).alias("between")).withColumn("cell", _segment_counts(F.col("between")))
    groups = (between.join(shared, "cell", "left_semi").groupBy("cell", "between")
                     .agg(F.min("node").alias("b"), F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1))
    return groups.select(F.explode("nodes").alias("a"), "b").where("a != b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document: ``id_col``, fingerprint (16 hex digits) and
    component_id, the smallest id reachable over links, its own included.

    Fingerprints link at ``max_bits`` (0 or 2) or fewer differing bits. Null and blank texts have
    fingerprint 0 and link like any other. Rows that repeat an id are one node. A row with a
    null id gets the group of its fingerprint, or null if no row with an id has it. Other
    columns are ignored; an empty table gives no rows.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    marks = written(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("code")), "simhash")
    # One node per fingerprint: copies collapse before anything is searched or joined.
    codes = marks.where("id IS NOT NULL").groupBy("code").agg(F.min("id").alias("node"))
    groups = codes.withColumnRenamed("node", "component_id")
    if max_bits:
        codes = written(codes, "simhash")
        found = connected_components(written(linked_fingerprints(codes), "simhash"))
        groups = (codes.join(found, "node", "left")
                       .select("code", F.coalesce("component", "node").alias("component_id")))
    return (marks.join(groups, "code", "left")
                 .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 2 bits)."""
    return near_duplicates(read_table(spark, base, "documents"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest id.

    Different texts that share an id are different documents. Of rows that repeat both the id and
    the fingerprint one stays. Rows with a null id all stay."""
    marks = written(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("marked_id"), fingerprints(F.col(text_col)).alias("code")), "simhash")
    codes = written(marks.groupBy("code").agg(F.min("marked_id").alias("first")), "simhash")
    found = connected_components(written(linked_fingerprints(codes.select("code", F.col("code").alias("node"))), "simhash"))
    best = (codes.join(found, F.col("code") == F.col("node"), "left").groupBy(F.coalesce("component", "code").alias("component"))
                 .agg(F.min(F.struct(F.col("first").alias("marked_id"), "code")).alias("best")).select("best.*"))
    best = written(best, "simhash")
    gone = marks.join(best, ["marked_id", "code"], "left_anti").select("marked_id")
    repeated = written(marks.groupBy("marked_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("marked_id"), "simhash")
    same_id = docs[id_col] == F.col("marked_id")
    if repeated.isEmpty():
        return docs.join(gone, same_id, "left_anti")
    # Only rows that repeat an id need their fingerprint again to be told apart.
    several = docs.join(repeated, same_id, "left_semi").select(F.struct("*").alias("row"), F.col(id_col).alias("marked_id"), fingerprints(F.col(text_col)).alias("code"))
    several = several.join(best, ["marked_id", "code"], "left_semi").dropDuplicates(["marked_id", "code"]).select("row.*")
    return docs.join(gone.unionByName(repeated), same_id, "left_anti").unionByName(several)
