"""Exact search for the vectors with the highest inner products.

Vectors are sparse rows of integer weights. Queries and candidates are dealt out to blocks, and
every query block meets every candidate block in a task of its own. There the candidates are
turned into postings by term; each term of a query adds its weighted postings to the query's
array of scores, the best are selected from that array, and the blocks' selections are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relworks.sources.tables import read_table

#: Vectors in a block of queries or candidates, about.
QUERY_BLOCK, CANDIDATE_BLOCK = 2_000, 16_000
#: Queries whose score arrays are filled together, to stay in the processor's cache.
TOGETHER = 16


def _postings(weights: np.ndarray) -> list[tuple[slice | np.ndarray, np.ndarray]]:
    """For each term the rows that hold it and their weights; all rows if most do."""
    lists = []
    for column in np.ascontiguousarray(weights.T):
        rows = np.flatnonzero(column)
        lists.append((rows, column[rows]) if 4 * len(rows) < len(column) else (slice(None), column))
    return lists


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int):
    """Yields each query's number and its ``k`` best candidates' rows and scores; ``ids`` ascend,
    and a query's own id isn't a candidate."""
    bound = float(np.abs(queries).sum(axis=1).max(initial=0)) * float(np.abs(weights).max(initial=0))
    if bound >= 2**62:
        raise ValueError("a score may exceed 64 bits")
    kind = np.int32 if bound < 2**31 - 1 else np.int64
    postings, lowest = _postings(weights.astype(kind)), np.iinfo(kind).min
    for start in range(0, len(queries), TOGETHER):
        some = queries[start:start + TOGETHER].astype(kind)
        scores = np.zeros((len(some), len(ids)), kind)
        for term, (rows, values) in enumerate(postings):
            for one, weight in zip(scores, some[:, term]):
                if weight:
                    one[rows] += weight * values
        for number, one in enumerate(scores, start):
            own = slice(*np.searchsorted(ids, [query_ids[number], query_ids[number] + 1]))
            one[own] = lowest
            found = len(ids) - (own.stop - own.start)
            if found > k:
                last = np.partition(one, len(one) - k)[len(one) - k]
                above = np.flatnonzero(one > last)
                rows = np.concatenate([above, np.flatnonzero(one == last)[:k - len(above)]])
            else:
                rows = np.flatnonzero(one > lowest)
            yield number, rows, one[rows].astype(np.int64)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their weights; of rows that repeat an id the first by weights."""
    ids = table["id"].to_numpy()
    flat = table["weights"].combine_chunks().flatten().to_numpy()
    weights = flat.reshape(len(ids), -1) if len(ids) else np.zeros((0, 0), np.int64)
    order = np.lexsort((*weights.T[::-1], ids))
    order = order[np.concatenate([[True], np.diff(ids[order]) > 0])[:len(order)]]
    return ids[order], weights[order]


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query: query_id, rank (from 1),
    vec_id, score. Ties go to the smaller vec_id.

    ``vectors`` has ``id`` and ``weights`` (an array of long, as long in every row; rows with null id
    or weights take no part). Every row but the query's own is a candidate. Rows that repeat an id
    count once. Zero vectors score 0 with all. Fewer candidates than ``k`` are all returned.
    """
    vectors = vectors.where("id IS NOT NULL AND weights IS NOT NULL")
    counts = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    across, down = counts[0] // CANDIDATE_BLOCK + 1, counts[1] // QUERY_BLOCK + 1

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    rows = vectors.select("id", "weights", F.lit(False).alias("asks"), block(across).alias("c"), every(down).alias("q")).unionByName(
        vectors.where(is_query).select("id", "weights", F.lit(True).alias("asks"), block(down).alias("q"), every(across).alias("c")))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"]
        query_ids, queries = _matrix(table.filter(asks))
        ids, weights = _matrix(table.filter(pa.compute.invert(asks)))
        found = list(best_of_block(queries, query_ids, weights, ids, k)) if len(ids) and len(query_ids) else []
        flat = [np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64) for parts in (
            [np.full(len(r), query_ids[n]) for n, r, _ in found], [ids[r] for _, r, _ in found], [s for _, _, s in found])]
        return pa.table(flat, ["query_id", "vec_id", "score"])

    best = rows.groupBy("q", "c").applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vector: Column, factor: int = 256) -> Column:
    """floor(factor * x) of every component; null if the vector is null or has a null or
    non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("bigint")))


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others."""
    vectors = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("weights"))
    return search(vectors, F.col("id") % 50 == 0)
