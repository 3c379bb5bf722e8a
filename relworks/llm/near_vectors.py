"""Near-duplicate vectors by cosine.

Spherical k-means, fitted on a bounded sample, assigns every vector to a cell. Vectors are
compared within cells, in blocks of bounded size. So that no pair is lost between cells, a vector
also visits each later cell whose border it is close to: two unit vectors with a cosine of at
least c are no further apart than sqrt(2 - 2c), so each is at most that far from the plane
between their cells' centres. Copies are compared once, and blocks report numbers of links and
edges that connect what is linked, not all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.llm.common import small, written
from relworks.operators.graph import connected_components
from relworks.sources.tables import read_table

#: Vectors that k-means is fitted on at most, cells at most, and vectors that a cell is meant to hold.
FIT_ROWS, MOST_CELLS, CELL_ROWS = 20_000, 1_024, 4_000
#: Vectors in a block at most, about.
BLOCK_ROWS = 2_000
#: Single precision is trusted this far from the threshold.
CLOSE = 1e-4


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return centres


def _unit(vectors: pa.Array, rows: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy().astype(np.float64).reshape(rows, -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _linked(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``least``, in double precision."""
    cosines = a.astype(np.float32) @ b.astype(np.float32).T
    links = cosines >= least
    i, j = np.nonzero(np.abs(cosines - np.float32(least)) < CLOSE)
    links[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return links


def _connect(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of links that connect all that ``links`` connects, at most one for each row and column."""
    rows, columns = [], []
    row_left, column_left = links.any(axis=1), links.any(axis=0)
    while row_left.any():
        wave = np.array([row_left.argmax()])
        row_left[wave] = False
        while len(wave):
            new = np.flatnonzero(links[wave].any(axis=0) & column_left)
            column_left[new] = False
            rows.append(wave[links[np.ix_(wave, new)].argmax(axis=0)])
            columns.append(new)
            wave = np.flatnonzero(links[:, new].any(axis=1) & row_left)
            row_left[wave] = False
            rows.append(wave)
            columns.append(new[links[np.ix_(wave, new)].argmax(axis=1)] if len(new) else new)
    return np.concatenate([*rows, np.empty(0, int)]).astype(int), np.concatenate([*columns, np.empty(0, int)]).astype(int)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """``id_col``, n_links (other rows with a cosine of at least ``least``), component_id (the
    smallest id reachable over links, its own included) and kept (it is that id) of every row.

    Vectors that are null, zero, or hold null or non-finite components link with nothing. All others
    must have equal lengths. Rows that repeat an id are rows like any other, but one node for
    component_id. A null id takes no part. An empty table gives no rows.
    """
    v = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, v).alias("v"))
    # Exact copies are compared as one vector that counts as often as it occurs.
    unique = written(rows.where("v IS NOT NULL").groupBy("v").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "near_vectors")
    count = unique.count()
    cells = min(MOST_CELLS, count // CELL_ROWS + 1)
    sample = unique.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < F.lit(int((1 << 20) * min(1.0, FIT_ROWS / max(1, count))))).select("v").toArrow()
    centres = fit_centres(_unit(sample["v"].combine_chunks(), len(sample)), cells) if len(sample) else np.zeros((0, 1))
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) else centres
    reach = math.sqrt(2 - 2 * least) + 1e-9

    def place(batches):
        for batch in batches:
            if not len(batch):
                continue
            near = _unit(batch["v"], len(batch)) @ centres.T if len(centres) else np.zeros((len(batch), 1))
            home = near.argmax(axis=1)
            every = np.arange(near.shape[1])
            visits = (every[None] > home[:, None]) & (near[np.arange(len(near)), home][:, None] - near <= reach * apart[home]) if len(centres) else near > 0
            who, cell = np.nonzero(visits)
            who, cell = np.concatenate([np.arange(len(batch)), who]), np.concatenate([home, cell])
            taken = batch.take(pa.array(who))
            yield pa.RecordBatch.from_arrays([taken["node"], taken["copies"], taken["v"], pa.array(cell, pa.int32()), pa.array(home[who] != cell)],
                                             ["node", "copies", "v", "cell", "visits"])

    kind = dict(unique.dtypes)["v"]
    placed = written(unique.mapInArrow(place, f"node long, copies long, v {kind}, cell int, visits boolean"), "near_vectors")
    sizes = placed.groupBy("cell").agg(*[F.ceil(F.count_if(F.col("visits") == x) / BLOCK_ROWS).cast("int").alias(n) for n, x in (("own", False), ("guests", True))])
    split = placed.join(small(sizes, cells), "cell")
    # Blocks 0 to own-1 are a cell's own vectors, the next its guests. Each pair of blocks with at least one
    # of the cell's own is compared in one group: its first block is never a guest's.
    block = F.pmod(F.xxhash64("node"), F.when(F.col("visits"), F.col("guests")).otherwise(F.col("own"))).cast("int") + F.when(F.col("visits"), F.col("own")).otherwise(0)
    pairs = F.expr("""CASE WHEN own = 0 THEN array()
                      WHEN visits THEN transform(sequence(0, own - 1), i -> named_struct('i', i, 'j', block))
                      ELSE transform(sequence(0, own + guests - 1), k -> named_struct('i', least(k, block), 'j', greatest(k, block))) END""")
    groups = split.withColumn("block", block).select("cell", "node", "copies", "v", "block", F.explode(pairs).alias("pair")).select("*", "pair.*").drop("pair")

    def compare(table: pa.Table) -> pa.Table:
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        unit = _unit(table["v"].combine_chunks(), len(table))
        first, same = block == table["i"][0].as_py(), table["i"][0].as_py() == table["j"][0].as_py()
        second = first if same else ~first
        links = _linked(unit[first], unit[second], least)
        if same:
            np.fill_diagonal(links, False)
        a, b = _connect(links)
        a, b = node[first][a], node[second][b]
        counted = [(node[first], links @ copies[second])] + ([] if same else [(node[second], copies[first] @ links)])
        ids, n = (np.concatenate(x).astype(np.int64) for x in zip(*counted))
        ids, n = ids[n > 0], n[n > 0]
        return pa.table([np.concatenate([ids, a]), pa.array(np.concatenate([n, 0 * a])), pa.array(np.concatenate([ids, b]))], ["a", "links", "b"])

    found = written(groups.groupBy("cell", "i", "j").applyInArrow(compare, "a long, links long, b long"), "near_vectors")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(rows.where("v IS NOT NULL").join(unique, "v").where("id != node").select(F.col("id").alias("a"), F.col("node").alias("b"))
                                 .unionByName(found.where("a != b").select("a", "b")))
    of_vector = unique.join(links, "node", "left").select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "id")
    return (rows.join(of_vector, "v", "left").join(parts.withColumnRenamed("node", "member"), F.col("id") == F.col("member"), "left")
                .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        (F.col("id") == component).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of every embedding (cosine 0.95), and whether it stands for its group."""
    return near_vectors(read_table(spark, base, "embeddings"))
