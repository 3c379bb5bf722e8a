"""Hard negatives: what a model takes for a match although it isn't one.

Candidates get one more component that makes them all equally long, so that a vector's inner
product with a query falls with the angle between them. Each block of candidates becomes a cover
tree: a node covers all rows within an angle of its centre, and every level divides its nodes by
smaller angles. An angle bounds the inner products of all rows below a node. A query goes down its
most promising nodes first, skips those whose bounds lie outside what it looks for, and verifies
the rows of the leaves exactly. Trees are built once and searched twice: for the positives, and
for rows of other labels whose scores lie in a window below a positive's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relworks.llm.common import written
from relworks.llm.top_k import scaled

#: Candidates in a tree and queries that search it in one task, about; rows that are no longer divided.
TREE_ROWS, QUERY_ROWS, LEAF_ROWS = 8_000, 2_000, 64
#: How much smaller the distances within a node are than within the one above it.
SHRINK = 1.3
_NONE, _ALL = -(2**62), 2**62


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy().reshape(len(values), -1)


def _augmented(x: np.ndarray) -> np.ndarray:
    """``x`` as unit vectors of one more component, which differ in angle only."""
    squares = (x.astype(np.float64)**2).sum(axis=1)
    longest = squares.max(initial=1)
    return np.hstack([x, np.sqrt(np.maximum(longest - squares, 0))[:, None]]) / np.sqrt(longest)


def cover_tree(x: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float]]]:
    """An order of the rows of ``x`` and the tree's nodes from the top down: level, first row, end and
    covering angle. A node's centre is its first row."""
    points, order = _augmented(x), np.arange(len(x))
    nodes, level = [], [(0, len(x))] if len(x) else []
    depth = 0
    while level:
        below = []
        for start, end in level:
            apart = np.linalg.norm(points[order[start:end]] - points[order[start]], axis=1)
            widest = float(apart.max())
            nodes.append((depth, start, end, 2 * np.arcsin(min(1.0, widest / 2))))
            if end - start <= LEAF_ROWS or widest < 1e-9:
                continue
            left = order[start:end].copy()
            while len(left):
                near = apart <= widest / SHRINK
                taken = left[near]
                order[start:start + len(taken)] = taken
                below.append((start, start + len(taken)))
                start, left = start + len(taken), left[~near]
                if len(left):
                    apart = np.linalg.norm(points[left] - points[left[0]], axis=1)
        level, depth = below, depth + 1
    return order, nodes


class Tree:
    """A cover tree over rows with ids, labels and vectors, in the tree's order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, nodes: np.ndarray):
        self.ids, self.labels, self.x = ids, labels, x
        depth, self.start, self.end, self.angle = nodes["level"], nodes["start"], nodes["end"], nodes["angle"]
        # Nodes are in order of level and first row, so a node's children follow each other.
        place = depth.astype(np.int64) * (len(ids) + 1)
        keys = place + self.start
        self.child = np.searchsorted(keys, place + len(ids) + 1 + self.start)
        self.last = np.searchsorted(keys, place + len(ids) + 1 + self.end)
        self.longest = float(np.sqrt((x.astype(np.float64)**2).sum(axis=1).max(initial=1)))

    def best(self, query: np.ndarray, query_id: int, fits: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        """For each window from ``low`` to ``high`` the ``k`` rows that ``fits`` allows with the highest inner
        products in it, ties by smaller id: lists of rows and scores. The query's own id isn't one."""
        length = float(np.linalg.norm(query.astype(np.float64)))
        slack = 1 + 1e-9 * length * self.longest
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in low]
        least, wave = low.copy(), 1
        nodes = np.zeros(min(1, len(self.start)), np.int64)
        top, bottom = np.full(len(nodes), np.inf), np.full(len(nodes), -np.inf)
        while len(nodes):
            first = np.argsort(-top, kind="stable")
            now, rest = nodes[first[:wave]], first[wave:]
            wave *= 2
            leaf = self.child[now] == self.last[now]
            rows = _ranges(self.start[now[leaf]], self.end[now[leaf]])
            rows = rows[fits[rows] & (self.ids[rows] != query_id)]
            scores = self.x[rows] @ query
            for w in range(len(low)):
                inside = (scores >= least[w]) & (scores <= high[w])
                if inside.any():
                    r, s = np.concatenate([found[w][0], rows[inside]]), np.concatenate([found[w][1], scores[inside]])
                    order = np.lexsort((self.ids[r], -s))[:k]
                    found[w] = r[order], s[order]
                    if len(order) == k:
                        least[w] = s[order[-1]]  # an equal score with a smaller id may still come
            children = _ranges(self.child[now[~leaf]], self.last[now[~leaf]])
            angle = np.arccos(np.clip(self.x[self.start[children]] @ query / max(1.0, length * self.longest), -1, 1))
            ends = [length * self.longest * np.cos(np.clip(angle + side * self.angle[children], 0, np.pi)) for side in (-1, 1)]
            nodes, top, bottom = (np.concatenate(x) for x in ((nodes[rest], children), (top[rest], ends[0]), (bottom[rest], ends[1])))
            open_ = ((top[:, None] + slack >= least) & (bottom[:, None] - slack <= high)).any(axis=1)
            nodes, top, bottom = nodes[open_], top[open_], bottom[open_]
        return found


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(starts) else np.empty(0, np.int64)


def plant(candidates: DataFrame) -> DataFrame:
    """Cover trees over ``candidates`` (tree, id, label, x), one row for each candidate: its place in its tree,
    and level, end and covering angle of every node that it is the centre of."""
    kinds = dict(candidates.dtypes)

    def grow(table: pa.Table) -> pa.Table:
        order, nodes = cover_tree(_matrix(table["x"]))
        own = [[] for _ in order]
        for level, start, end, angle in nodes:
            own[start].append({"level": level, "end": end, "angle": angle})
        kind = pa.list_(pa.struct([("level", pa.int32()), ("end", pa.int32()), ("angle", pa.float64())]))
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)), pa.int32())).append_column("nodes", pa.array(own, kind))

    return candidates.select("tree", "id", "label", "x").groupBy("tree").applyInArrow(
        grow, f"tree int, id {kinds['id']}, label {kinds['label']}, x array<bigint>, place int, nodes array<struct<level: int, end: int, angle: double>>")


def _planted(table: pa.Table) -> Tree:
    table = table.sort_by("place")
    nodes = table["nodes"].combine_chunks()
    own = nodes.flatten()
    start = np.repeat(np.arange(len(table)), nodes.value_lengths().to_numpy())
    columns = {"start": start, **{name: own.field(name).to_numpy() for name in ("level", "end", "angle")}}
    order = np.lexsort((columns["start"], columns["level"]))
    return Tree(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["x"]), {name: column[order] for name, column in columns.items()})


def search(trees: DataFrame, count: int, queries: DataFrame, number: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each window of each query: anchor_id, positive_id, id, score and rank.

    ``queries`` (``number`` rows, about) has anchor_id, label, x and windows, an array of positive_id, low and
    high. ``count`` trees are searched for rows of the same label, or of all others."""
    parts = number // QUERY_ROWS + 1
    asked = queries.select(F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("tree"), "anchor_id", "label", "x", "windows")
    searched = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def descend(candidates: pa.Table, some: pa.Table) -> pa.Table:
        out = [[] for _ in range(4)]
        if len(candidates) and len(some):
            tree, x = _planted(candidates), _matrix(some["x"])
            if float(np.abs(x).max()) * float(np.abs(tree.x).max()) * x.shape[1] >= 2**62:
                raise ValueError("a score may exceed 64 bits")
            fits = {label: (tree.labels == label) == same_label for label in set(some["label"].to_pylist())}
            for query, anchor, label, windows in zip(x, some["anchor_id"].to_pylist(), some["label"].to_pylist(), some["windows"].to_pylist()):
                low, high = (np.array([w[end] for w in windows], np.int64) for end in ("low", "high"))
                for window, (rows, scores) in zip(windows, tree.best(query, anchor, fits[label], low, high, k)):
                    for column, values in zip(out, ([anchor] * len(rows), [window["positive_id"]] * len(rows), tree.ids[rows].tolist(), scores.tolist())):
                        column.extend(values)
        return pa.table([pa.array(column, pa.int64()) for column in out], ["anchor_id", "positive_id", "id", "score"])

    found = searched.groupBy("tree", "part").cogroup(asked.groupBy("tree", "part")).applyInArrow(descend, "anchor_id long, positive_id long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every anchor and each of its ``positives`` best matches of the same label, the ``negatives`` best
    rows of other labels that score from ``lowest`` to ``highest`` percent of the positive: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Components c become floor(256 * c), and a score is the inner product with the anchor, ties going to the
    smaller id. ``is_anchor`` is a condition on the columns of ``vectors``. Rows with a null id or label, or a vector that
    is null or has a null or non-finite component, take no part; all others must be equally long. Of
    rows that repeat an id the smallest by label and vector counts. A positive without such negatives
    gives no row, nor does one whose score is below 0. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled(F.col(vector_col)).alias("x"), is_anchor.alias("anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL").groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*")
    rows = written(rows, "hard_negatives")
    # Copies score alike, so of those with one label only the smallest ids can be among the best; one may be the anchor itself.
    copy = F.row_number().over(Window.partitionBy("x", "label").orderBy("id"))
    kept = written(rows.withColumn("copy", copy).where(F.col("copy") <= max(positives + 1, negatives)).select("id", "label", "x"), "hard_negatives")
    number, count = rows.where("anchor").count(), kept.count() // TREE_ROWS + 1
    trees = written(plant(kept.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))), "hard_negatives")
    anchors = rows.where("anchor").select(F.col("id").alias("anchor_id"), "label", "x")

    everything = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(_NONE).alias("low"), F.lit(_ALL).alias("high")))
    matches = search(trees, count, anchors.withColumn("windows", everything), number, True, positives)
    matches = written(matches.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")
    window = F.struct("positive_id", F.expr(f"({lowest} * positive_score + 99) div 100").alias("low"), F.expr(f"({highest} * positive_score) div 100").alias("high"))
    windows = matches.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    best = search(trees, count, anchors.join(windows, "anchor_id"), number, False, negatives)
    return best.join(matches, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
