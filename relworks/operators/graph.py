"""Graph walks over edge and pointer tables, as iterated DataFrame jobs.

Every round is a set-based join/aggregate whose result is reliably checkpointed, so lineage
stays short and a lost executor only recomputes the current round. The Python loop only
reads one small fingerprint or count per round; no data passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relworks.session import checkpoint_root

MAX_ROUNDS = 100
#: A node with more edges than this has them handled where they are; there are never more such nodes than the second number.
BUSY_EDGES, MOST_BUSY = 100_000, 10_000


def _undirected(edges: DataFrame) -> DataFrame:
    """Normalise to distinct (a, b) with a < b; self loops drop out."""
    return (edges.where(F.col("a") != F.col("b"))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
                 .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _busy_nodes(edges: DataFrame, rows: int) -> DataFrame | None:
    """Nodes (u) with so many edges that one task shouldn't hold them all; at most ``MOST_BUSY``."""
    if 2 * rows <= BUSY_EDGES:
        return None
    least = max(BUSY_EDGES, 2 * rows // MOST_BUSY)
    busy = _both_ways(edges).groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least).select("u").checkpoint(eager=True)
    return None if busy.isEmpty() else busy


def _with_smallest(ends: DataFrame, busy: DataFrame | None) -> DataFrame:
    """``ends`` (u, v) with ``m``, the smallest v of each u. Those of busy nodes are broadcast, so
    that their edges stay in the tasks that have them."""
    def smallest(some: DataFrame) -> DataFrame:
        return some.groupBy("u").agg(F.min("v").alias("m"))

    if busy is None:
        return ends.join(smallest(ends), "u")
    many, few = (ends.join(F.broadcast(busy), "u", how) for how in ("left_semi", "left_anti"))
    return many.join(F.broadcast(smallest(many)), "u").unionByName(few.join(smallest(few), "u"))


def _large_star(edges: DataFrame, busy: DataFrame | None) -> DataFrame:
    """Attach every larger neighbour of u to the smallest node of u's neighbourhood."""
    out = (_with_smallest(_both_ways(edges), busy).where(F.col("v") > F.col("u"))
           .select(F.col("v").alias("a"), F.least("m", "u").alias("b")))
    # Duplicates are left for the small-star step, whose output is de-duplicated anyway.
    return (out.where(F.col("a") != F.col("b"))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def _small_star(edges: DataFrame, busy: DataFrame | None) -> DataFrame:
    """Attach u and its smaller neighbours to the smallest of them."""
    joined = _with_smallest(_both_ways(edges).where(F.col("v") < F.col("u")), busy)
    out = (joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionByName(joined.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return _undirected(out)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).collect()[0]
    return (row["n"], row["h"])


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) where component is the smallest node id reachable from the node.

    ``edges`` has columns ``a`` and ``b`` (a self loop makes its node a component of its
    own); ``nodes`` (column ``node``) adds isolated nodes.
    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) turn every component into a star around its minimum in
    a logarithmic number of rounds, unlike plain label propagation whose rounds grow with
    the graph's diameter.
    """
    checkpoint_root(edges.sparkSession)
    current = _undirected(edges).checkpoint(eager=True)
    before = _fingerprint(current)
    for _ in range(MAX_ROUNDS):
        # After a large-star step no node has more smaller neighbours than it had neighbours before.
        busy = _busy_nodes(current, before[0])
        stars = _large_star(current, busy)
        current = _small_star(stars if busy is None else stars.checkpoint(eager=True), busy).checkpoint(eager=True)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    star = _both_ways(current).groupBy(F.col("u").alias("node")).agg(
        F.least(F.min("v"), F.col("u")).alias("component"))
    all_nodes = _both_ways(edges.select("a", "b")).select(F.col("u").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    all_nodes = all_nodes.distinct()
    return (all_nodes.join(star, "node", "left")
                     .select("node", F.coalesce("component", "node").alias("component")))


def walk_to_root(pointers: DataFrame, allow_cycles: bool = False) -> DataFrame:
    """Follow parent pointers to the end by pointer doubling.

    ``pointers`` has ``id`` (unique) and ``parent`` (NULL when the row is a root). Returns
    (id, root, depth): ``root`` is the root reached, or NULL when the chain reaches an id
    that is not in the table, with ``depth`` the steps taken to the root or to the missing
    id. Each round doubles the length of every unresolved pointer, so a chain of length d
    is resolved in about log2(d) rounds. Whatever is left after the rounds that a chain of all
    rows would take runs in a circle: an error, or with ``allow_cycles`` a NULL root and depth.
    """
    checkpoint_root(pointers.sparkSession)
    top = F.col("parent").isNull()
    start = pointers.select("id", F.col("parent").alias("ptr"), F.when(top, 0).otherwise(1).cast("bigint").alias("dist"),
                            F.when(top, F.col("id")).alias("root"), top.alias("done")).checkpoint(eager=True)
    # Rows that are done stay where the round that settled them wrote them; only pending ones go on.
    settled, pending = start.where("done"), start.where("NOT done")
    for _ in range(start.count().bit_length() + 2):
        if pending.isEmpty():
            break
        target = settled.unionByName(pending).select(
            F.col("id").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
            F.col("root").alias("t_root"), F.col("done").alias("t_done"), F.lit(True).alias("found"))
        j = pending.join(target, "ptr", "left")
        missing = F.col("found").isNull()
        stepped = j.select(
            "id",
            F.when(missing | F.col("t_done"), F.col("ptr")).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(missing, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(missing, F.lit(None)).when(F.col("t_done"), F.col("t_root")).alias("root"),
            (missing | F.col("t_done")).alias("done"),
        ).checkpoint(eager=True)
        settled, pending = settled.unionByName(stepped.where("done")), stepped.where("NOT done")
    else:
        if not allow_cycles:
            raise RuntimeError("parent pointers form a cycle")
    return settled.unionByName(pending).select("id", "root", F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))
