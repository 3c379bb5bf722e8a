import numpy as np
import pytest
from pyspark.sql import functions as F

from relworks.llm import near_vectors, top_k
from tests.llm.test_text import brute_groups

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def vectors(n=150, seed=4):
    """Random vectors, close ones, a hot group of copies, and vectors that can't be compared."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, 6)).astype(np.float32)
    rows[40:70] = rows[3] * np.float32(2)
    rows[70:100] = rows[4] + rng.normal(size=(30, 6)).astype(np.float32) * 0.15
    out = [(i, r.tolist(), None, "x") for i, r in enumerate(rows)]
    odd = [None, [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5]
    return out + [(n + i, v, 1, "x") for i, v in enumerate(odd)]


def usable(v):
    return v is not None and None not in v and bool(np.isfinite(v).all())


@pytest.mark.parametrize("cell_rows, block_rows", [(4000, 2000), (20, 7)])
def test_near_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    rows = vectors()
    unit = [np.array(v) / np.linalg.norm(v) if usable(v) and any(v) else np.zeros(6) for _, v, *_ in rows]
    links = np.array(unit) @ np.array(unit).T >= 0.95
    np.fill_diagonal(links, False)
    groups = brute_groups(range(len(rows)), lambda i, j: links[i, j])
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(tuple(r) for r in got) == [(i, int(links[i].sum()), groups[i], groups[i] == i) for i in range(len(rows))]


def test_near_vectors_of_nothing(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = near_vectors.near_vectors(spark.createDataFrame(vectors()[-5:], SCHEMA)).collect()
    assert [r.n_links for r in alone] == [0] * 5 and all(r.kept for r in alone)


@pytest.mark.parametrize("block, k", [(16_000, 5), (13, 5), (16_000, 1000)])
def test_search_equals_all_inner_products(spark, monkeypatch, block, k):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    rows = [(i, [round(x) / 4 for x in v] if usable(v) and i % 2 else v, *r) for i, v, *r in vectors()]
    weights = {i: [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for i, v, *_ in rows if usable(v)}
    frame = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(3)
    frame = frame.select(F.col("vec_id").alias("id"), top_k.scaled(F.col("embedding")).alias("weights"))
    got = sorted(tuple(r) for r in top_k.search(frame, F.col("id") % 10 == 0, k).collect())
    want = []
    for q in (i for i in weights if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(weights[q], w)), i) for i, w in weights.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    assert got == sorted(want)
    assert top_k.search(frame.limit(0), F.col("id") % 10 == 0).count() == 0
