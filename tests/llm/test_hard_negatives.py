import numpy as np
import pytest
from pyspark.sql import functions as F

from relworks.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, id int, rank string"


def rows(seed=3):
    """Clustered and scattered vectors of different lengths, a hot vector, ties, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 5))
    near = centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, 5)) * 0.1
    values = np.vstack([near, rng.normal(size=(100, 5)) * rng.choice([0.1, 1, 9], (100, 1)), np.repeat(near[:1], 150, axis=0), np.round(rng.normal(size=(50, 5)))])
    values[-1] = 0
    out = [(i, v.tolist(), "abc"[rng.integers(3)], 1, "x") for i, v in enumerate(values[rng.permutation(len(values))])]
    return out + [(700, None, "a", 1, "x"), (710, [None] * 5, "a", 1, "x"), (720, [float("nan")] * 5, "a", 1, "x"), (730, [1.0] * 5, None, 1, "x"), (None, [1.0] * 5, "a", 1, "x")]


def brute(data, positives, negatives):
    known = {i: (np.floor(256 * np.array(v)).astype(int), label) for i, v, label, *_ in data
             if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for anchor in (i for i in known if i % 10 == 0):
        scores = sorted((-int(known[anchor][0] @ x), i, label) for i, (x, label) in known.items() if i != anchor)
        for s, positive, _ in [m for m in scores if m[2] == known[anchor][1]][:positives]:
            inside = [(i, -t) for t, i, label in scores if label != known[anchor][1] and 50 * -s <= 100 * -t <= 95 * -s]
            found += [(anchor, positive, rank, i, -s, t) for rank, (i, t) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("tree_rows, leaf_rows, positives, negatives", [(8000, 64, 5, 3), (150, 2, 5, 3), (8000, 5, 2, 900)])
def test_equals_a_comparison_with_all_rows(spark, monkeypatch, tree_rows, leaf_rows, positives, negatives):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 25)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    data = rows()
    frame = spark.createDataFrame(data + data[:9], SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, positives, negatives)
    assert sorted(tuple(r) for r in got.collect()) == brute(data, positives, negatives)


def test_nothing_to_mine(spark):
    frame = spark.createDataFrame(rows(), SCHEMA)
    for some in (frame.limit(0), frame.where("label IS NULL"), frame.where("label = 'a'"), frame.where("vec_id = 10")):
        assert hard_negatives.hard_negatives(some, F.col("vec_id") % 10 == 0).count() == 0


def test_a_tree_skips_what_its_angles_rule_out():
    rng = np.random.default_rng(0)
    x = (np.repeat(rng.normal(size=(40, 8)), 50, axis=0) * 256 + rng.normal(size=(2000, 8)) * 5).astype(np.int64)
    order, nodes = hard_negatives.cover_tree(x)
    assert sorted(order) == list(range(2000))
    points = hard_negatives._augmented(x)[order]
    for _, start, end, angle in nodes:
        assert np.arccos(np.clip(points[start:end] @ points[start], -1, 1)).max() <= angle + 1e-6
    levels = {name: np.array([n[i] for n in sorted(nodes)]) for i, name in enumerate(("level", "start", "end", "angle"))}
    tree = hard_negatives.Tree(np.arange(2000), np.zeros(2000), x[order], levels)
    seen = []
    tree.x = type("Counted", (np.ndarray,), {"__getitem__": lambda self, rows: seen.append(np.size(rows)) or np.asarray(self)[rows]})(x.shape, x.dtype, x[order].copy())
    [(rows_found, scores)] = tree.best(x[order][7], 7, np.ones(2000, bool), np.array([-2**62]), np.array([2**62]), 5)
    every = x[order] @ x[order][7]
    every[7] = -2**62
    assert scores.tolist() == sorted(every.tolist())[::-1][:5] and sum(seen) < 1000
