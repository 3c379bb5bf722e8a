"""Items that share most groups, against brute force and SQL; low limits make ordinary groups large."""

import os
import random
from collections import Counter
from itertools import permutations

import pytest

from relworks.operators.overlap import most_in_common
from relworks.plans import social
from tests.oracle import assert_same


def brute_force(rows, n, taken=()):
    groups = {}
    for item, grp in rows:
        if item is not None and grp is not None:
            groups.setdefault(grp, set()).add(item)
    common = Counter(pair for items in groups.values() for pair in permutations(items, 2) if pair not in taken)
    best = {}
    for (item, other), c in sorted(common.items(), key=lambda kv: (-kv[1], kv[0])):
        if len(best.setdefault(item, [])) < n:
            best[item].append((other, c))
    return sorted((item, rank, *row) for item, rows in best.items() for rank, row in enumerate(rows, 1))


@pytest.mark.parametrize("seed,large", [(1, 3), (2, 8), (3, 20)])
def test_large_groups_that_overlap(spark, seed, large):
    draw = random.Random(seed)
    rows = [(i, g) for i in range(60) for g in range(5) if draw.random() < 0.5]
    rows += [(draw.randrange(60), 5 + draw.randrange(40)) for _ in range(80)]
    rows += rows[:10] + [(None, 1), (3, None)]
    taken = {(draw.randrange(60), draw.randrange(60)) for _ in range(300)} | {(7, other) for other in range(30)}
    members = spark.createDataFrame(rows, "item long, grp long")
    pairs = spark.createDataFrame(sorted(taken) + [(None, 1)], "item long, other long")
    assert sorted(map(tuple, most_in_common(members, 3, large=large).collect())) == brute_force(rows, 3)
    assert sorted(map(tuple, most_in_common(members, 3, pairs, large).collect())) == brute_force(rows, 3, taken)


def test_one_huge_group_is_not_paired_up(spark):
    members = spark.range(20_000).selectExpr("id AS item", "0L AS grp")
    got = most_in_common(members, 2, large=100)
    assert got.count() == 40_000
    assert sorted(map(tuple, got.where("item IN (0, 1, 19999)").collect())) == [
        (0, 1, 1, 1), (0, 2, 2, 1), (1, 1, 0, 1), (1, 2, 2, 1), (19999, 1, 0, 1), (19999, 2, 1, 1)]


def test_no_rows(spark):
    assert most_in_common(spark.createDataFrame([], "item long, grp long"), 3).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_friend_suggestions_match_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(social.friend_suggestions(spark, base), base, social.FRIEND_SUGGESTIONS_SQL)
