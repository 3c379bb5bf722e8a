import os

import pytest

from relworks.operators import graph
from relworks.operators.graph import connected_components, walk_to_root
from relworks.plans import social, threads
from tests.oracle import assert_same, duck

CASES = [
    (social.friends_of, social.FRIENDS_OF_SQL),
    (social.top_friend, social.TOP_FRIEND_SQL),
    (social.conversation_pair_counts, social.CONVERSATION_PAIR_COUNTS_SQL),
    (social.mutual_friend_requests, social.MUTUAL_FRIEND_REQUESTS_SQL),
    (social.messages_with_party_names, social.MESSAGES_WITH_PARTY_NAMES_SQL),
    (social.greeting_by_message_hour, social.GREETING_BY_MESSAGE_HOUR_SQL),
    (social.migrate_request_dates, social.MIGRATE_REQUEST_DATES_SQL),
    (threads.dangling_comment_parents, threads.DANGLING_COMMENT_PARENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), base, sql)


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (c, sizes[c]) for n, c in comp.items()}


@pytest.mark.parametrize("busy_edges", [100_000, 5])
def test_components_small_graph(spark, monkeypatch, busy_edges):
    monkeypatch.setattr(graph, "BUSY_EDGES", busy_edges)
    # a long path (many rounds for label propagation), a star, a self loop and a pair
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, j) for j in range(200, 230)]
    pairs = path[::-1] + star + [(300, 300), (401, 400), (400, 401)]
    nodes = {x for p in pairs for x in p}
    edges = spark.createDataFrame(pairs, "a long, b long")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: r.component for r in connected_components(edges, node_df).collect()}
    want = union_find(pairs, nodes)
    assert got == {n: c for n, (c, _) in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_friend_components_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pairs = duck(base).execute(
        "SELECT initiator_user_id, target_user_id FROM friend_requests WHERE lower(trim(status)) = 'approved'"
    ).fetchall()
    nodes = {x for p in pairs for x in p}
    want = union_find(pairs, nodes)
    got = {r.user_id: (r.component_id, r.component_size) for r in social.friend_components(spark, base).collect()}
    assert got == want


def brute_roots(rows):
    parent = {i: p for i, p in rows}
    out = {}
    for i, _ in rows:
        steps, cur = 0, i
        while True:
            p = parent[cur]
            if p is None or p == 0:
                out[i] = (cur, steps)
                break
            steps += 1
            if p not in parent:
                out[i] = (None, steps)
                break
            cur = p
    return out


def test_walk_to_root_small(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 0), (8, 7)]
    df = spark.createDataFrame([(i, None if p in (None, 0) else p) for i, p in rows], "id long, parent long")
    got = {r.id: (r.root, r.depth) for r in walk_to_root(df).collect()}
    assert got == brute_roots(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thread_roots_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duck(base).execute("SELECT id, parent_comment FROM video_comments").fetchall()
    want = brute_roots(rows)
    got = {r.comment_id: (r.root_id, r.depth) for r in threads.comment_thread_roots(spark, base).collect()}
    assert got == want
    sizes = threads.comment_thread_sizes(spark, base).collect()
    per_root = {}
    for cid, (root, depth) in want.items():
        if root is not None:
            n, d = per_root.get(root, (0, 0))
            per_root[root] = (n + 1, max(d, depth))
    assert {r.root_id: (r.comments, r.max_depth) for r in sizes} == per_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_video_discussions_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duck(base).execute("SELECT id, parent_comment, video_id FROM video_comments").fetchall()
    roots = brute_roots([(i, p) for i, p, _ in rows])
    want = {}
    for i, _, v in rows:
        root, depth = roots[i]
        c, t, r, d = want.get(v, (0, 0, 0, 0))
        want[v] = (c + 1, t + (depth == 0), r + (depth > 0), max(d, depth if root is not None else 0))
    got = {r.video_id: (r.comments, r.threads, r.replies, r.max_depth)
           for r in threads.video_discussions(spark, base).collect()}
    assert got == want
