"""Operators against brute-force Python on random small inputs (with ties and NULLs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relworks.operators.graph import connected_components
from relworks.operators.ids import dense_ids
from relworks.operators.relational import top_n_per_group
from relworks.plans.reactions import late_requests

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60),
       st.integers(1, 4))
def test_top_n_per_group(spark, rows, n):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, i long, v long")
    got = {(r.g, r.rank): r.i for r in top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("i")], n)
           .collect()}
    want = {}
    for g in {r[0] for r in data}:
        best = sorted((r for r in data if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))[:n]
        want.update({(g, k + 1): r[1] for k, r in enumerate(best)})
    assert got == want


@SETTINGS
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=80, unique=True), st.integers(0, 50))
def test_dense_ids(spark, keys, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = sorted((r.id, r.k) for r in dense_ids(df, [F.col("k")], "id", start=start).collect())
    assert got == [(start + i + 1, k) for i, k in enumerate(sorted(keys))]


@SETTINGS
@given(st.lists(st.integers(0, 500), min_size=1, max_size=60), st.integers(1, 16))
def test_late_requests(spark, minutes, width):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(seq * 3, t0 + dt.timedelta(minutes=m)) for seq, m in enumerate(minutes)]
    df = spark.createDataFrame(rows + rows[:3], "seq long, requested_at timestamp_ntz")
    got = {r.seq: r.lag_seconds for r in late_requests(df, bucket_width=width).collect()}
    want, latest = {}, None
    for seq, t in rows:
        if latest is not None and t < latest:
            want[seq] = int((latest - t).total_seconds())
        latest = t if latest is None else max(latest, t)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_components(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    parent = {x: x for p in pairs for x in p}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {x: find(x) for x in parent}


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.just(0), st.integers(1, 80)), min_size=1, max_size=50))
def test_walk_to_root(spark, parents):
    # comment i + 1 points to an earlier comment, to nothing (None or 0) or to a missing id
    rows = []
    for i, p in enumerate(parents):
        cid = i + 1
        if p is not None and 0 < p < cid:
            rows.append((cid, p))
        elif p is None or p == 0:
            rows.append((cid, None))
        else:
            rows.append((cid, p + 1000))
    from relworks.operators.graph import walk_to_root
    got = {r.id: (r.root, r.depth) for r in walk_to_root(spark.createDataFrame(rows, "id long, parent long")).collect()}
    parent = dict(rows)
    want = {}
    for cid, _ in rows:
        cur, steps = cid, 0
        while True:
            p = parent[cur]
            if p is None:
                want[cid] = (cur, steps)
                break
            steps += 1
            if p not in parent:
                want[cid] = (None, steps)
                break
            cur = p
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.integers(1, 5)),
                          st.one_of(st.none(), st.booleans())), min_size=1, max_size=40),
       st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5)), max_size=6, unique=True),
       st.integers(0, 3))
def test_request_outcomes(spark, requests, stored, replays):
    from relworks.plans.reactions import outcomes
    rows = [(seq, u, v, d) for seq, (u, v, d) in enumerate(requests)]
    rows += rows[:replays]
    known_users, known_videos = {1, 2, 3, 4}, {1, 2, 3}
    got = {r.seq: r.outcome for r in outcomes(
        spark.createDataFrame(rows, "seq long, user_id long, video_id long, is_dislike boolean"),
        spark.createDataFrame([(u, v, False) for u, v in stored] or [(0, 0, False)],
                              "user_id long, video_id long, is_dislike boolean"),
        spark.createDataFrame([(u,) for u in known_users], "id long"),
        spark.createDataFrame([(v,) for v in known_videos], "id long")).collect()}
    want, seen = {}, set(stored)
    for seq, u, v, _ in sorted(set(rows)):
        if u is None or v is None:
            want[seq] = "null_key"
        elif u not in known_users:
            want[seq] = "unknown_user"
        elif v not in known_videos:
            want[seq] = "unknown_video"
        elif (u, v) in seen:
            want[seq] = "duplicate"
        else:
            want[seq] = "ok"
            seen.add((u, v))
    assert got == want


@SETTINGS
@given(st.lists(st.booleans(), min_size=1, max_size=8),
       st.lists(st.integers(1, 10), min_size=1, max_size=8),
       st.lists(st.integers(1, 10), min_size=1, max_size=12),
       st.lists(st.tuples(st.integers(1, 10), st.integers(1, 14)), max_size=20))
def test_cascade_delete(spark, deleted, channel_owner, video_channel, like_pairs):
    from relworks.operators.changes import Reference, cascade_delete
    users = [(i + 1, d) for i, d in enumerate(deleted)]
    channels = [(i + 1, o) for i, o in enumerate(channel_owner)]
    videos = [(i + 1, c) for i, c in enumerate(video_channel)]
    tables = {
        "users": spark.createDataFrame(users, "id long, is_deleted boolean"),
        "channels": spark.createDataFrame(channels, "id long, user_id long"),
        "videos": spark.createDataFrame(videos, "id long, channel_id long"),
        "likes": spark.createDataFrame(like_pairs or [(99, 99)], "user_id long, video_id long"),
    }
    refs = [Reference("channels", "user_id", "users"), Reference("videos", "channel_id", "channels"),
            Reference("likes", "user_id", "users"), Reference("likes", "video_id", "videos")]
    marked = cascade_delete(tables, refs, {"users": F.col("is_deleted")}, lambda name, df: df)
    left = {name: df.where("fate = 'left'") for name, df in marked.items()}
    gone_users = {u for u, d in users if d}
    gone_channels = {c for c, o in channels if o in gone_users}
    gone_videos = {v for v, c in videos if c in gone_channels}
    assert sorted(r.id for r in left["videos"].collect()) == sorted(v for v, _ in videos if v not in gone_videos)
    want_likes = sorted(p for p in (like_pairs or [(99, 99)]) if p[0] not in gone_users and p[1] not in gone_videos)
    assert sorted((r.user_id, r.video_id) for r in left["likes"].collect()) == want_likes


@SETTINGS
@given(st.sets(st.integers(1, 8), min_size=1), st.lists(st.tuples(st.integers(1, 10), st.integers(1, 10)),
                                                        min_size=1, max_size=10))
def test_validate_mapping(spark, keys, mapping):
    from relworks.operators.changes import validate_mapping
    got = {}
    for r in validate_mapping(spark.createDataFrame(mapping, "old_id long, new_id long"),
                              spark.createDataFrame([(k,) for k in keys], "id long")).collect():
        got.setdefault((r.old_id, r.new_id), set()).add(r.outcome)
    olds = [o for o, _ in mapping]
    news = [n for _, n in mapping]
    outcome = {}
    for o, n in mapping:
        if o not in keys:
            outcome[(o, n)] = "unknown_key"
        elif olds.count(o) > 1:
            outcome[(o, n)] = "duplicate_old"
        elif news.count(n) > 1:
            outcome[(o, n)] = "duplicate_new"
        else:
            outcome[(o, n)] = "ok"
    while True:
        moved = {o for (o, n), v in outcome.items() if v == "ok"}
        staying = keys - moved
        changed = False
        for (o, n), v in outcome.items():
            if v == "ok" and n in staying:
                outcome[(o, n)] = "collision"
                changed = True
        if not changed:
            break
    assert got == {k: {v} for k, v in outcome.items()}
