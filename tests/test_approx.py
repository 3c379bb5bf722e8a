import os

from relworks.plans import catalogue
from tests.oracle import duck


def test_distinct_likers_within_five_percent(spark, sf01):
    got = {r.channel_id: r.likers for r in catalogue.approx_distinct_likers_per_channel(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        "SELECT v.channel_id, count(DISTINCT l.user_id) FROM video_likes l JOIN videos v ON v.id = l.video_id "
        "GROUP BY v.channel_id").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_percentiles_within_one_percent_of_rank(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = catalogue.approx_viewcount_percentiles(spark, base).collect()
    con = duck(base)
    rows = con.execute(
        "SELECT r.category_id, list(DISTINCT v.id), list(v.viewcount ORDER BY v.viewcount) FROM "
        "(SELECT DISTINCT category_id, video_id FROM video_categories_relations) r "
        "JOIN videos v ON v.id = r.video_id GROUP BY r.category_id").fetchall()
    values = {cat: sorted(vc) for cat, _, vc in rows}
    assert {r.category_id for r in got} == set(values)
    for r in got:
        vals = values[r.category_id]
        n = len(vals)
        assert r.videos == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = q * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "estimate must be a value of the set"
            assert min(abs(k - exact_rank) for k in ranks) <= max(1.0, 0.01 * n)
