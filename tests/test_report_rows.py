"""Reports over a few made-up rows, against results worked out by hand: unknown ids, deleted rows,
nulls, owners without anything, and keys that differ only by case or white space."""

import pytest

from relworks import schemas
from relworks.plans import catalogue, integrity

ROWS = {
    "users": [dict(id=1, email="a@x.org"), dict(id=2, email=" A@x.org", is_deleted=True), dict(id=3, email="c@x.org")],
    "user_data": [dict(user_id=1), dict(user_id=8)],
    "channels": [dict(id=1, user_id=1, channel_name="One"), dict(id=2, user_id=9, channel_name="ONE ", is_deleted=True),
                 dict(id=3, user_id=3, channel_name="Three")],
    "videos": [dict(id=10, channel_id=1, viewcount=5, uniq_id="x"), dict(id=11, channel_id=1, viewcount=7, uniq_id="y", is_deleted=True),
               dict(id=12, channel_id=2, viewcount=1, uniq_id="X"), dict(id=13, channel_id=99, viewcount=100, uniq_id="z")],
    "video_likes": [dict(user_id=1, video_id=10, is_dislike=False), dict(user_id=2, video_id=10), dict(user_id=3, video_id=10, is_dislike=True),
                    dict(user_id=8, video_id=12, is_dislike=True), dict(user_id=1, video_id=77, is_dislike=False)],
    "video_comments": [dict(id=1, user_id=1, video_id=10), dict(id=2, user_id=1, video_id=11, is_deleted=True), dict(id=3, user_id=8, video_id=77)],
    "channel_subscriptions": [dict(user_id=1, channel_id=1, is_unsubbed=False), dict(user_id=2, channel_id=1, is_unsubbed=True),
                              dict(user_id=3, channel_id=1, is_unsubbed=False), dict(user_id=1, channel_id=2),
                              dict(user_id=8, channel_id=50, is_unsubbed=True)],
    "video_categories": [dict(id=1, category_name="music"), dict(id=2)],
    "video_categories_relations": [dict(video_id=10, category_id=1), dict(video_id=11, category_id=1), dict(video_id=77, category_id=1),
                                   dict(video_id=12, category_id=31)],
    "messages": [dict(id=1, from_user_id=1, to_user_id=2), dict(id=2, from_user_id=1, to_user_id=1), dict(id=3, from_user_id=8, to_user_id=3)],
}

EXPECTED = [
    # channel, name, videos, views, likes, dislikes, comments, active subscribers
    (catalogue.channel_engagement, {(1, "One", 2, 12, 2, 1, 2, 2), (2, "ONE ", 1, 1, 0, 1, 0, 0), (3, "Three", 0, 0, 0, 0, 0, 0)}),
    # channel, active, lapsed, rate: a subscription of unknown state is neither
    (catalogue.subscriber_counts, {(1, 2, 1, 1 / 3), (2, 0, 0, None), (50, 0, 1, 1.0)}),
    (catalogue.category_video_counts, {(1, "music", 2, 12), (2, None, 0, 0)}),
    # user, reactions, comments, active subscriptions, messages sent and received
    (catalogue.user_activity_summary, {(1, 2, 2, 1, 2, 1), (2, 1, 0, 0, 0, 1), (3, 1, 0, 1, 0, 1)}),
    (integrity.check_foreign_keys, {
        ("user_data", "user_id", 8, 1), ("channels", "user_id", 9, 1), ("video_likes", "user_id", 8, 1), ("video_comments", "user_id", 8, 1),
        ("channel_subscriptions", "user_id", 8, 1), ("videos", "channel_id", 99, 1), ("channel_subscriptions", "channel_id", 50, 1),
        ("video_likes", "video_id", 77, 1), ("video_comments", "video_id", 77, 1), ("video_categories_relations", "video_id", 77, 1),
        ("video_categories_relations", "category_id", 31, 1)}),
    (integrity.check_unique_keys, {("users", "email", "a@x.org", 2), ("channels", "channel_name", "one", 2), ("videos", "uniq_id", "x", 2)}),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")
    for name, rows in ROWS.items():
        schema = schemas.TABLES[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


@pytest.mark.parametrize("job,rows", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_report(spark, tables, job, rows):
    got = [tuple(r) for r in job(spark, tables).collect()]
    assert len(got) == len(rows) and set(got) == rows
