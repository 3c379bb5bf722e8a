"""A small video-hosting model built from a key pattern:
with g(n) = (n - 1) % 10 + 1, user u owns channel u and follows channels u and g(u + 1);
video n is in channel and category g(n) and has one reaction and one comment (id n) from
user g(n), who also reacts to that comment. Names and texts are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relworks.operators.changes import Reference, apply_defaults, assign_ids, cascade_delete, insert_select
from relworks.operators.quality import (check_domain, check_foreign_key, check_not_null, check_restrict,
                                        check_unique, require_any)
from relworks.plans.maintenance import MODEL_REFERENCES
from relworks.plans.profiles import directory, register_directory_views
from relworks.plans.reactions import apply_outcomes, outcomes
from relworks.sources.rows import load_rows


def g(n):
    return (n - 1) % 10 + 1


@pytest.fixture(scope="module")
def model(spark):
    t0 = dt.datetime(2019, 1, 1)
    names = [("Rossie", "lea.schoen", "Mohr"), (None, "brown.gerhard", "Dickinson"), ("Raquel", "madyson.kuhn", None),
             (None, "ana37", None)] + [(f"F{u}", f"user{u}", f"L{u}") for u in range(5, 11)]
    users = spark.createDataFrame(
        [(u, *names[u - 1], f"u{u}@example.org", "0" * 40, t0, None, u > 3) for u in range(1, 11)],
        "id long, firstname string, username string, lastname string, email string, password_hash string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, is_deleted boolean"
    ).select("id", "firstname", "lastname", "username", "email", "password_hash", "created_at", "updated_at",
             "is_deleted")
    profiles = spark.createDataFrame([(u, "m" if u <= 4 else "f", dt.date(1990, 1, u)) for u in range(1, 11)],
                                     "user_id long, gender string, birthday date")
    profiles = profiles.withColumns({c: F.lit(None).cast("string") for c in ("country", "hometown", "bio")})
    channels = spark.createDataFrame([(u, u, f"channel{u}") for u in range(1, 11)],
                                     "id long, user_id long, channel_name string")
    subs = spark.createDataFrame([(u, c, False) for u in range(1, 11) for c in (u, g(u + 1))],
                                 "user_id long, channel_id long, is_unsubbed boolean")
    videos = spark.createDataFrame([(n, g(n), f"video{n}", n, 0, None) for n in range(1, 51)],
                                   "id long, channel_id long, video_name string, viewcount long, likes_count long, "
                                   "updated_at timestamp_ntz")
    likes = spark.createDataFrame([(g(n), n, False) for n in range(1, 51)], "user_id long, video_id long, is_dislike boolean")
    comments = spark.createDataFrame([(n, g(n), n) for n in range(1, 51)], "id long, user_id long, video_id long")
    comment_likes = spark.createDataFrame([(g(n), n) for n in range(1, 51)], "user_id long, comment_id long")
    categories = spark.createDataFrame([(c, f"cat{c}") for c in range(1, 11)], "id long, category_name string")
    relations = spark.createDataFrame([(n, g(n)) for n in range(1, 51)], "video_id long, category_id long")
    return dict(users=users, user_data=profiles, channels=channels, channel_subscriptions=subs, videos=videos,
                video_likes=likes, video_comments=comments, comment_likes=comment_likes,
                video_categories=categories, video_categories_relations=relations)


def test_cascade_delete_user_one(model):
    refs = MODEL_REFERENCES + [Reference("comment_likes", "user_id", "users"),
                               Reference("comment_likes", "comment_id", "video_comments")]
    marked = cascade_delete(model, refs, {"users": F.col("id") == 1}, lambda name, df: df.checkpoint())
    counts = {name: df.where("fate = 'left'").count() for name, df in marked.items()}
    assert counts == {"users": 9, "user_data": 9, "channels": 9, "videos": 45, "video_likes": 45,
                      "video_comments": 45, "comment_likes": 45, "video_categories_relations": 45,
                      "channel_subscriptions": 17, "video_categories": 10}


def test_directory_and_genders(spark, model, scratch):
    rows = directory(model["users"], model["user_data"]).orderBy("user_id").collect()
    assert len(rows) == 10 and sum(r.is_deleted for r in rows) == 7
    assert [r.fullname for r in rows[:4]] == ['Rossie "lea.schoen" Mohr', '"brown.gerhard" Dickinson',
                                             'Raquel "madyson.kuhn"', '"ana37"']
    model["users"].write.parquet(f"{scratch}/users.parquet")
    model["user_data"].withColumns({"created_at": F.lit(None).cast("timestamp_ntz"),
                                    "updated_at": F.lit(None).cast("timestamp_ntz")}).select(
        "user_id", "gender", "birthday", "country", "hometown", "bio", "created_at", "updated_at").write.parquet(
        f"{scratch}/user_data.parquet")
    register_directory_views(spark, scratch)
    assert spark.sql("SELECT count(*) AS n FROM full_user_info").first().n == 10
    totals = {r.gender: r.total for r in spark.sql("SELECT * FROM gender_aggregate_info").collect()}
    assert totals == {"m": 4, "f": 6}


def test_fifty_likes_all_ok(spark, model):
    requests = model["video_likes"].select(F.col("video_id").alias("seq"), "user_id", "video_id", "is_dislike")
    empty = model["video_likes"].where("false")
    out = outcomes(requests, empty, model["users"], model["videos"])
    assert {r.outcome for r in out.collect()} == {"ok"}
    new_likes, new_videos = apply_outcomes(out, empty, model["videos"].select(
        "id", "channel_id", "video_name", F.lit(None).cast("string").alias("description"),
        F.lit("x").alias("uniq_id"), "viewcount", F.lit(1).cast("long").alias("video_length"), "likes_count",
        F.lit(None).cast("string").alias("metadata"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
        "updated_at", F.lit(False).alias("is_deleted")))
    assert new_likes.count() == 50
    assert {r.likes_count for r in new_videos.collect()} == {1}


def test_load_rows_rejects_bad_values(spark):
    raw = spark.createDataFrame([("1", "john", "20.05.2017", "1"), ("x", "jack", "1995-08-20", "0"),
                                 ("3", "jim", "1983-10-20", "maybe"), (" 4", "ann", "1983-10-20", "true"),
                                 ("5", None, None, None)], "a string, b string, c string, d string")
    schema = "id long, name string, birthday date, is_deleted boolean"
    from pyspark.sql.types import _parse_datatype_string
    rows, rejects = load_rows(raw, _parse_datatype_string(schema), by_position=True)
    assert sorted(tuple(r) for r in rows.collect()) == [(4, "ann", dt.date(1983, 10, 20), True),
                                                        (5, None, None, None)]
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["bad_value:birthday", "bad_value:id", "bad_value:is_deleted"]


def test_defaults_insert_and_ids(spark):
    existing = spark.createDataFrame([(1, "john"), (2, "jack")], "id long, name string")
    new = spark.createDataFrame([(None, "jim"), (7, "ann"), (None, "bob")], "id long, name string")
    ids = assign_ids(new, existing, [F.col("name")])
    assert sorted((r.id, r.name) for r in ids.collect()) == [(7, "ann"), (8, "bob"), (9, "jim")]
    stamped = apply_defaults(ids, {"created_at": F.lit("2019-10-01 12:00:00").cast("timestamp_ntz"),
                                   "name": F.lit("ignored")})
    assert stamped.where("name = 'ignored'").count() == 0 and stamped.where("created_at IS NULL").count() == 0
    merged = insert_select(existing, ids.select("name", "id"), F.col("id") > 7)
    assert merged.count() == 4


def test_generic_rules(spark):
    products = spark.createDataFrame([(1, "prod1", "desc1", 1), (2, "prod2", None, 2), (3, None, "desc3", 9),
                                      (4, None, None, None), (5, "prod1", "x" * 30, 1)],
                                     "id long, name string, description string, catalog_id long")
    catalogs = spark.createDataFrame([(1, "CPUs"), (2, "Memory")], "id long, name string")
    ok, bad = require_any(products, ["name", "description"], "name_and_description_null")
    assert ok.count() == 4 and [r.id for r in bad.collect()] == [4]
    ok, bad = check_foreign_key(products, catalogs, "catalog_id", "id")
    assert [r.id for r in bad.collect()] == [3]
    ok, bad = check_unique(products, F.col("name"), "id")
    assert [r.id for r in bad.collect()] == [5]
    ok, bad = check_not_null(products, ["name"])
    assert sorted(r.id for r in bad.collect()) == [3, 4]
    ok, bad = check_domain(products, lengths={"description": 20}, ranges={"catalog_id": (0, 5)})
    assert sorted((r.id, r.reason) for r in bad.collect()) == [(3, "out_of_range"), (5, "too_long")]
    assert sorted(r.id for r in check_restrict(catalogs, "id", [(products, "catalog_id")]).collect()) == [1, 2]


def test_lookup_in_two_roles_fails_only_on_a_repeated_key_in_use(spark, scratch):
    from relworks.plans.social import messages_with_party_names
    users = spark.createDataFrame([(1, "ann"), (2, "bob"), (2, "bob2")], "id long, username string")
    users.write.parquet(f"{scratch}/users.parquet")
    spark.createDataFrame([(10, 1, 3, "hi", None)],
                          "id long, from_user_id long, to_user_id long, body string, created_at timestamp_ntz"
                          ).write.parquet(f"{scratch}/one/messages.parquet")
    spark.createDataFrame([(10, 1, 2, "hi", None)],
                          "id long, from_user_id long, to_user_id long, body string, created_at timestamp_ntz"
                          ).write.parquet(f"{scratch}/two/messages.parquet")
    import os
    for sub in ("one", "two"):
        os.symlink(f"{scratch}/users.parquet", f"{scratch}/{sub}/users.parquet")
    got = messages_with_party_names(spark, f"{scratch}/one").collect()
    assert [(r.message_id, r.from_username, r.to_username) for r in got] == [(10, "ann", None)]
    with pytest.raises(Exception, match="more than one row"):
        messages_with_party_names(spark, f"{scratch}/two").collect()


def test_unique_against_existing_keys(spark):
    existing = spark.createDataFrame([(1, "a@x.org")], "id long, email string")
    new = spark.createDataFrame([(5, "A@x.org"), (6, "b@x.org"), (7, "b@x.org"), (8, None)], "id long, email string")
    ok, bad = check_unique(new, F.lower("email"), "id", existing=existing, existing_key=F.lower("email"))
    assert sorted((r.id, r.reason) for r in bad.collect()) == [(5, "existing_key"), (7, "duplicate_key")]
    assert sorted(r.id for r in ok.collect()) == [6, 8]


def test_touch_only_changed_rows(spark):
    from relworks.operators.changes import touch_updated_at
    t0 = dt.datetime(2020, 1, 1)
    before = spark.createDataFrame([(1, "a", None, t0), (2, "b", None, t0), (3, None, 5, None)],
                                   "id long, name string, n long, updated_at timestamp_ntz")
    after = spark.createDataFrame([(1, "a", None, t0), (2, "B", None, t0), (3, None, 5, None), (4, "d", 1, None)],
                                  "id long, name string, n long, updated_at timestamp_ntz")
    as_of = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    got = {r.id: r.updated_at for r in touch_updated_at(before, after, "id", as_of).collect()}
    assert got == {1: t0, 2: dt.datetime(2025, 1, 1), 3: None, 4: dt.datetime(2025, 1, 1)}
