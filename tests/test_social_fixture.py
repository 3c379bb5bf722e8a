"""A three-person social network: two approved friendships, a short message exchange,
profiles and likes (names and rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relworks.plans.profiles import likes_per_gender, likes_received_by_young_users
from relworks.plans.social import friendships, top_friends


@pytest.fixture(scope="module")
def net(spark):
    users = spark.createDataFrame([(1, "john"), (2, "jack"), (3, "ann")], "id long, username string")
    requests = spark.createDataFrame([(1, 2, "approved"), (3, 1, "approved")],
                                     "initiator_user_id long, target_user_id long, status string")
    messages = spark.createDataFrame([(i + 1, a, b) for i, (a, b) in enumerate([(1, 2), (2, 1), (1, 2), (2, 1),
                                                                              (3, 1), (1, 3)])],
                                     "id long, from_user_id long, to_user_id long")
    profiles = spark.createDataFrame([(1, "m", dt.date(1990, 12, 17)), (2, "m", dt.date(1995, 12, 17)),
                                      (3, "f", dt.date(2017, 12, 17))], "user_id long, gender string, birthday date")
    likes = spark.createDataFrame([(1, 2, False), (1, 3, False), (2, 1, False), (2, 3, False), (3, 1, False),
                                   (3, 2, False), (3, 3, False)], "user_id long, video_id long, is_dislike boolean")
    return dict(users=users, requests=requests, messages=messages, profiles=profiles, likes=likes)


def test_friends_of_user_one(net):
    got = {r.friend_id for r in friendships(net["requests"]).where("user_id = 1").collect()}
    assert got == {2, 3}


def test_top_friend_of_user_one(net):
    best = {r.user_id: (r.friend_id, r.messages) for r in
            top_friends(net["requests"], net["messages"], net["users"]).collect()}
    assert best[1] == (2, 2)


def test_likes_by_gender(net):
    got = {r.gender: r.likes for r in likes_per_gender(net["likes"], net["profiles"]).collect()}
    assert got == {"m": 4, "f": 3}


@pytest.mark.parametrize("as_of,expected", [("2019-10-01 12:00:00", 3), ("2027-12-17 00:00:00", 0)])
def test_likes_received_by_young_owners(spark, net, scratch, as_of, expected):
    # every user owns one channel with one video of the same number
    spark.createDataFrame([(n, n) for n in (1, 2, 3)], "id long, user_id long").write.parquet(
        f"{scratch}/channels.parquet")
    spark.createDataFrame([(n, n) for n in (1, 2, 3)], "id long, channel_id long").write.parquet(
        f"{scratch}/videos.parquet")
    net["likes"].write.parquet(f"{scratch}/video_likes.parquet")
    net["profiles"].withColumn("country", F.lit(None).cast("string")).write.parquet(f"{scratch}/user_data.parquet")
    got = likes_received_by_young_users(spark, scratch, as_of=as_of).first().n_of_likes_below_10
    assert got == expected


def test_two_role_label_lookup(spark):
    # city labels and names in Russian, made up for the test; one label is repeated
    from relworks.plans.social import counted_lookup, single_match
    cities = spark.createDataFrame([("moscow", "Москва"), ("irkutsk", "Иркутск"), ("novgorod", "Новгород"),
                                    ("kazan", "Казань"), ("omsk", "Омск"), ("omsk", "Омск-2")],
                                   "label string, name string")
    flights = spark.createDataFrame([(1, "moscow", "omsk"), (2, "novgorod", "kazan"), (3, "irkutsk", "moscow"),
                                     (4, "kazan", "perm")], "id long, src string, dst string")
    names = counted_lookup(cities, "label", "name")

    def decode(df):
        src = names.select(F.col("label").alias("src"), F.col("name").alias("src_name"),
                           F.col("matches").alias("src_n"))
        dst = names.select(F.col("label").alias("dst"), F.col("name").alias("dst_name"),
                           F.col("matches").alias("dst_n"))
        j = df.join(src, "src", "left").join(dst, "dst", "left")
        return j.select("id", single_match("src_name", "src_n", "cities.label", "src").alias("src"),
                        single_match("dst_name", "dst_n", "cities.label", "dst").alias("dst"))

    ok = {r.id: (r.src, r.dst) for r in decode(flights.where("id IN (2, 3, 4)")).collect()}
    assert ok == {2: ("Новгород", "Казань"), 3: ("Иркутск", "Москва"), 4: ("Казань", None)}
    with pytest.raises(Exception, match="more than one row"):
        decode(flights.where("id = 1")).collect()


def test_users_with_orders_once_each(spark):
    users = spark.createDataFrame([(1, "john"), (2, "jack"), (3, "jim")], "id long, name string")
    orders = spark.createDataFrame([(1, 3), (2, 3), (3, 2)], "id long, user_id long")
    got = users.join(orders.select(F.col("user_id").alias("id")), "id", "left_semi").collect()
    assert sorted(r.name for r in got) == ["jack", "jim"]
