"""Operators and expressions on small rows built here: dates, sorting, products, display
names, greetings and legacy date text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from relworks.functions.dates import completed_years, month_name, ntz, parse_legacy_timestamp, same_day_in_year, \
    weekday_name
from relworks.functions.names import fullname, greeting
from relworks.operators.aggregates import log_product, product_exact
from relworks.operators.ids import dense_ids
from relworks.operators.relational import filter_regex, in_list_with_position, ordered_positions, top_n, \
    top_n_per_group, zeros_last
from relworks.plans.social import migrate_dates


def test_zeros_last_positions(spark):
    df = spark.createDataFrame([(1, 1), (2, 30), (3, 500), (4, 2500), (5, 0), (6, 0), (7, None), (8, -4)],
                               "id long, value long")
    got = [r.id for r in ordered_positions(df, [*zeros_last("value"), F.col("id")]).orderBy("position").collect()]
    assert got == [7, 8, 1, 2, 3, 4, 5, 6]


def test_in_list_keeps_list_order(spark):
    df = spark.createDataFrame([(i, f"u{i}") for i in range(1, 8)], "id long, name string")
    got = [(r.position, r.id) for r in in_list_with_position(df, "id", [5, 1, 2, 99]).orderBy("position").collect()]
    assert got == [(1, 5), (2, 1), (3, 2)]


def test_month_regex(spark):
    df = spark.createDataFrame([("john", "may"), ("jack", "August"), ("jim", "october"), ("x", "maybe"), ("y", None)],
                               "name string, month string")
    assert sorted(r.name for r in filter_regex(df, "month", "^(may|august)$").collect()) == ["jack", "john"]


def test_dense_ids_follow_order_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 5000).alias("k"))
    out = dense_ids(df, [F.col("k").desc()], "rid", start=100).collect()
    pairs = sorted((r.rid, r.k) for r in out)
    assert [p[0] for p in pairs] == list(range(101, 5101))
    assert [p[1] for p in pairs] == sorted((p[1] for p in pairs), reverse=True)


def test_top_n_and_per_group_with_and_without_buckets(spark):
    rows = [(g, i, (i * 37) % 101) for g in range(3) for i in range(200 if g == 0 else 5)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    order = [F.col("v").desc(), F.col("i").asc()]
    want = {}
    for g in range(3):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        want.update({(g, k + 1): r[1] for k, r in enumerate(best)})
    for buckets in (None, 8):
        got = {(r.g, r.rank): r.i for r in top_n_per_group(df, ["g"], order, 4, buckets=buckets).collect()}
        assert got == want
    head = [(r.position, r.g, r.i) for r in top_n(df, order, 3).orderBy("position").collect()]
    best = sorted(rows, key=lambda r: (-r[2], r[1]))[:3]
    assert [(h[1], h[2]) for h in head] == [(r[0], r[1]) for r in best] and [h[0] for h in head] == [1, 2, 3]


def test_products(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 2, 3, 4, 5, None)] + [(2, v) for v in (2, 0, -3, None)]
                               + [(3, None), (3, None)], "g long, x long")
    x = F.coalesce("x", F.lit(1))
    got = {r.g: (r.exact, r.log) for r in df.groupBy("g").agg(product_exact(x).alias("exact"),
                                                             log_product(x).alias("log")).collect()}
    assert got == {1: (120.0, 120.0), 2: (0.0, 2.0), 3: (1.0, 1.0)}
    empty = df.where("g = 9").agg(product_exact(x).alias("e"), log_product(x).alias("l")).first()
    assert (empty.e, empty.l) == (None, None)


def test_birth_dates(spark):
    df = spark.createDataFrame([(dt.date(2017, 5, 20),), (dt.date(1995, 8, 20),), (dt.date(1983, 10, 20),),
                                (dt.date(2000, 2, 29),), (None,)], "b date")
    out = df.select(completed_years("b", ntz("2019-10-01 12:00:00")).alias("age"),
                    weekday_name(same_day_in_year("b", 2019)).alias("day"),
                    month_name("b").alias("month")).collect()
    assert [r.age for r in out] == [2, 24, 35, 19, None]
    assert [r.day for r in out] == ["Monday", "Tuesday", "Sunday", None, None]
    assert [r.month for r in out] == ["may", "august", "october", "february", None]
    assert round(sum([2, 24, 35]) / 3, 2) == 20.33
    avg_year = df.where("b < DATE '2000-01-01' OR b > DATE '2001-01-01'").agg(
        F.round(F.avg(F.year("b"))).cast("long").alias("y")).first().y
    assert avg_year == 1998


@pytest.mark.parametrize("as_of,age", [("2026-02-28 00:00:00", 9), ("2026-03-01 00:00:00", 10),
                                        ("2028-02-29 00:00:00", 12), ("2010-01-01 00:00:00", -7)])
def test_leap_day_birthday_completes_on_first_of_march(spark, as_of, age):
    df = spark.createDataFrame([(dt.date(2016, 2, 29),)], "b date")
    got = df.select(completed_years("b", ntz(as_of)).alias("a")).first().a
    assert got == age


def test_fullname_rules(spark):
    rows = [("Rossie", "lea.schoen", "Mohr"), (None, "brown.gerhard", "Dickinson"), ("Raquel", "madyson.kuhn", None),
            (None, "ana37", None), ("", "e", ""), ("A", None, "B")]
    df = spark.createDataFrame(rows, "firstname string, username string, lastname string")
    got = [r.n for r in df.select(fullname().alias("n")).collect()]
    assert got == ['Rossie "lea.schoen" Mohr', '"brown.gerhard" Dickinson', 'Raquel "madyson.kuhn"', '"ana37"',
                   ' "e" ', None]


def test_greeting_hours(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 23]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, h, 30),) for h in hours] + [(None,)], "t timestamp_ntz")
    got = [r.g for r in df.select(greeting("t").alias("g")).collect()]
    assert got == ["Доброй ночи", "Доброй ночи", "Доброе утро", "Доброе утро", "Добрый день", "Добрый день",
                   "Добрый вечер", "Добрый вечер", None]


def test_legacy_dates(spark):
    texts = ["20.05.2017 8:10", "1.2.2021 07:05", "31.2.2021 7:05", "", None, "2021-02-01 07:05", "1.2.2021 24:00",
             "29.2.2020 23:59", "1.2.21 7:05"]
    df = spark.createDataFrame([(1, 2, "approved", t) for t in texts],
                               "initiator_user_id long, target_user_id long, status string, requested_at string")
    assert [r.t for r in df.select(parse_legacy_timestamp("requested_at").alias("t")).collect()] == [
        dt.datetime(2017, 5, 20, 8, 10), dt.datetime(2021, 2, 1, 7, 5), None, None, None, None, None,
        dt.datetime(2020, 2, 29, 23, 59), None]
    rows, rejects = migrate_dates(df)
    assert rows.count() + rejects.count() == len(texts)
    assert rows.columns == ["initiator_user_id", "target_user_id", "status", "requested_at"]
    assert rejects.count() == 5
