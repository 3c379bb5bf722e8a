import contextlib
import io
import math
import os
import re

from pyspark.sql import Observation
from pyspark.sql import functions as F

from relworks.plans import prediction


def auc(rows):
    pos = [p for p, y in rows if y == 1.0]
    neg = [p for p, y in rows if y == 0.0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def log_loss(rows):
    eps = 1e-9
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for p, y in rows) / len(rows)


def test_learns_a_planted_signal(spark):
    # made-up reactions: users 1-20 dislike nearly everything, users 21-80 nearly nothing
    rows = []
    for u in range(1, 81):
        for v in range(1, 31):
            hater = u <= 20
            rows.append((u, v, hater if (u * 7 + v) % 10 else not hater))
    likes = spark.createDataFrame(rows, "user_id long, video_id long, is_dislike boolean")
    profiles = spark.createDataFrame([(u, "m" if u % 2 else "f", None) for u in range(1, 81)],
                                     "user_id long, gender string, birthday date")
    videos = spark.createDataFrame([(v, 100 * v, 60) for v in range(1, 31)], "id long, viewcount long, video_length long")
    data = prediction.labelled(likes)
    train = data.where(F.col("video_id") <= 20)
    held = data.where(F.col("video_id") > 20)
    past = prediction.history(train)
    model = prediction.fit(prediction.features(train, past, profiles, videos, leave_one_out=True))
    scored = prediction.score(model, prediction.features(held, past, profiles, videos)).collect()
    assert auc([(r.p_dislike, r.label) for r in scored]) > 0.85


def test_held_out_not_worse_than_overall_rate(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    likes = spark.read.parquet(os.path.join(base, "video_likes.parquet"))
    profiles = spark.read.parquet(os.path.join(base, "user_data.parquet"))
    videos = spark.read.parquet(os.path.join(base, "videos.parquet"))
    data = prediction.labelled(likes).withColumn("_fold", F.xxhash64("user_id", "video_id") % 5 == 0)
    train, held = data.where(~F.col("_fold")).drop("_fold"), data.where(F.col("_fold")).drop("_fold")
    past = prediction.history(train)
    model = prediction.fit(prediction.features(train, past, profiles, videos, leave_one_out=True))
    scored = [(r.p_dislike, r.label) for r in
              prediction.score(model, prediction.features(held, past, profiles, videos)).collect()]
    prior = train.agg(F.avg("label")).first()[0]
    assert all(0.0 <= p <= 1.0 for p, _ in scored)
    assert log_loss(scored) <= log_loss([(prior, y) for _, y in scored]) + 0.01


def test_query_scores_every_known_request(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = prediction.dislike_prediction(spark, base)
    reqs = spark.read.parquet(os.path.join(base, "like_requests.parquet"))
    want = reqs.where("user_id IS NOT NULL AND video_id IS NOT NULL").select("seq").distinct().count()
    assert out.count() == want
    assert out.where("p_dislike IS NULL OR p_dislike < 0 OR p_dislike > 1").count() == 0


def small_tables(spark):
    """Reactions by users 1 to 3 to videos 1 to 4; profiles of users 2 to 5; rows of videos 3 to 6. All made up for the tests."""
    likes = spark.createDataFrame([(u, v, (u + v) % 2 == 0) for u in range(1, 4) for v in range(1, 5)],
                                  "user_id long, video_id long, is_dislike boolean")
    profiles = spark.createDataFrame([(u, "m", None) for u in range(2, 6)], "user_id long, gender string, birthday date")
    videos = spark.createDataFrame([(v, 100, 60) for v in range(3, 7)], "id long, viewcount long, video_length long")
    return prediction.labelled(likes), profiles, videos


def test_features_of_pairs_known_in_part(spark):
    train, profiles, videos = small_tables(spark)
    pairs = spark.createDataFrame([(1, 6), (2, 3), (5, 1), (9, 9)], "user_id long, video_id long")
    rows = prediction.features(pairs, prediction.history(train), profiles, videos).collect()
    got = {r.user_id: (round(math.expm1(r.user_n)), round(math.expm1(r.video_n)), r.is_m, r.no_gender, round(math.expm1(r.log_views)))
           for r in rows}
    assert len(rows) == 4
    assert got == {1: (4, 0, 0.0, 1.0, 100), 2: (4, 3, 1.0, 0.0, 100), 5: (0, 3, 1.0, 0.0, 0), 9: (0, 0, 0.0, 1.0, 0)}


def test_pairs_are_shuffled_once_by_user_and_once_by_video(spark):
    train, profiles, videos = small_tables(spark)
    past = prediction.history(train)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            prediction.features(train, past, profiles, videos, leave_one_out=True).explain(mode="formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[.*label#.*\nArguments: hashpartitioning\((\w+)#", plan.getvalue())
    assert sorted(shuffled) == ["user_id", "video_id"]


def test_fitting_computes_training_rows_once(spark):
    train, profiles, videos = small_tables(spark)
    computed = spark.sparkContext.accumulator(0)

    def counted(x):
        computed.add(1)
        return x

    rows = prediction.features(train, prediction.history(train), profiles, videos, leave_one_out=True)
    prediction.fit(rows.withColumn("age", F.udf(counted, "double")("age")))
    assert computed.value == 12


def test_scores_after_the_session_observed_metrics(spark):
    train, profiles, videos = small_tables(spark)
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("n")).collect()
    assert observed.get == {"n": 3}
    rows = prediction.features(train, prediction.history(train), profiles, videos, leave_one_out=True)
    assert all(0 <= r.p_dislike <= 1 for r in prediction.score(prediction.fit(rows), rows).collect())
