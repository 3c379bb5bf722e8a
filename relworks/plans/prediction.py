"""Dislike prediction: learn from stored reactions which (user, video) pairs are likely
dislikes, and score incoming requests.

Features per pair are target-encoded dislike rates of the user and of the video (smoothed
towards the overall rate; leave-one-out on training rows so a row never sees its own
label), activity counts, the user's gender and age, and the video's views and length. A
logistic regression is fitted with Spark ML, whose optimiser aggregates gradients across
partitions, so training is distributed like any other aggregation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.functions.dates import DEFAULT_AS_OF, completed_years, ntz
from relworks.functions.text import text_key
from relworks.plans.reactions import distinct_requests
from relworks.session import checkpoint_root, run_dir
from relworks.sources.sinks import read_back, write_snapshot
from relworks.sources.tables import read_tables

FEATURES = ["user_rate", "video_rate", "user_n", "video_n", "is_m", "is_f", "no_gender", "age", "no_age",
            "log_views", "log_length"]
SMOOTHING = 5.0


def labelled(likes: DataFrame) -> DataFrame:
    """Stored reactions with a known reaction: (user_id, video_id, label)."""
    return (likes.where(F.col("is_dislike").isNotNull())
                 .select("user_id", "video_id", F.col("is_dislike").cast("double").alias("label")))


def _rate(d: Column, n: Column, prior: Column) -> Column:
    return (d + F.lit(SMOOTHING) * prior) / (n + F.lit(SMOOTHING))


class History(NamedTuple):
    """How many reactions and dislikes each user and each video has, and the overall dislike rate."""

    users: DataFrame
    videos: DataFrame
    prior: Column


def history(train: DataFrame) -> History:
    """The counts of ``train`` (user_id, video_id, label), kept so that fitting and scoring share them."""
    checkpoint_root(train.sparkSession)
    users, videos = (train.groupBy(f"{one}_id").agg(F.count(F.lit(1)).alias(f"_{one[0]}n"), F.sum("label").alias(f"_{one[0]}d"))
                          .checkpoint(eager=True) for one in ("user", "video"))
    return History(users, videos, users.agg(F.sum("_ud") / F.sum("_un")).scalar())


def features(pairs: DataFrame, past: History, profiles: DataFrame, videos: DataFrame,
             as_of: str = DEFAULT_AS_OF, leave_one_out: bool = False) -> DataFrame:
    """Add the model's feature columns to ``pairs`` (user_id, video_id[, label]).

    Rates come from ``past``; with ``leave_one_out`` each row's own label is taken out of
    its user's and video's counts (the rows of ``pairs`` must then be those that ``past`` counts).

    What is known of each user, and of each video, is put together first. The pairs, of which
    there are far more, are then shuffled once by user and once by video.
    """
    own = F.col("label") if leave_one_out else F.lit(0.0)
    seen = F.lit(1.0) if leave_one_out else F.lit(0.0)
    prof = profiles.select("user_id", text_key("gender").alias("_g"),
                           completed_years("birthday", ntz(as_of)).alias("_age"))
    vinfo = videos.select(F.col("id").alias("video_id"), "viewcount", "video_length")
    j = (pairs.join(past.users.join(prof, "user_id", "full"), "user_id", "left")
              .join(past.videos.join(vinfo, "video_id", "full"), "video_id", "left"))
    un = F.coalesce(F.col("_un"), F.lit(0)) - seen
    vn = F.coalesce(F.col("_vn"), F.lit(0)) - seen
    return j.select(
        *pairs.columns,
        _rate(F.coalesce(F.col("_ud"), F.lit(0.0)) - own, un, past.prior).alias("user_rate"),
        _rate(F.coalesce(F.col("_vd"), F.lit(0.0)) - own, vn, past.prior).alias("video_rate"),
        F.log1p(un).alias("user_n"),
        F.log1p(vn).alias("video_n"),
        (F.col("_g") == "m").cast("double").alias("is_m"),
        (F.col("_g") == "f").cast("double").alias("is_f"),
        F.col("_g").isNull().cast("double").alias("no_gender"),
        F.coalesce(F.col("_age").cast("double"), F.lit(0.0)).alias("age"),
        F.col("_age").isNull().cast("double").alias("no_age"),
        F.log1p(F.greatest(F.coalesce("viewcount", F.lit(0)), F.lit(0))).alias("log_views"),
        F.log1p(F.greatest(F.coalesce("video_length", F.lit(0)), F.lit(0))).alias("log_length"),
    ).fillna(0.0, subset=["is_m", "is_f"])


def fit(train_rows: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the feature assembly and logistic regression on rows from ``features``.

    Fitting reads the rows several times, so they are stored first: else each reading would
    join and shuffle all reactions again. The model is stored and loaded too, which leaves its
    training summary behind: that holds the session, and can't be sent to tasks once the session
    has observed metrics.
    """
    rows = train_rows.select(*FEATURES, "label")
    out_dir = run_dir(rows.sparkSession, "dislike_prediction")
    stored = write_snapshot(rows, f"{out_dir}/training")
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg,
                                 standardization=True)]
    Pipeline(stages=stages).fit(read_back(rows.sparkSession, stored, rows.schema)).save(f"{out_dir}/model")
    return PipelineModel.load(f"{out_dir}/model")


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p_dislike``, the model's probability that the pair is a dislike."""
    out = model.transform(rows)
    return out.withColumn("p_dislike", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                               "probability", "prediction")


def dislike_prediction(spark: SparkSession, base: str, threshold: float = 0.5,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Score every distinct request with a known (user, video): probability of a dislike and
    whether it passes ``threshold``. The model learns from all stored reactions."""
    likes, profiles, videos, requests = read_tables(spark, base, "video_likes", "user_data", "videos", "like_requests")
    train = labelled(likes)
    past = history(train)
    model = fit(features(train, past, profiles, videos, as_of, leave_one_out=True))
    reqs = (distinct_requests(requests).where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull())
                                      .select("seq", "user_id", "video_id"))
    scored = score(model, features(reqs, past, profiles, videos, as_of))
    return scored.select("seq", "user_id", "video_id", "p_dislike",
                         (F.col("p_dislike") >= threshold).alias("predicted_dislike"))
