"""Keeping documents of good quality.

A logistic regression judges each document by the make-up of its text. That evidence is
combined with what is known about where the document comes from: the share of good documents
on its host and, more narrowly, under its path there. Hosts and paths with few documents say
little about themselves, so their shares are shrunk towards the level above by an empirical
Bayes estimate, whose strength is how much the groups really differ. A document's own text
counts once: it is left out of the shares that it is judged by.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relworks.llm.common import written
from relworks.sources.tables import read_table

#: The classifier is fitted on about so many labelled documents at most, chosen by their ids' hash.
FIT_ROWS = 20_000
#: Bounds of the prior's weight, in documents.
WEAKEST, STRONGEST = 2.0, 10_000.0

_SIGNS = b"#$%&*+<=>@\\^_~{}[]"


def _table(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars, np.uint8))


_UPPER = _table(bytes(range(65, 91)))
_SPACE = _table(b" \t\n\r\x0b\x0c")
_KINDS = np.array([_UPPER, _table(bytes(range(48, 58))), _table(_SIGNS), _table(b"!"), _table(b"|"), _table(b".,;:?'\"()"),
                   _table(b"\n"), _SPACE], np.float64)


def text_features(data: bytes | None) -> list[float]:
    """Shares of kinds of characters and words in a UTF-8 text, and last whether it has no words."""
    if not data:
        return [0.0] * 12 + [1.0]
    signs = np.frombuffer(data, np.uint8)
    shares = _KINDS @ np.bincount(signs, minlength=256) / len(signs)
    words = data.split()
    repeated = 1 - len(set(lines := data.split(b"\n"))) / len(lines)
    variety = len(set(words)) / max(1, len(words))
    return [*np.sqrt(shares).tolist(), math.log1p(len(words)), min(50.0, len(signs) / max(1, len(words))), repeated, variety, 1.0 * (not words)]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(x.as_py()) for x in texts], pa.list_(pa.float64()))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _without(good: Column | float, rows: Column | int, own: Column, weight: float, towards: Column) -> Column:
    """The share of good documents among all but one, whose chance is ``own``, shrunk ``towards`` the level above."""
    return (F.greatest(good - own, F.lit(0.0)) + weight * towards) / (rows - 1 + weight)


def _dot(weights: list[float], features: str) -> Column:
    return sum((F.lit(w) * F.element_at(features, i + 1) for i, w in enumerate(weights)), F.lit(0.0))


def _prior_weight(groups: DataFrame, good: str, rows: str, towards: Column) -> float:
    """How many documents the level above counts for, by the method of moments: the less the
    groups' shares differ beyond chance, the more."""
    off = F.col(good) / F.col(rows) - towards
    row = groups.agg(F.sum(F.col(rows) * off * off).alias("between"), F.sum(towards * (1 - towards)).alias("chance"),
                     F.sum(F.col(rows) * towards * (1 - towards)).alias("spread")).first()
    if not row["spread"]:
        return STRONGEST
    real = max(0.0, row["between"] - row["chance"]) / row["spread"]
    return min(STRONGEST, max(WEAKEST, 1 / real - 1 if real else STRONGEST))


def judge(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", id_col: str = "doc_id",
          text_col: str = "text", into: str = "judgement", least: float = 0.5, with_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``into``: evidence (log odds from the text alone), host_share
    and path_share (estimated shares of good documents among the others there), quality (probability
    that the document is good) and kept (quality is at least ``least``, and the text has words).
    Without ``with_text`` the text column is left out, and texts are read only once.

    ``labels`` has ``id_col`` and quality (1 good, 0 bad; nulls are left out). Without labels of
    both kinds the evidence is 0 for all. A null host or path is a group like any other. Rows that
    repeat an id are judged each for itself. An empty table gives no rows.
    """
    # Executors import this module for the features alone; the learning packages would cost each worker 50 MB.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    columns = [c for c in docs.columns if c != into and (with_text or c != text_col)]
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(id_col).alias("id"),
                      F.coalesce(F.col(host).cast("string"), F.lit("")).alias("h"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("p"),
                      _features(F.col(text_col).cast("binary")).alias("f"))
    seen = written(own.drop("row") if with_text else own, "quality")
    if not with_text:
        own = seen
    known = labels.where("quality IN (0, 1)").select(F.col(id_col).alias("id"), F.col("quality").cast("double").alias("label"))
    share = FIT_ROWS / max(FIT_ROWS, known.count())
    sample = written(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).join(seen.select("id", "f"), "id"), "quality")
    counts = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    weights, start, rate = [0.0] * len(text_features(None)), 0.0, 0.5
    if counts[1] and counts[1] < counts[0]:
        model = (LogisticRegression(labelCol="label", featuresCol="x", regParam=1e-4, maxIter=60)
                 .fit(sample.select("label", array_to_vector("f").alias("x"))))
        rate = counts[1] / counts[0]
        weights, start = model.coefficients.toArray().tolist(), model.intercept - math.log(rate / (1 - rate))

    # Expected good documents by path, from the text alone; hosts are sums of their paths.
    log_odds = _dot(weights, "f") + F.lit(start)
    chance = 1 / (1 + F.exp(-(log_odds + F.lit(math.log(rate / (1 - rate))))))
    paths = written(seen.groupBy("h", "p").agg(F.sum(chance).alias("good"), F.count(F.lit(1)).alias("rows")), "quality")
    hosts = paths.groupBy("h").agg(F.sum("good").alias("host_good"), F.sum("rows").alias("host_rows"))
    total = hosts.agg(F.sum("host_good"), F.sum("host_rows")).first()
    overall = F.lit(min(0.999, max(0.001, total[0] / total[1])) if total[1] else rate)
    host_weight = _prior_weight(hosts, "host_good", "host_rows", overall)
    paths = paths.join(hosts, "h")
    host_share = (F.col("host_good") + host_weight * overall) / (F.col("host_rows") + host_weight)
    path_weight = _prior_weight(paths, "good", "rows", host_share)

    others = F.least(F.greatest((F.lit(total[0]) - chance) / (total[1] - 1), F.lit(0.001)), F.lit(0.999)) if (total[1] or 0) > 1 else F.lit(rate)
    scored = own.join(paths, ["h", "p"]).withColumns({"evidence": log_odds, "chance": chance})
    scored = scored.withColumn("host_share", _without(F.col("host_good"), F.col("host_rows"), F.col("chance"), host_weight, others))
    scored = scored.withColumn("path_share", _without(F.col("good"), F.col("rows"), F.col("chance"), path_weight, F.col("host_share")))
    bounded = F.least(F.greatest(F.col("path_share"), F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = scored.withColumn("quality", 1 / (1 + F.exp(-(F.col("evidence") + _logit(bounded)))))
    has_words = F.element_at("f", len(weights)) == 0
    judgement = F.struct("evidence", "host_share", "path_share", "quality", ((F.col("quality") >= least) & has_words).alias("kept"))
    return scored.select(*[F.col("row")[c].alias(c) for c in columns], judgement.alias(into))


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """The judgement of every document, with its source as the host and its language as the path."""
    judged = judge(read_table(spark, base, "documents"), read_table(spark, base, "labels"), with_text=False)
    return judged.select("doc_id", "source", "lang", "judgement.*")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the judgement keeps, with their own columns."""
    return judge(docs, labels, into="_judgement").where("_judgement.kept").drop("_judgement")
