"""The corpus pipeline: from raw documents to the pieces a language model is trained on.

Each stage takes and returns documents (the last adds piece ids); between stages they are written
as Parquet to the shared checkpoint folder and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relworks.llm import mixing, quality, simhash, unigram
from relworks.llm.common import written
from relworks.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, read_table(spark, base, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that a mix by source takes, each as often as it is taken."""
    return mixing.mix(docs, whole=True)


def encode_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with their piece ids, from which the text can be decoded exactly."""
    return unigram.encode(docs).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_text),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The last stage's result over the documents in ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base), "pipeline")
    return docs
