import os

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents


def test_stages_keep_the_documents_columns(spark, sf01):
    docs = spark.createDataFrame(documents(), SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for some in (docs, docs.limit(0)):
            result = stage(spark, some, sf01)
            assert result.columns == docs.columns, name
            assert (result.count() > 0) == (some is docs), name


def test_pipeline_drops_junk_and_near_copies(spark, sf01):
    encoded = corpus_pipeline.run(spark, sf01)
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    found = encoded.select("doc_id").distinct().join(labels, "doc_id").collect()
    assert sum(r.quality == 0 for r in found) <= 0.05 * len(found)
    assert encoded.where("piece_ids IS NULL OR size(piece_ids) = 0").isEmpty()
