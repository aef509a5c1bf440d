"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pass_on_less(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialise(stage(spark, docs, folder), "test")
        assert docs.columns == columns and 0 < docs.count() <= left, name
        left = docs.count()
    assert corpus_pipeline.run(spark, folder).where("n_tokens > 0").count() > 0
