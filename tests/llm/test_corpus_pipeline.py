"""The whole pipeline on the small tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, small_dir).checkpoint()
        assert 0.3 * rows < docs.count() <= rows
        assert k == 4 or docs.columns == columns
    assert docs.count() == corpus_pipeline.run(spark, small_dir).count()
