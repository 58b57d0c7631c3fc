"""The corpus pipeline on rows with nulls, copies and extra columns."""

from __future__ import annotations

import os

import corpus_pipeline

from tests.conftest import data_dir


def test_pipeline_runs_stage_by_stage(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))
    result = corpus_pipeline.run(spark, data_dir("odd"))
    assert set(docs.columns) < set(result.columns)
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert result.where("size(ids) = 0 and text <> ''").count() == 0
