"""The corpus pipeline on the small tables: each stage's decisions hold in its result."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from presswork.llm import jobs
from presswork.session import cut_lineage


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = jobs.table(spark, small_dir, "documents")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, small_dir))
        assert docs.columns == columns
        assert 0.5 * n < docs.count() <= n
        assert docs.select("doc_id").distinct().count() == docs.count()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert encoded.where("decodes").count() == docs.count()
