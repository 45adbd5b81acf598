"""The corpus pipeline over the deliberately dirty tables."""

from __future__ import annotations

import pytest

pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_texts_survive(spark, odd_dir):
    import corpus_pipeline

    tokens = corpus_pipeline.run(spark, odd_dir).collect()
    docs = {r.doc_id for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id").collect()}
    assert {r.doc_id for r in tokens} <= docs
    assert len({r.doc_id for r in tokens}) > 0.4 * len(docs)
    assert all(r.exact and r.n_tokens * 4 == len(r.ids) for r in tokens)
