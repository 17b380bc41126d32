"""The whole pipeline on documents with nulls, repeated rows and repeated ids."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["odd"])
def test_each_stage_keeps_the_columns_and_only_rows_it_was_given(spark, request, folder):
    data = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    count, ids = docs.count(), {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.materialize(kept, corpus_pipeline.new_run_path(spark, "test-pipeline"))
        left = docs.count()
        assert 0 < left <= count and {r.doc_id for r in docs.select("doc_id").collect()} <= ids, name
        count = left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} <= ids
