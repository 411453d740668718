from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_every_document_left(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf_small), name)
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == before


def test_odd_rows_pass_through_every_stage(spark, sf_small):
    odd = [(None, None, None, None, None), (1, None, "en", "a", 0), (1, None, "en", "a", 0), (2, "", "en", "a", 0),
           (3, "one word", "en", "a", 8), (4, "x " * 200_000, "en", "a", 400_000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf_small), name)
    assert {r.doc_id for r in docs.collect()} == {None, 1, 2, 3, 4}
    assert docs.count() == 5
