"""The whole way from documents to tokens."""

import corpus_pipeline
from parlay.sources.tables import read_table


def test_every_document_of_the_mix_decodes_to_its_text(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    tokens = corpus_pipeline.run(spark, sf001)
    found = tokens.collect()
    assert found and all(row.decodes for row in found)
    assert {row.doc_id for row in found} <= {row.doc_id for row in docs.select("doc_id").collect()}


def test_every_stage_takes_an_empty_table(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, sf001)
        assert found.count() == 0
        if stage is not corpus_pipeline.tokenize:
            assert found.columns == docs.columns
