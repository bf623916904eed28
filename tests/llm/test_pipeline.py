"""The corpus pipeline keeps what it should and applies every decision."""

from __future__ import annotations

import os

import corpus_pipeline
from signalyard.llm import jobs


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).cache()
    labels = {r["doc_id"]: r["toxic"] for r in
              spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    ids = lambda df: [r["doc_id"] for r in df.select("doc_id").collect()]
    stages = dict(corpus_pipeline.STAGES)

    calm = stages["toxicity"](spark, docs, sf001).cache()
    gone = set(ids(docs)) - set(ids(calm))
    assert calm.columns == docs.columns and gone
    assert sum(labels.get(i, 0) for i in gone) >= 0.8 * sum(i in labels for i in gone)

    single = stages["exact duplicates"](spark, calm, sf001).cache()
    assert single.count() == calm.select("text").distinct().count() == single.distinct().count()

    unlike = stages["near duplicates"](spark, single, sf001).cache()
    assert 0 < unlike.count() < single.count() and unlike.columns == docs.columns

    mix = stages["source mix"](spark, unlike, sf001)
    assert mix.columns == docs.columns and set(ids(mix)) <= set(ids(unlike))


def test_whole_run(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == ["doc_id", "ids", "decoded"] and out.count() > 50


def test_jobs_return_one_row_per_document(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    for job in (jobs.document_languages, jobs.document_pieces, jobs.document_toxicity, jobs.source_mix,
                jobs.exact_duplicate_documents, jobs.near_duplicate_documents,
                jobs.documents_without_repeated_strings, jobs.documents_without_repeated_passages):
        assert job(spark, sf0001).select("doc_id").distinct().count() == documents
