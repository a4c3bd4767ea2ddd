"""The pipeline on the smallest tables: every stage takes effect and hands on whole documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from aidledger.llm.tables import read_corpus, stored


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, counts = read_corpus(spark, root, "documents"), []
    columns = docs.columns
    labels = {r.doc_id: r for r in read_corpus(spark, root, "labels").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
        assert docs.columns == columns
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        counts.append(len(ids))
        if name == "quality":
            assert sum(labels[i].quality == 0 for i in ids if i in labels) <= 3
    assert counts[0] > counts[1] > counts[2] and counts[2] > 500
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(ids)
