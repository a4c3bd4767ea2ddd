"""Held-out accuracy of both classifiers on made-up documents, and odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from aidledger.llm.quality import QualityModel, fit_quality, keep_good
from aidledger.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from tests.llm.conftest import prose

ODD = pa.array([None, "", " \n", "a", "&", "x" * 100_000, prose(1, 30_000)], pa.string())


def examples(mark):
    rows = [(prose(i, 20 + i % 300), i % 2) for i in range(600)]
    return [(mark(text, i) if label else text) for i, (text, label) in enumerate(rows)], np.array([r[1] for r in rows], float)


def rude(text, i):
    """Stand-ins for toxic words, hidden in ordinary prose."""
    words = text.split()
    words.insert(i % len(words), ("grobble!", "snarkwit", "Zounderhead")[i // 2 % 3])
    return " ".join(words)


def tidy(text, i):
    return ". ".join(part.strip().capitalize() for part in text.split("no"))


@pytest.mark.parametrize(("model", "mark"), [(ToxicityModel, rude), (QualityModel, tidy)])
def test_held_out_accuracy(model, mark):
    texts, labels = examples(mark)
    fitted = model(texts[:400], labels[:400], 0.5)
    scores = fitted(pa.array(texts[400:]))
    assert ((scores >= 0.5) == labels[400:]).mean() > 0.95
    odd = fitted(ODD)
    assert len(odd) == len(ODD) and ((odd >= 0) & (odd <= 1)).all()
    assert np.isfinite(model([], np.empty(0), 0.0)(ODD)).all()


def test_filters_hand_on_whole_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (8, 1, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    for fit, keep in ((fit_quality, keep_good), (fit_toxicity, drop_toxic)):
        kept = keep(odd_documents, fit(odd_documents, labels))
        assert kept.columns == odd_documents.columns and kept.exceptAll(odd_documents).count() == 0
        assert keep(odd_documents.limit(0), fit(odd_documents.limit(0), labels.limit(0))).count() == 0


def test_the_order_of_words_counts():
    """Two made-up phrases of the same harmless words: only one order is toxic."""
    phrase = "grumble pocket lantern"
    texts, labels = examples(lambda text, i: f"{text} {phrase} {text}")
    turned = " ".join(reversed(phrase.split()))
    texts = [t if label else f"{t} {turned} {t}" for t, label in zip(texts, labels)]
    model = ToxicityModel(texts, labels, 0.5)
    said, mixed = model(pa.array([f"{prose(9001, 30)} {p} {prose(9002, 30)}" for p in (phrase, turned)]))
    assert said > 0.5 > mixed
