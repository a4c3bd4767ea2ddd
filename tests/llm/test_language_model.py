"""Counts against a plain unigram model; the network against differences and as a distribution."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aidledger.llm.language_model import Network, fit_language_model, score_texts
from tests.llm.conftest import prose


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]


def test_derivatives():
    network, chance = Network(np.ones(12), 4, 5), np.random.default_rng(1)
    names = ("enter", "again", "leave", "bias", "inner", "inner_bias")
    for name in names:
        setattr(network, name, getattr(network, name).astype(np.float64))
    inputs, targets = chance.integers(0, 12, (2, 6, 3))
    start = chance.standard_normal((3, 5)).astype(np.float32)

    def loss():
        state, total = start, 0
        for x, y in zip(inputs, targets, strict=True):
            state = network.step(np.where(x[:, None] == 0, 0, state), x)[0]
            total -= network.log_probabilities(state, y).sum()
        return total / inputs.size

    for name, slope in zip(names, network._window(start, inputs, targets)[1], strict=True):
        weight, at = getattr(network, name), tuple(n // 2 for n in slope.shape)
        weight[at] += 1e-3
        above = loss()
        weight[at] -= 2e-3
        assert slope[at] == pytest.approx((above - loss()) / 2e-3, rel=0.02, abs=1e-5)
        weight[at] += 1e-3


def test_counts_and_gain(spark):
    rows = [(i, prose(i % 150, 30 + i % 90) + (". rare%d" % i), i % 7 == 2) for i in range(400)]
    rows += [(500, None, True), (501, "", False), (501, "", False), (502, "never seen", True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    got = score_texts(table, fit_language_model(table.filter("not held_out"))).collect()
    counts = Counter(w for _, t, held in rows if not held for w in words(t))
    total, size = sum(counts.values()), len(counts)
    texts = {i: t for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        own = words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in own))
        assert r.score < 0
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    empty = table.limit(0)
    assert score_texts(empty, fit_language_model(empty)).agg(F.count("*")).first()[0] == 0


def test_learns_from_every_text(spark):
    """Only a few texts, the last ones by hash, say the words in a fixed order."""
    ids = [r.id for r in spark.range(1500).orderBy(F.xxhash64("id"), "id").collect()]
    chance, names = np.random.default_rng(2), "red green blue white".split()
    rows = [(i, " ".join(chance.choice(names, 10)), False) for i in ids[:1300]]
    rows += [(i, " ".join(names * 75), False) for i in ids[1300:]] + [(2000, " ".join(names * 75), True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = score_texts(table, fit_language_model(table.filter("not held_out"))).filter("held_out").first()
    assert found.score > found.base_score / 2


def test_words_of_one_class_follow_the_state(spark):
    """All words end alike, so only the choice within their class tells a fixed order from a shuffled one."""
    names = ["raling", "boling", "kiling", "teling"]
    rows = [(i, " ".join(names * 40), False) for i in range(400)]
    rows += [(1000, " ".join(names * 5000), True), (1001, " ".join(np.random.default_rng(3).permutation(names * 5000)), True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r for r in score_texts(table, fit_language_model(table.filter("not held_out"))).filter("held_out").collect()}
    assert found[1000].n_tokens == found[1001].n_tokens == 20001
    assert found[1000].score > found[1000].base_score / 2 > found[1001].score
