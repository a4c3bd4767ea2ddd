"""Targets against a loop that redistributes step by step; taken words near the targets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from aidledger.llm.mixing import count_words, mix_sources, repeat_documents, source_targets


def shared_out(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Hand out the budget by weight, clamp, and hand out the excess again until nothing is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    budget, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        level = (budget - sum(target.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        for s in over or open_:
            target[s] = min(most * sizes[s], weight[s] * level)
        open_ -= over or open_
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500}, {"a": 0, "b": 7}, {None: 3, "x": 4, "é": 100, "Z": 1, "zz": 50}, {"only": 12}])
def test_targets_match_stepwise_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_word_count(spark):
    texts = ["a b", "", None, "  a\t\nb   c\x0b", "x" * 50, " ", "\x1c a", "a " * 20000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(count_words(F.col("text"))).collect()
    assert [r[0] for r in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_taken_words_come_near_targets_and_repeat(spark):
    sized = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, 'hot', concat('s', id % 7))").alias("source"),
        (F.col("id") % 90 + 10).alias("size")).repartition(5)
    mixed = mix_sources(sized)
    rows = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"),
                                       F.max(F.col("taken") / F.col("size")).alias("most")).collect()
    assert len(rows) == 8
    for r in rows:
        assert abs(r.taken - r.target) <= 100 and r.most <= 3
    assert mixed.exceptAll(mix_sources(sized.repartition(3))).count() == 0


def test_odd_rows(spark, odd_documents):
    sized = odd_documents.withColumn("size", count_words(F.col("text")))
    assert mix_sources(sized).count() == odd_documents.count()
    copies = {r.doc_id: r.copies for r in mix_sources(sized).collect()}
    repeated = repeat_documents(odd_documents)
    assert repeated.columns == odd_documents.columns
    assert {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()} == {
        k: v * (2 if k == 6 else 1) for k, v in copies.items() if v}
    assert repeat_documents(odd_documents.limit(0)).count() == 0
