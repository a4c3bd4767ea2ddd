"""Removal of repeated passages against a search of every document before."""

import hashlib
import random

import numpy as np
import pytest

from aidledger.llm import passages
from aidledger.llm.passages import first_holders, remove_repeats
from tests.llm.conftest import prose


def brute_force(rows, width):
    """``doc_id``, removed byte spans and the bytes left, worked out passage by passage."""
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    first = {}
    for doc, text in texts:
        for i in range(len(text) - width + 1):
            if doc is not None:
                first[text[i:i + width]] = min(doc, first.get(text[i:i + width], doc))
    out = []
    for doc, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - width + 1):
            if doc is not None and first[text[i:i + width]] < doc:
                gone[i:i + width] = [True] * width
        edges = [i for i in range(len(text) + 1) if (i > 0 and gone[i - 1]) != (i < len(text) and gone[i])]
        out.append((doc, list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return out


def result(frame):
    return [(r.doc_id, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in frame.collect()]


def key(row):
    return str(row[0]), row[1], hashlib.sha256(row[2]).digest()


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents that share passages of many lengths, whole texts and near copies."""
    chance, base = random.Random(3), [prose(i, 60) for i in range(12)]
    rows = []
    for doc in range(90):
        parts = [prose(1000 + doc, chance.randint(0, 40))]
        for _ in range(chance.randint(0, 3)):
            text = chance.choice(base)
            a = chance.randrange(len(text))
            parts += [text[a:a + chance.randint(10, 200)], prose(2000 + doc, chance.randint(0, 9))]
        rows.append((doc, " é".join(parts)))
    rows += [(200, rows[5][1]), (150, rows[5][1]), (201, rows[7][1].replace("an", "é")), (202, "ab" * 200), (203, "ab" * 150),
             (204, "a" * 300), (205, "a" * 49), (206, "a" * 50), (207, None), (208, ""), (None, rows[5][1]), (209, "\x00" * 120),
             (210, "x" + "\x00" * 70), (200, rows[5][1]), (211, prose(5, 3000) + base[3]), (-4, base[2])]
    return rows


@pytest.mark.parametrize("crowd", [2048, 2])
def test_equals_brute_force(spark, corpus, crowd):
    frame = spark.createDataFrame([(d, t, 1) for d, t in corpus], "doc_id long, text string, start int").repartition(5)
    assert sorted(result(remove_repeats(frame, crowd=crowd)), key=key) == sorted(brute_force(corpus, 50), key=key)


def test_slices_are_compared_together(spark, monkeypatch):
    """Made-up long texts fill several slices; these share one row, so few rows go to each bucket."""
    tables, stored = [], passages.stored
    monkeypatch.setattr(passages, "stored", lambda frame: tables.append(stored(frame)) or tables[-1])
    chance = random.Random(4)
    a, b = ("".join(chance.choices("abcdefgh ", k=1_200_000)) for _ in range(2))
    rows = [(1, a), (2, b), (3, a), (4, "." * 20 + b), (5, a[:700_000] + "." * 20 + a[700_000:])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted((d, len(kept)) for d, _, kept in result(remove_repeats(frame))) == [
        (1, len(a)), (2, len(b)), (3, 0), (4, 20), (5, 20)]
    assert tables[0].count() == 1


def test_shards_are_merged():
    texts = [prose(i % 7, 30 + i)[i % 11:].encode() for i in range(40)]
    texts = list(dict.fromkeys(t for t in texts if len(t) >= 20))
    holders = np.arange(len(texts))[::-1].copy()
    first = {}
    for text, holder in zip(texts, holders):
        for i in range(len(text) - 19):
            first[text[i:i + 20]] = min(holder, first.get(text[i:i + 20], holder))
    expected = [first[t[i:i + 20]] for t in texts for i in range(len(t) - 19)]
    for shard_bytes in (1, 500, 1 << 20):
        assert first_holders(texts, holders, 20, shard_bytes).tolist() == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0
