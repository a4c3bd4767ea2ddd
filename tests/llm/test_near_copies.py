"""Classes of near copies against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from aidledger.llm import near_copies
from aidledger.llm.near_copies import keep_one_of_each, near_copy_classes, report_near_copies
from tests.llm.conftest import prose


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def classes(rows) -> dict:
    sets, root = [shingles(t) for _, t in rows], {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(rows[i][0]), find(rows[j][0])
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for (i, _), s in zip(rows, sets, strict=True)}


@pytest.fixture(scope="module")
def rows():
    chance, rows = random.Random(3), []
    for base in range(12):
        words = prose(base, chance.choice([3, 20, 60, 300])).split()
        for _ in range(chance.choice([1, 3, 30])):
            copy = list(words)
            for _ in range(chance.randint(0, max(1, len(words) // 40))):
                copy[chance.randrange(len(copy))] = prose(chance.random(), 1)
            shared = prose(99, 12) + "\n" if chance.random() < 0.3 else ""
            rows.append((len(rows) * 7 % 1009, shared + " ".join(copy).replace("an", "An")))
    return [*rows, (2000, None), (2001, ""), (2002, " \n"), (2003, "one two"), (2004, "ONE\ttwo"), (2005, "one two two")]


def test_classes_match_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_classes(table).collect()}
    assert got == classes(rows)
    split = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_classes(table, group_members=7).collect()}
    assert split == got


def test_no_cell_holds_most_near_copies_of_one_text(spark, monkeypatch):
    """Made-up variants of one text: all agree in their least hashes, yet they are dealt out evenly."""
    chance, base, cells = random.Random(4), prose(7, 200).split(), []
    rows = [(0, " ".join(base))]
    for i in range(1, 1500):
        copy = list(base)
        for _ in range(chance.randint(1, 3)):
            copy[chance.randrange(len(copy))] = f"changed{i}"
        rows.append((i, " ".join(copy)))
    link = near_copies.link_groups

    def watched(*args):
        found = link(*args)
        cells.extend(r["count"] for r in found.groupBy("turn", "cell").count().collect())
        return found

    monkeypatch.setattr(near_copies, "link_groups", watched)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = near_copy_classes(table, group_members=200).select("component_id").distinct().collect()
    assert [r.component_id for r in got] == [0] and max(cells) < 300


def test_odd_rows(spark, odd_documents):
    got = near_copy_classes(odd_documents)
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (6, 6), (7, 1), (8, 8)]
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 8]
    assert near_copy_classes(odd_documents.limit(0)).count() == 0


def test_keeps_different_texts_with_null_or_repeated_ids(spark):
    texts = [(None, prose(1, 40)), (None, prose(2, 40)), (None, None), (None, ""), (7, prose(3, 40)), (7, prose(4, 40)),
             (9, prose(5, 40))]
    copies = [(None, prose(5, 40)), (8, prose(4, 40)), (7, prose(4, 40))]
    kept = keep_one_of_each(spark.createDataFrame(texts + copies, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, texts))


def test_report_counts_removed_documents_by_source(spark):
    one, two = prose(1, 40), prose(2, 40)
    rows = [(5, one, "web"), (3, one.upper().replace(" ", ", "), "books"), (9, one + "!", "web"), (7, two, "web"), (8, f"({two})", "web"),
            (8, f"({two})", "web"), (10, two, None), (11, None, None), (12, "...", "notes"), (13, "...", "notes"), (14, "One, two", "web"),
            (15, "one two", "notes")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = {r.source: (r.documents, r.removed, [tuple(c) for c in r.largest_classes]) for r in report_near_copies(table).collect()}
    assert got == {"web": (6, 4, [(3, 2), (7, 2)]), "books": (1, 0, []), None: (2, 1, [(7, 1)]), "notes": (3, 1, [(14, 1)])}
    assert {r.source: len(r.largest_classes) for r in report_near_copies(table, largest=1).collect()}["web"] == 1
    assert report_near_copies(table.limit(0)).count() == 0


def test_ids_in_use_take_a_bit_each(spark):
    bits = near_copies._slots(spark.range(1000).withColumnRenamed("id", "doc_id"))
    assert bits.nbytes == 4 << 20 and 990 <= np.unpackbits(bits).sum() <= 1000
