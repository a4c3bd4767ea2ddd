"""Pieces put together again give every document's ids; sequences are full and keep the mixture."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from aidledger.llm.packing import pack_documents, tokenizer
from tests.llm.conftest import prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def ids_of(texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode
    return [[*encode(text or "", add_special_tokens=False).ids, 0] for text in texts]


@needs_vocabulary
def test_same_ids_as_the_json_vocabulary():
    texts = ["", "It's  a test\n\n x", "öß 12 345 　 end ", "stop<|endoftext|> here <|endoftext|>", "a\x1cb\x85c​"]
    encode = tokenizer(FOLDER).encode_to_numpy
    assert [[*encode(t, allowed_special="all").tolist(), 0] for t in texts] == ids_of(texts)


def unpack(pieces):
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    return documents, sequences


def check_sequences(sequences, total, size):
    assert sorted(sequences) == list(range(-(-total // size)))
    for number, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == size or number == max(sequences)


@needs_vocabulary
def test_round_trip_and_mixture(spark):
    rows = [(i, prose(i, 30 + i % 200), ("a", "b", None, "c")[min(i % 7, 3)]) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    pieces = pack_documents(table, FOLDER, sequence_tokens=64, window_tokens=2048).collect()
    documents, sequences = unpack(pieces)
    expected = dict(zip((r[0] for r in rows), ids_of([r[1] for r in rows]), strict=True))
    for doc_id, parts in documents.items():
        assert [i for _, ids, _ in sorted(parts) for i in ids] == expected[doc_id]
        assert {n for _, _, n in parts} == {len(expected[doc_id])}
    total = sum(map(len, expected.values()))
    check_sequences(sequences, total, 64)
    share = sum(len(expected[r[0]]) for r in rows if r[2] == "c") / total
    windows = defaultdict(int)
    for p in pieces:
        windows[(p.sequence_id * 64 + p.offset) // 2048] += p.length * (p.source == "c")
    for window in range(total // 2048):
        assert abs(windows[window] - share * 2048) < 64


@needs_vocabulary
def test_odd_rows(spark, odd_documents):
    documents, sequences = unpack(pack_documents(odd_documents, FOLDER).collect())
    assert set(documents) == set(range(1, 9))
    assert [ids for _, ids, _ in documents[2]] == [[0]] and len(documents[6]) == 2
    check_sequences(sequences, sum(len(ids) for parts in documents.values() for _, ids, _ in parts), 1024)
    assert pack_documents(odd_documents.limit(0), FOLDER).count() == 0
    weighted = pack_documents(odd_documents, FOLDER, {"web": 3.0, "books": 1.0, None: 1.0}).collect()
    assert sum(p.length for p in weighted) == sum(len(i) for parts in documents.values() for _, i, _ in parts)
