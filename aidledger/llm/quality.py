"""Document quality by attention over passages (multiple-instance learning).

Only documents are labelled, yet one bad passage can spoil a page and a long one can hide it.
Every passage is encoded, gated attention learned from the document labels says how much each
one counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.labelled import fold, labelled_sample, sigmoid, text_score
from aidledger.llm.tables import read_corpus
from aidledger.llm.words import split_words, text_slices

FOLDS, HELD_OUT, THRESHOLD = 3, 1, 0.5
PASSAGE_WORDS = 64
HIDDEN = 12
STEPS = 200


def _classes() -> np.ndarray:
    """For every byte value whether it is upper case, lower case, a digit, plain punctuation, another mark, non-ASCII."""
    table = np.zeros((256, 6), np.float32)
    for i in range(256):
        c = chr(i)
        kind = (5 if i > 127 else 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 if c in ".,'-" else 4)
        table[i, kind] = 1
    return table


_CLASSES = _classes()


def encode_passages(texts: pa.Array, size: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``size`` words, and where each text's passages start.

    They describe the make-up of the words (character classes, lengths, marks inside and at the
    end) and how many words, and pairs of words, of the passage are repeats. A text without
    words has one empty passage.
    """
    codes, starts, words = split_words(texts, lower=False)
    data = np.frombuffer("".join(words.to_pylist()).encode() + b"\0", np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words.to_pylist()], dtype=np.int64)
    sums = np.concatenate([np.zeros((1, 6)), np.cumsum(_CLASSES[data], axis=0, dtype=np.float64)])
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    kinds, length = sums[ends] - sums[begins], (ends - begins)[:, None]
    table = np.column_stack([kinds / np.maximum(length, 1), kinds[:, 4:5] > 1, kinds[:, 1:2] == 0,
                             np.minimum(length, 30) / 10, length > 20])
    counts = np.maximum(-(-np.diff(starts) // size), 1)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    number = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    at = np.append(np.repeat(starts[:-1], counts) + number * size, len(codes))
    long = np.diff(at)
    passage = np.repeat(np.arange(len(long)), long)
    total = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table[codes], axis=0)]) if len(codes) else np.zeros(
        (1, table.shape[1]))
    mean = (total[at[1:]] - total[at[:-1]]) / np.maximum(long, 1)[:, None]
    distinct = []
    for keys in (codes.astype(np.int64), codes * np.int64(len(words) + 1) + np.append(codes[1:], 0)):
        order = np.lexsort((keys, passage))
        fresh = np.append(True, (np.diff(keys[order]) != 0) | (np.diff(passage[order]) != 0))[:len(keys)]
        distinct.append(np.bincount(passage[order], weights=fresh, minlength=len(long)) / np.maximum(long, 1))
    return np.column_stack([mean, *distinct, np.log1p(long) / 4, long == 0]), firsts


class QualityModel:
    """Gated attention over passages; scores texts from 0 to 1. Fitted on texts with labels 0 and 1."""

    def __init__(self, texts: list[str], labels: np.ndarray, share: float, hidden: int = HIDDEN, steps: int = STEPS):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        parts = [encode_passages(part.column("text")) for part in text_slices([batch])] or [encode_passages(batch.column(0))]
        x = np.concatenate([features for features, _ in parts])
        firsts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(starts) for _, starts in parts]))]).astype(np.int64)
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (0.0, 1.0)
        width, chance = x.shape[1], np.random.default_rng(0)
        shapes = [(width, hidden), (hidden,), (hidden, hidden), (hidden, hidden), (hidden,), (hidden,), (1,)]
        self.weights = [chance.standard_normal(s) / np.sqrt(s[0]) for s in shapes]
        if len(set(labels)) < 2:
            self.weights[5][:], self.weights[6][:] = 0, 4.0 if share > 0.5 else -4.0
            return
        x = (x - self.mean) / self.scale
        balance = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean())) / len(labels)
        moments = [[np.zeros(s), np.zeros(s)] for s in shapes]
        for step in range(1, steps + 1):
            for weight, slope, (m, v) in zip(self.weights, self._slopes(x, firsts, labels, balance), moments, strict=True):
                slope = slope + 1e-5 * weight
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weight -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)

    def _forward(self, x: np.ndarray, firsts: np.ndarray) -> tuple:
        encode, bias, content, gate, attend, out, offset = self.weights
        h = np.tanh(x @ encode + bias)
        t, s = np.tanh(h @ content), sigmoid(h @ gate)
        raw, document = np.exp((t * s) @ attend), np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        a = raw / np.add.reduceat(raw, firsts[:-1])[document]
        z = np.add.reduceat(a[:, None] * h, firsts[:-1])
        return h, t, s, a, document, z, sigmoid(z @ out + offset)

    def _slopes(self, x, firsts, labels, balance) -> list[np.ndarray]:
        """Derivatives of the weighted log loss by each of the weights."""
        encode, bias, content, gate, attend, out, offset = self.weights
        h, t, s, a, document, z, p = self._forward(x, firsts)
        error = balance * (p - labels)
        back = (error[:, None] * out)[document]
        pull = (h * back).sum(axis=1)
        pull = a * (pull - np.add.reduceat(a * pull, firsts[:-1])[document])
        mixed = pull[:, None] * attend
        dt, ds = mixed * s * (1 - t**2), mixed * t * s * (1 - s)
        dh = (a[:, None] * back + dt @ content.T + ds @ gate.T) * (1 - h**2)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ ds, (t * s).T @ pull, z.T @ error, error.sum(keepdims=True)]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        x, firsts = encode_passages(texts)
        return self._forward((x - self.mean) / self.scale, firsts)[-1]


def fit_quality(documents: DataFrame, labels: DataFrame, **sample) -> QualityModel:
    """Fit on a bounded sample of labelled documents outside the held-out fold."""
    return QualityModel(*labelled_sample(documents, labels, "quality", FOLDS, HELD_OUT, **sample))


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score is at least ``threshold``; null and empty texts are scored as one empty passage."""
    return documents.filter(text_score(model)(F.col("text")) >= threshold)


def score_quality(spark, root: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    documents = read_corpus(spark, root, "documents")
    model = fit_quality(documents, read_corpus(spark, root, "labels"))
    scored = documents.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                              text_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
