"""Labelled documents to fit classifiers on, and applying a fitted model to whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.llm.words import text_slices

ROWS_PER_CLASS = 2500


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    rows_per_class: int = ROWS_PER_CLASS) -> tuple[list[str], np.ndarray, float]:
    """Texts and labels to fit on, and the share of label 1 among all labelled rows outside the held-out fold.

    At most ``rows_per_class`` rows of each label are taken, in the order of a hash of their
    ids; this bound alone keeps the sample small enough for one machine.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out)).select("doc_id", label)
    share = usable.agg(F.avg(label)).first()[0]
    chosen = None
    for value in (0, 1):
        part = usable.filter(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    return [r.text or "" for r in rows], np.array([r[label] for r in rows], float), share or 0.0


def text_score(model: Callable[[pa.Array], np.ndarray]) -> Callable[[Column], Column]:
    """``model`` (texts in, scores out) as a column function; it gets texts in slices of bounded size."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            parts = [model(s.column("text")) for s in text_slices([batch])]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.clip(x, -60, 60)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, share: float, penalty: float = 1e-2) -> np.ndarray:
    """Weights and bias (last) of a logistic regression, as if label 1 had the given share of rows."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.where(labels == 1, share / max(labels.mean(), 1e-9), (1 - share) / max(1 - labels.mean(), 1e-9))
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = sigmoid(x @ beta)
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta))
        beta += np.linalg.solve(curve, x.T @ (weights * (labels - p)) - penalty * beta)
    return beta
