"""Words and word shingles of text columns, computed on whole Arrow batches.

A word is a run of characters other than space and the control characters tab to
carriage return, with A-Z lower-cased. Text is handled in slices of bounded size, so a
task's memory does not depend on how many rows Spark puts into one batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
MARKS = ".,;:!?&#$%*|()[]{}<>\"'-"
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text (a longer text stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word codes of all texts in a row, where each text starts (one more entry at the end), and the vocabulary."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        flat = flat.filter(pa.array(full))
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary


def bare_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Like ``split_words``, without the punctuation around each word (which may leave it empty)."""
    codes, starts, words = split_words(texts)
    bare = pc.utf8_trim(words, characters=MARKS).dictionary_encode()
    return (bare.indices.to_numpy()[codes] if len(codes) else codes), starts, bare.dictionary


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task and run."""
    if not len(values):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.asarray(values.to_pylist(), dtype=object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in a row, and where each text starts."""
    codes, starts, vocabulary = split_words(texts)
    return hash_strings(vocabulary)[codes] if len(codes) else np.empty(0, np.uint64), starts


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words, starts = word_hashes(texts)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = rolled * _FOLD + words[i:i + len(rolled)]
    rolled, sets = mix(rolled), []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(rolled[a:b - width + 1]))
        else:
            whole = np.zeros(min(b - a, 1), np.uint64)
            for word in words[a:b]:
                whole = whole * _FOLD + word
            sets.append(mix(whole))
    return sets
