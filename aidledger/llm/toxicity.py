"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text, one of what recurs in toxic documents
and one of what recurs in ordinary ones: words and pairs of words. Every window of
``WIDTH`` words, half of which belongs to the next window too, is compressed with both. One that gets shorter with the toxic dictionary
is a sign of toxicity; how strong a sign each difference is, is calibrated on documents that the
dictionaries haven't seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.labelled import fit_logistic, fold, labelled_sample, sigmoid, text_score
from aidledger.llm.tables import read_corpus
from aidledger.llm.words import bare_words

FOLDS, HELD_OUT, THRESHOLD = 4, 2, 0.3
DICTIONARY_BYTES = 32_768
LEVEL = 8
RECURS = 0.003  # share of a class's documents that a passage must recur in
BEGINNINGS = 4, 5
COVER = 3
USEFUL = 0.004  # share of toxic documents that a passage must newly cover
CHANCE = 3  # ordinary documents that any passage is taken to be in besides those seen
SHORTEST_MATCH = 5
WIDTH, STEP = 6, 3
STRONG = 1, 2.2, 3.5  # how telling a window must be to count, on three scales
_LEAST, _KINDS = -12, 48
# Both dictionaries end with this text and it stands on either side of every window: the compressor
# leaves the first and the last few bytes of its input as they are.
_FRAME = b"\x01window\x02"


def text_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Windows of ``WIDTH`` words without their punctuation, one every ``STEP`` words, and the text each belongs to."""
    codes, starts, words = bare_words(texts)
    some = pc.binary_length(words).to_numpy()[codes] > 0 if len(codes) else np.empty(0, bool)
    codes, starts = codes[some], np.append(0, np.cumsum(some))[starts]
    flat, owner = words.take(pa.array(codes)), np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    place, windows, owners = np.arange(len(codes)) - starts[owner], [], []
    for shift in range(0, WIDTH, STEP):
        first = np.flatnonzero((place == 0) | (place % WIDTH == shift))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(codes)), pa.int32()), flat)
        windows.append(pc.binary_join(lists, " "))
        owners.append(owner[first])
    return pa.concat_arrays(windows), np.concatenate(owners)


def _dictionary(passages: list[str], size: int) -> bytes:
    """The first passages that fit, best last, where the compressor reaches them at least cost.

    A mark between them keeps neighbours from making up a phrase that no text has.
    """
    kept, used = [], 0
    for passage in passages:
        used += len(passage.encode()) + 3
        if used > size:
            break
        kept.append(passage)
    return " \x04 ".join(["", *reversed(kept), ""]).encode()


def _cover(passages: list[str], texts: list[set[str]]) -> list[str]:
    """The fewest passages, most useful first, so that each text has ``COVER`` of them if it can.

    Copies of one text make all its words frequent; they need no more passages than a single text.
    """
    number = {p: i for i, p in enumerate(passages)}
    has = np.zeros((len(texts), len(passages)), np.float32)
    for row, text in zip(has, texts, strict=True):
        row[[number[p] for p in text if p in number]] = 1
    wanted, chosen = np.full(len(texts), COVER), []
    longer = np.array([min(len(p), 99) / 100 for p in passages], np.float32)  # of equally useful ones the longest
    while len(passages):
        gains = (wanted > 0).astype(np.float32) @ has
        best = int((gains + longer).argmax())
        if gains[best] < max(3, USEFUL * len(texts)):
            break
        chosen.append(passages[best])
        wanted = wanted - has[:, best]
        has[:, best] = 0
    return chosen


class ToxicityModel:
    """Scores texts from 0 to 1; see the module. Fitted on texts with labels 0 and 1."""

    def __init__(self, texts: list[str], labels: np.ndarray, share: float):
        self.toxic = self.ordinary = _FRAME
        self.signs, self.weights = np.zeros(_KINDS), np.zeros(3 + 2 * len(STRONG))
        if len(set(labels)) < 2:
            self.weights[-1] = 4.0 if share > 0.5 else -4.0
            return
        chance = np.random.default_rng(0).random(len(texts))
        self._make_dictionaries([t for t, c in zip(texts, chance, strict=True) if c < 0.6], labels[chance < 0.6])
        rest = pa.array([t for t, c in zip(texts, chance, strict=True) if c >= 0.6], pa.string())
        labels = labels[chance >= 0.6]
        if len(set(labels)) < 2:
            return
        windows, owner = text_windows(rest)
        differences, toxic = self._differences(windows), labels[owner] == 1
        seen = [np.bincount(differences[kind], minlength=_KINDS) for kind in (toxic, ~toxic)]
        rates = [(n + 0.5) / (n.sum() + 100) for n in seen]
        self.signs = np.log(rates[0] / rates[1]) * (seen[0] + seen[1] > 3)
        self.weights = fit_logistic(self._features(rest), labels, share)

    def _make_dictionaries(self, texts: list[str], labels: np.ndarray) -> None:
        """Both hold what recurs in ordinary texts; the toxic one also what recurs in toxic texts above all."""
        totals = [max(1, int((labels == k).sum())) for k in (0, 1)]
        split, once = [], {}
        for text in texts:
            codes, _, words = bare_words(pa.array([text]))
            split.append((codes, [once.setdefault(w, w) for w in words.to_pylist()]))

        def passages(known: set[str]) -> Iterator[set[str]]:
            """Each text's words, their beginnings and pairs of known words. Made anew each time: all at once take far more memory."""
            for codes, words in split:
                found = {*words, *(w[:n] for w in words for n in BEGINNINGS if len(w) > n)}
                if known:
                    often = np.array([w in known for w in words], bool)[codes]
                    both = often[:-1] & often[1:]
                    found |= {f"{words[a]} {words[b]}" for a, b in set(zip(codes[:-1][both].tolist(), codes[1:][both].tolist(), strict=True))}
                yield found

        def recurring(known: set[str]) -> tuple[list[str], list[str]]:
            """What recurs in ordinary texts and is not typical of toxic ones, and what is."""
            ordinary, toxic = counts = Counter(), Counter()
            for found, label in zip(passages(known), labels, strict=True):
                counts[int(label)].update(found)

            def ratio(passage: str) -> float:
                return toxic[passage] / totals[1] / ((ordinary[passage] + CHANCE) / totals[0])

            # Equally frequent ones by themselves, so that every fit gives the same dictionaries.
            often = [sorted((p for p, n in counts[k].items() if len(p) > 3 and n > 2 + RECURS * totals[k]),
                            key=lambda p, seen=counts[k]: (-seen[p], p)) for k in (0, 1)]
            typical = [p for p in often[1] if ratio(p) > 8]
            wanted, common = set(typical), [p for p in often[0] if ratio(p) < 2]
            return common, _cover(typical, [found & wanted for found, label in zip(passages(known), labels, strict=True) if label])

        known = {p for found in recurring(set()) for p in found}
        shared, telling = (_dictionary(p, DICTIONARY_BYTES // 2) for p in recurring(known))
        # Blanks in place of the toxic part keep all distances, and so the cost of ordinary words, equal.
        self.ordinary, self.toxic = b"\x03" * len(telling) + shared + _FRAME, telling + shared + _FRAME

    def _differences(self, windows: pa.Array) -> np.ndarray:
        """By how much the toxic dictionary makes each window shorter than the ordinary one does, as a number from 0."""
        coded = windows.dictionary_encode()
        framed = pc.binary_join_element_wise(
            pa.scalar(_FRAME), coded.dictionary.cast(pa.binary()), pa.scalar(_FRAME), pa.scalar(b" "))
        sizes = pc.binary_length(framed).to_numpy().astype(np.uint64)
        spans = np.column_stack([np.cumsum(sizes) - sizes, sizes]).astype(np.uint64)
        if not len(sizes):
            return np.empty(0, np.int64)
        data, lengths = zstandard.BufferWithSegments(b"".join(framed.to_pylist()), spans.tobytes()), []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            parameters = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, dict_size=len(content), min_match=SHORTEST_MATCH, write_content_size=False, write_dict_id=False)
            compressor = zstandard.ZstdCompressor(dict_data=known, compression_params=parameters)
            lengths.append(np.fromiter(map(len, compressor.multi_compress_to_buffer(data)), np.int64, len(sizes)))
        return np.clip(lengths[0] - lengths[1] - _LEAST, 0, _KINDS - 1)[coded.indices.to_numpy()]

    def _features(self, texts: pa.Array) -> np.ndarray:
        windows, owner = text_windows(texts)
        signs, count = self.signs[self._differences(windows)], len(texts)
        most, size = np.zeros(count), np.bincount(owner, minlength=count)
        np.maximum.at(most, owner, signs)
        strong = [np.bincount(owner, signs > least, count) for least in STRONG]
        return np.column_stack([most, np.log1p(size), *[np.log1p(n) for n in strong], *[n / np.sqrt(size + 3) for n in strong]])

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self._features(texts) @ self.weights[:-1] + self.weights[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, **sample) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents outside the held-out fold."""
    return ToxicityModel(*labelled_sample(documents, labels, "toxic", FOLDS, HELD_OUT, **sample))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score is below ``threshold``; null and empty texts score like harmless ones."""
    return documents.filter(text_score(model)(F.col("text")) < threshold)


def score_toxicity(spark, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    documents = read_corpus(spark, root, "documents")
    model = fit_toxicity(documents, read_corpus(spark, root, "labels"))
    scored = documents.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                              text_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
