"""Log-likelihood of whole documents under a gated recurrent language model.

The output is factored: the network first predicts the class of the next word, then the word
within that class, both from its state after everything before in the document. Words are classed by
their ending. Each class has its most frequent words as members and one more member for all others,
which share its probability by their counts. Network and counts learn from all training documents.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.labelled import fold
from aidledger.llm.tables import read_corpus, stored
from aidledger.llm.words import hash_strings, split_words, text_slices

FOLDS, HELD_OUT = 7, 2
CLASSES = 32
MEMBERS = 32
FREQUENT = 1 << 16
HIDDEN = 16
WINDOW = 16
STREAMS = 512
LEAST_STEPS = 48  # a short stream is read in fewer parts, for as many steps
BATCH = 4096
ROUNDS = 3
PART_TOKENS = 500_000
_SUMS = 32
_SLICE = 16 << 20
_END = np.uint64(0)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text as vocabulary codes with one end mark (code 0), the starts, and hash and ending of every code."""
    codes, starts, words = split_words(texts)
    bare = pc.utf8_rtrim(words, characters=".,;:!?&#$%*|\"'")
    marked = pc.less(pc.binary_length(bare), pc.binary_length(words)).to_numpy(zero_copy_only=False)
    tails = hash_strings(pc.utf8_slice_codeunits(bare, -2))
    endings = np.append(0, 1 + (tails % np.uint64(CLASSES // 2 - 1)).astype(np.int64) * 2 + marked)
    stream = np.zeros(len(codes) + len(texts), np.int64)
    word = np.ones(len(stream), bool)
    word[starts[1:] + np.arange(len(texts))] = False
    stream[word] = codes.astype(np.int64) + 1
    return stream, starts + np.arange(len(starts)), np.append(_END, hash_strings(words)), endings


class Network:
    """A gated recurrent unit over words with a softmax over classes and one over the members of each class.

    A word is given as ``class * members + member``; 0 is the end mark. ``share`` is how frequent each is,
    with 0 for places that no word has.
    """

    def __init__(self, share: np.ndarray, classes: int = CLASSES, hidden: int = HIDDEN, seed: int = 0):
        chance = np.random.default_rng(seed)
        self.hidden, self.members = hidden, len(share) // classes
        share = np.maximum(share.reshape(classes, -1), 1e-30)
        self.enter = (0.1 * chance.standard_normal((share.size, 3 * hidden))).astype(np.float32)
        self.again = (chance.standard_normal((hidden, 3 * hidden)) / np.sqrt(hidden)).astype(np.float32)
        self.leave = (0.1 * chance.standard_normal((hidden, classes))).astype(np.float32)
        self.bias = np.log(share.sum(axis=1) / share.sum()).astype(np.float32)
        self.inner = (0.1 * chance.standard_normal((classes, hidden, self.members))).astype(np.float32)
        self.inner_bias = np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)

    def step(self, state: np.ndarray, classes: np.ndarray) -> tuple:
        n, into, back = self.hidden, self.enter[classes], state @ self.again
        gates = into[:, :2 * n] + back[:, :2 * n]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        fresh = gates[:, n:] * back[:, 2 * n:]
        fresh += into[:, 2 * n:]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= gates[:, :n]
        after += fresh
        return after, gates, fresh, back

    def _inner_scores(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]], np.ndarray, np.ndarray]:
        """States in the order of their word's class, the rows of each class, the order, and the scores of all its members."""
        classes = (words // self.members).astype(np.uint16)
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(len(self.bias) + 1)).tolist()
        rows = [(i, slice(*ends[i:i + 2])) for i in range(len(self.bias)) if ends[i] < ends[i + 1]]
        states, scores = states[order], np.empty((len(words), self.members), states.dtype)
        for i, part in rows:
            np.matmul(states[part], self.inner[i], out=scores[part])
            scores[part] += self.inner_bias[i]
        return states, rows, order, scores

    def log_probabilities(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each word after its state."""

        def chosen(scores: np.ndarray, choice: np.ndarray) -> np.ndarray:
            scores -= scores.max(axis=1, keepdims=True)
            found = scores[np.arange(len(choice)), choice]
            return found - np.log(np.exp(scores, out=scores).sum(axis=1))

        out = chosen(states @ self.leave + self.bias, words // self.members)
        _, _, order, scores = self._inner_scores(states, words)
        out[order] += chosen(scores, words[order] % self.members)
        return out

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.enter, self.again, self.leave, self.bias, self.inner, self.inner_bias]

    def fit(self, stream: np.ndarray, done: float = 0, share: float = 1, rate: float = 0.05) -> None:
        """Truncated backpropagation through time, once over parallel parts of one stream of words.

        The state goes on from window to window and starts anew after an end mark (word 0).
        ``done`` is the share of the whole training that went before, ``share`` that of this pass;
        the steps get smaller towards the end of the training.
        """
        streams = max(1, min(STREAMS, len(stream) // (LEAST_STEPS * WINDOW)))
        length = -(-(len(stream) - 1) // streams)
        stream = np.append(stream, stream[1:1 + streams * length + 1 - len(stream)])
        inputs, targets = (stream[i:i + streams * length].reshape(streams, length).T for i in (0, 1))
        moments, count, total = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights], 0, -(-length // WINDOW)
        state = np.zeros((streams, self.hidden), np.float32)
        for start in range(0, length, WINDOW):
            state, slopes = self._window(state, inputs[start:start + WINDOW], targets[start:start + WINDOW])
            count += 1
            pace = rate * (1 - done - share * count / (total + 1))
            for weight, slope, (m, v) in zip(self.weights, slopes, moments, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                weight -= pace * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.99**count)) + 1e-6)

    def _window(self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The state after a window, and the derivatives of the mean loss in it."""
        n, passed = self.hidden, []
        for classes in inputs:
            state = state * (classes != 0)[:, None].astype(state.dtype)
            after, gates, fresh, back = self.step(state, classes)
            passed.append((state, gates, fresh, back[:, 2 * n:], after))
            state = after
        before, gates, fresh, back, after = map(np.stack, zip(*passed, strict=True))
        after = after.reshape(-1, n)

        def errors(scores: np.ndarray, choice: np.ndarray) -> np.ndarray:
            """Derivatives of the mean loss by the scores, in place of the scores."""
            scores -= scores.max(axis=1, keepdims=True)
            np.exp(scores, out=scores)
            scores /= scores.sum(axis=1, keepdims=True) * len(after)
            scores[np.arange(len(choice)), choice] -= 1 / len(after)
            return scores

        words = targets.ravel()
        error = errors(after @ self.leave + self.bias, words // self.members)
        pulls, inner, inner_bias = error @ self.leave.T, np.zeros_like(self.inner), np.zeros_like(self.inner_bias)
        held, rows, order, scores = self._inner_scores(after, words)
        own, pulled = errors(scores, words[order] % self.members), np.empty_like(held)
        for i, part in rows:
            inner[i], inner_bias[i] = held[part].T @ own[part], own[part].sum(axis=0)
            np.matmul(own[part], self.inner[i].T, out=pulled[part])
        pulls[order] += pulled
        pulls = pulls.reshape(fresh.shape)
        keep, reset = gates[..., :n], gates[..., n:]
        by_fresh = (1 - keep) * (1 - fresh**2)
        by_gates = np.concatenate([(before - fresh) * keep * (1 - keep), by_fresh * back * reset * (1 - reset)], axis=2)
        slopes = np.concatenate([by_gates, by_fresh * reset], axis=2).reshape(*fresh.shape[:2], 3, n)
        goes_on = (inputs != 0)[..., None].astype(fresh.dtype)
        keep, again, pull = keep * goes_on, self.again.T, np.zeros_like(state)
        for i in range(len(inputs) - 1, -1, -1):
            pulls[i] += pull
            slopes[i] *= pulls[i][:, None]
            pull = pulls[i] * keep[i] + (slopes[i].reshape(-1, 3 * n) @ again) * goes_on[i]
        into = slopes.reshape(-1, 3 * n)
        entered = np.concatenate([into[:, :2 * n], (pulls * by_fresh).reshape(-1, n)], axis=1)
        enter = np.stack([np.bincount(inputs.ravel(), column, len(self.enter)) for column in np.ascontiguousarray(entered.T)], axis=1)
        return state, [enter, before.reshape(-1, n).T @ into, after.T @ error, error.sum(axis=0), inner, inner_bias]

    def likelihoods(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each text's words; all texts of a slice advance together.

        Texts are ordered by length, so those still running are always the first ones, and the
        state is carried to the end of even the longest.
        """
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes, out = starts[:-1][order], sizes[order], np.zeros(len(order))
        state, last = np.zeros((len(order), self.hidden), np.float32), np.zeros(len(order), np.int64)
        states, rows, words, waiting = [], [], [], 0
        for at in range(int(sizes.max(initial=0))):
            running = int(np.searchsorted(-sizes, -at, side="left"))
            state = self.step(state[:running], last[:running])[0]
            last = stream[begins[:running] + at]
            states.append(state)
            words.append(last)
            rows.append(np.arange(running))
            waiting += running
            if waiting >= BATCH or at == sizes[0] - 1:
                found = self.log_probabilities(np.concatenate(states), np.concatenate(words))
                out += np.bincount(np.concatenate(rows), weights=found, minlength=len(out))
                states, rows, words, waiting = [], [], [], 0
        result = np.empty(len(out))
        result[order] = out
        return result


class LanguageModel:
    """The network with the counts it needs on every machine: frequent words and class totals."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, totals: np.ndarray,
                 tokens: int, vocabulary: int):
        self.tokens, self.vocabulary = tokens, vocabulary
        order = np.argsort(endings, kind="stable")  # by class, frequent words first
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words)) - np.searchsorted(endings[order], endings[order])
        place = endings * MEMBERS + np.where((words != _END) & (rank < MEMBERS - 1), rank + 1, 0)
        alone = (place % MEMBERS > 0) | (words == _END)
        self.share = np.zeros(CLASSES * MEMBERS)
        self.share[::MEMBERS] = totals + 1.0
        np.subtract.at(self.share, endings[alone] * MEMBERS, counts[alone] + 1)
        self.share[place[alone]] = counts[alone] + 1
        self.network = Network(self.share)
        order = np.argsort(words)
        self.words, self.counts, self.place = words[order], counts[order], place[order]

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and member of each word as one number, and its count (-1 for words that aren't frequent)."""
        if not len(self.words):
            return endings * MEMBERS, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.place[at], endings * MEMBERS), np.where(known, self.counts[at], -1)


def count_words(documents: DataFrame) -> DataFrame:
    """Words of all documents with their ending class: ``word`` (hash), ``ending`` and ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=_SLICE):
            stream, _, hashes, endings = coded_words(batch.column("text"))
            counts = np.bincount(stream, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(endings), pa.array(counts.astype(np.int64))],
                names=["word", "ending", "n"])

    return (documents.select("text").mapInArrow(run, "word long, ending long, n long").filter("n > 0")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def fit_network(training: DataFrame, model: LanguageModel, part_tokens: int = PART_TOKENS) -> None:
    """Train the model's network on every text of ``training``, in parts of about ``part_tokens`` words.

    Every text is in one of ``ROUNDS`` rounds. In each round all parts start from the same weights and go
    once through their own texts; the next round starts from the mean of their weights, each part
    counting by its words.
    """
    parts = 1 + model.tokens // (ROUNDS * part_tokens)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=_SLICE):
            stream, starts, hashes, endings = coded_words(batch.column("text"))
            words = model.look_up(hashes, endings)[0].astype(np.uint16)[stream]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([words[i:j].tobytes() for i, j in zip(starts[:-1], starts[1:], strict=True)],
                                               pa.binary())], names=["key", "words"])

    coded = stored(training.select(F.xxhash64("doc_id", "text").alias("key"), "text")
                   .mapInArrow(encode, "key long, words binary"))
    part = F.pmod(F.shiftright("key", 8), F.lit(parts)).alias("part")

    def train(done: int) -> Callable[[pa.Table], pa.Table]:
        start = copy.deepcopy(model.network)

        def run(rows: pa.Table) -> pa.Table:
            texts = rows.sort_by([("key", "ascending"), ("words", "ascending")]).column("words").to_pylist()
            stream, network = np.frombuffer(b"\0\0" + b"".join(texts), np.uint16).astype(np.int64), copy.deepcopy(start)
            network.fit(stream, done / ROUNDS, 1 / ROUNDS)
            sums = np.concatenate([w.ravel() for w in network.weights]).astype("<f8") * len(stream)
            return pa.table({"part": rows.column("part")[:1], "n": [len(stream)], "sums": [sums.tobytes()]})

        return run

    def add_up(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        sums = sum(np.frombuffer(s.as_py(), "<f8") for s in rows.column("sums"))
        return pa.table({"part": rows.column("part")[:1], "n": [pc.sum(rows.column("n")).as_py()], "sums": [sums.tobytes()]})

    for done in range(ROUNDS):
        schema = "part long, n long, sums binary"
        found = (coded.filter(F.pmod("key", F.lit(ROUNDS)) == done).select(part, "key", "words").groupBy("part").applyInArrow(train(done), schema)
                 .groupBy(F.pmod("part", F.lit(_SUMS))).applyInArrow(add_up, schema).collect())
        if found:
            found.sort(key=lambda r: r.part)
            mean, at = sum(np.frombuffer(r.sums, "<f8") for r in found) / sum(r.n for r in found), 0
            for weight in model.network.weights:
                weight[...] = mean[at:at + weight.size].reshape(weight.shape)
                at += weight.size


def fit_language_model(training: DataFrame) -> LanguageModel:
    """Word counts and the network, both from every text of ``training``."""
    counted = stored(count_words(training))
    totals = np.zeros(CLASSES, np.int64)
    tokens = vocabulary = 0
    for row in counted.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[row.ending], tokens, vocabulary = row.n + row.words, tokens + row.n, vocabulary + row.words
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    model = LanguageModel(top.word.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.int64),
                          top.ending.to_numpy(np.int64), totals, tokens, vocabulary)
    fit_network(training, model)
    return model


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log-likelihood of every whole text; ``documents`` has ``doc_id``, ``text`` and ``held_out``.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one unigram) and ``score``, both in powers of ten. The end of a text is a
    token, so null and empty texts have one.

    Counts of frequent words are at hand in every task. Rare words are sent to buckets by hash,
    where their count over the rows not held out and so their part of the scores is found.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share, smooth = np.log10(np.maximum(model.share, 1)), np.log10(model.tokens + model.vocabulary + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, limit=_SLICE):
            stream, starts, hashes, endings = coded_words(batch.column("text"))
            classes, counts = model.look_up(hashes, endings)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            inside = np.log10(np.maximum(counts, 0) + 1)
            base = np.bincount(owner, weights=(inside - smooth)[stream], minlength=batch.num_rows)
            score = np.bincount(owner, weights=(inside - share[classes])[stream], minlength=batch.num_rows)
            score += model.network.likelihoods(classes[stream], starts) / np.log(10)
            known = np.bincount(owner, weights=(counts > 0)[stream], minlength=batch.num_rows)
            rows = part + np.arange(batch.num_rows)
            part += batch.num_rows
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            docs = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(starts)),
                 pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)], names=_NAMES)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema) as writer:
                writer.write_batch(docs)
            out = [(int(part % buckets), sink.getvalue().to_pybytes(), int(rows[0]), None, None)]
            rare = np.flatnonzero(counts[stream] < 0)
            words, holders = hashes[stream[rare]], owner[rare]
            bucket = (words % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            packed = (words >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[order, :6]
            holders = (holders * 2 + held[holders]).astype("<u4")[order]
            out += [(b, None, int(rows[0]), packed[i:j].tobytes(), holders[i:j].tobytes())
                    for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]
            types = (pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                                             names=["bucket", "documents", "first", "words", "holders"])

    def count(rows: pa.Table) -> pa.Table:
        """For each slice, what the bucket's words add to its texts: known words and a part of the scores."""
        documents = rows.filter(pc.is_valid(rows.column("documents")))
        sent = rows.filter(pc.is_null(rows.column("documents"))).to_pylist()
        out = [(r["first"], r["documents"], None) for r in documents.to_pylist()]
        if sent:
            code = np.zeros((sum(len(r["words"]) for r in sent) // 6, 8), np.uint8)
            code[:, :6] = np.frombuffer(b"".join(r["words"] for r in sent), np.uint8).reshape(-1, 6)
            holders = [np.frombuffer(r["holders"], "<u4") for r in sent]
            _, place = np.unique(code.view("<u8")[:, 0], return_inverse=True)
            counts = np.bincount(place, weights=1 - (np.concatenate(holders) & 1).astype(int))[place]
            ends = np.cumsum([len(h) for h in holders])
            for r, own, found in zip(sent, holders, np.split(counts, ends[:-1]), strict=True):
                sums = [np.bincount(own >> 1, weights=w) for w in (found > 0, np.log10(found + 1))]
                out.append((r["first"], None, np.stack(sums).astype("<f8").tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.binary(), pa.binary()),
                                                        strict=True)], names=["first", "documents", "sums"])

    def add_up(rows: pa.Table) -> pa.Table:
        """The texts of one slice with the parts from all buckets."""
        rows = rows.to_pylist()
        docs = pa.ipc.open_stream(next(r["documents"] for r in rows if r["documents"] is not None)).read_all()
        known, part = np.zeros((2, docs.num_rows))
        for r in rows:
            if r["sums"] is not None:
                sums = np.frombuffer(r["sums"], "<f8").reshape(2, -1)
                known[:sums.shape[1]] += sums[0]
                part[:sums.shape[1]] += sums[1]
        return pa.table([docs.column("doc_id"), docs.column("held_out"), docs.column("n_tokens"),
                         pa.array(docs.column("n_known").to_numpy() + known.astype(np.int64)),
                         pa.array(np.full(docs.num_rows, model.tokens, np.int64)),
                         pa.array(docs.column("base_score").to_numpy() + part),
                         pa.array(docs.column("score").to_numpy() + part)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (documents.select("doc_id", "text", "held_out")
            .mapInArrow(run, "bucket int, documents binary, first long, words binary, holders binary")
            .groupBy("bucket").applyInArrow(count, "first long, documents binary, sums binary")
            .groupBy("first").applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                   "train_tokens long, base_score double, score double"))


_NAMES = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]


def score_likelihood(spark, root: str) -> DataFrame:
    """Log-likelihood of every document under a model of those outside the held-out fold."""
    documents = read_corpus(spark, root, "documents").select(
        "doc_id", "text", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"))
    return score_texts(documents, fit_language_model(documents.filter("not held_out")))
