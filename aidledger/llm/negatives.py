"""Hard negatives for contrastive training, found by the threshold algorithm.

Vectors lie in blocks, and every block keeps a list of its rows for each dimension, sorted by that
component. An anchor reads all lists at once, from the top where its own component is positive and
from the bottom where it is negative, and scores each new row in full. The inner product of the anchor
with the components read last is the most that any unread row can reach; reading stops once this
threshold falls strictly below the last place of every window of scores that is being filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.blocks import as_matrix, beside_queries
from aidledger.llm.tables import read_corpus, stored
from aidledger.llm.vectors import usable

POSITIVES = 5
NEGATIVES = 10
LOW, HIGH = 30, 90
BLOCK_ROWS = 4096
FIRST_DEPTH = 64
_ANY = np.iinfo(np.int64).max


class Places:
    """The ``top`` best rows with ``low <= 100 * score <= high``: high scores first, then small ids."""

    def __init__(self, low: int, high: int, top: int):
        self.low, self.high, self.top = low, high, top
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (100 * scores >= self.low) & (100 * scores <= self.high)
        if inside.any():
            scores, ids = np.append(self.scores, scores[inside]), np.append(self.ids, ids[inside])
            best = np.lexsort((ids, -scores))[:self.top]
            self.scores, self.ids = scores[best], ids[best]

    def settled(self, threshold: int) -> bool:
        """Whether no row that scores ``threshold`` or less can still take a place."""
        return threshold < self.scores[-1] if len(self.scores) == self.top else 100 * threshold < self.low


class Lists:
    """A block of vectors with one list of rows for each dimension, in ascending order of that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, lists: np.ndarray):
        self.ids, self.labels, self.matrix, self.lists = ids, labels, matrix, lists

    def search(self, anchor: np.ndarray, wanted: np.ndarray, places: list[Places]) -> int:
        """Offer the ``wanted`` rows to ``places`` until none can change; returns how many rows were read."""
        size, depth = len(self.ids), 0
        unread, upward = np.ones(size, bool), anchor < 0
        dimensions = np.arange(len(anchor))
        while depth < size:
            end = min(size, 2 * depth or FIRST_DEPTH)
            found = np.zeros(size, bool)
            found[self.lists[upward, depth:end]] = True
            found[self.lists[~upward, size - end:size - depth]] = True
            rows = np.flatnonzero(found & unread)
            unread[rows] = False
            rows = rows[wanted[rows]]
            scores = (self.matrix[rows] @ anchor).astype(np.int64)
            for place in places:
                place.offer(scores, self.ids[rows])
            last = self.matrix[np.where(upward, self.lists[:, end - 1], self.lists[:, size - end]), dimensions]
            if all(place.settled(int(last @ anchor)) for place in places):
                break
            depth = end
        return size - int(unread.sum())


def _best(blocks: DataFrame, anchors: DataFrame, width: int, same_label: bool, top: int) -> DataFrame:
    """The best ``top`` rows of each anchor for each of its ``windows`` (``key``, ``low``, ``high``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = None
        for batch in batches:
            for i in range(batch.num_rows):
                if asked is None:
                    rows = batch.column("queries")[i].values
                    vectors, windows = as_matrix(rows.field("embedding"), width), rows.field("windows").to_pylist()
                    asked = [(anchor, label, vector, {w["key"]: Places(w["low"], w["high"], top) for w in own})
                             for anchor, label, vector, own in zip(rows.field("anchor_id").to_pylist(),
                                                                   rows.field("label").to_pylist(), vectors, windows, strict=True)]
                ids, labels, matrix = (np.frombuffer(batch.column(n)[i].as_py(), t)
                                       for n, t in (("ids", np.int64), ("labels", np.int64), ("matrix", np.float64)))
                lists = np.frombuffer(batch.column("lists")[i].as_py(), np.uint16).reshape(width, -1)
                block = Lists(ids, labels, matrix.reshape(-1, width), lists)
                for anchor, label, vector, places in asked:
                    wanted = (labels == label) & (ids != anchor) if same_label else labels != label
                    block.search(vector, wanted, list(places.values()))
        for anchor, _, _, places in asked or []:
            for key, place in places.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * len(place.ids), pa.int64()), pa.array([key] * len(place.ids), pa.int64()),
                     pa.array(place.ids), pa.array(place.scores)], names=["anchor_id", "key", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return (beside_queries(blocks, anchors, "anchor_id").mapInArrow(run, "anchor_id long, key long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its best rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` with whole numbers; ``anchor`` says which rows are anchors. Each
    anchor has up to ``positives`` positives, the other rows of its label with the highest inner product, and each of them
    up to ``negatives`` negatives, the best rows of other labels whose score is from ``low`` to ``high`` hundredths of the
    positive's. Ties go to smaller ids. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part; shorter vectors are
    filled up with zeros. Of several rows with one ``vec_id`` the least by label and vector counts. A positive that scores
    below zero has no negatives. Other columns are ignored; an empty table gives an empty result.
    """
    rows = (usable(vectors, "label").filter("label is not null").groupBy("vec_id")
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row")).select("vec_id", "row.*"))
    rows = stored(rows.withColumn("anchor", F.coalesce(anchor, F.lit(False))))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                matrix = as_matrix(batch.column("embedding"), width)
                parts = [batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix,
                         np.ascontiguousarray(np.argsort(matrix, axis=0, kind="stable").T.astype(np.uint16))]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], names=["ids", "labels", "matrix", "lists"])

    blocks = stored(rows.select("vec_id", "label", "embedding")
                    .mapInArrow(pack, "ids binary, labels binary, matrix binary, lists binary"))
    anchors = rows.filter("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "embedding")

    def window(key: Column, least: Column, most: Column) -> Column:
        return F.struct(key.cast("long").alias("key"), least.cast("long").alias("low"), most.cast("long").alias("high"))

    whole = F.array(window(F.lit(0), F.lit(-_ANY), F.lit(_ANY)))
    best = stored(_best(blocks, anchors.withColumn("windows", whole), width, True, positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    score = F.col("positive_score")
    windows = best.filter(score >= 0).groupBy("anchor_id").agg(
        F.collect_list(window(F.col("positive_id"), score * low, score * high)).alias("windows"))
    found = _best(blocks, stored(anchors.join(windows, "anchor_id")), width, False, negatives)
    return (found.withColumnRenamed("key", "positive_id").join(best, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def mined_negatives(spark, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on a grid of 1/256.

    Every seventh row first gets the next label, so that the labels don't follow the vectors everywhere.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = usable(read_corpus(spark, root, "embeddings"), "label")
    return hard_negatives(vectors.select("vec_id", moved.alias("label"), grid.alias("embedding")), F.col("vec_id") % 100 == 0)
