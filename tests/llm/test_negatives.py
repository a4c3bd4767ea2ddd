"""Hard negatives against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from aidledger.llm import negatives
from aidledger.llm.negatives import Lists, Places, hard_negatives


def brute_force(rows, anchors):
    out = []
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, m) for i, m, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(fit)]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    """Vectors on a coarse grid, so that many scores tie; also made-up rows that take no part."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 100)
    chance = np.random.default_rng(1)
    rows = [(i, int(chance.integers(0, 4)), chance.integers(-3, 4, 8).astype(float).tolist()) for i in range(700)]
    rows += [(700, 9, rows[0][2]), (701, 1, [0.0] * 8), (702, 2, [-40.0] * 8)]
    odd = [(800, None, rows[1][2]), (801, 1, None), (802, 1, [1.0, None] * 4), (803, 1, [float("nan")] * 8),
           (804, 1, [float("inf")] * 8), (None, 1, rows[1][2]), rows[3]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, key string")
    anchors = {i for i, *_ in rows if i % 50 == 0 or i > 690}
    found = hard_negatives(frame, (F.col("vec_id") % 50 == 0) | (F.col("vec_id") > 690))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, anchors)


def test_reading_stops_early():
    """A vector that stands out is found without reading the whole block."""
    matrix = np.random.default_rng(2).integers(-5, 6, (4000, 6)).astype(float)
    matrix[17] = matrix[1500] = 100
    block = Lists(np.arange(4000), np.zeros(4000, int), matrix, np.argsort(matrix, axis=0).T.astype(np.uint16))
    places = Places(-(1 << 62), 1 << 62, 2)
    assert block.search(np.ones(6), np.ones(4000, bool), [places]) < 600
    assert places.ids.tolist() == [17, 1500]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    assert hard_negatives(empty, F.col("vec_id") > 0).count() == 0
