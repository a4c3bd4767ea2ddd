"""Vector classes and top scores against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aidledger.llm.vectors import GROUP_ROWS, cell_groups, decode_filters, filter_code, near_vector_classes, top_scores, usable


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters around the threshold, repeated ones, and unusable ones."""
    chance = np.random.default_rng(5)
    centres = chance.standard_normal((60, 64))
    rows = []
    for i in range(900):
        spread = (0.0, 0.15, 0.3)[i % 3]
        vector = centres[i % 60 if i % 5 else 7] + spread * chance.standard_normal(64)
        rows.append((i * 3, [float(np.float32(x)) for x in vector / np.linalg.norm(vector)], i))
    return [*rows, (5000, None, 1), (5001, [0.0] * 64, 1), (5002, [float("nan")] * 64, 1), (5003, [None] * 64, 1),
            (5004, [float("inf")] + [0.0] * 63, 1), (5005, [], 1)]


def test_classes_match_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, weight int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_classes(table).collect()}
    ids = np.array([r[0] for r in rows[:900]])
    unit = np.array([r[1] for r in rows[:900]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = ids.copy()
    for _ in range(50):
        component = np.where(linked, component[None, :], 10**6).min(axis=1)
    expected = {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), component, strict=True)}
    expected |= {i: (0, i, True) for i in range(5000, 5006)}
    assert sum(n for n, _, _ in got.values()) >= 0.995 * sum(n for n, _, _ in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in expected)
    assert sum(got[i][1:] != expected[i][1:] for i in expected) <= 2
    assert near_vector_classes(table.limit(0)).count() == 0


def test_top_scores_match_all_pairs(spark, rows):
    table = usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>, weight int").repartition(4))
    grid = table.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 8).cast("double")))
    got = top_scores(grid.filter("vec_id % 20 = 0"), grid, 7).collect()
    vectors = {r.vec_id: np.array(r.embedding or [0.0] * 64) for r in grid.collect()}
    expected = set()
    for q in (v for v in vectors if v % 20 == 0):
        best = sorted((-int(vectors[q] @ x), i) for i, x in vectors.items() if i != q)[:7]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected
    few = grid.filter("vec_id < 12")
    assert top_scores(few, few).groupBy("query_id").count().filter("count != 3").count() == 0
    assert top_scores(grid.limit(0), grid.limit(0)).count() == 0


def test_groups_grow_with_the_rows_of_large_filters(spark):
    sizes = spark.createDataFrame([(1, 1_000_000, 489), (2, 5, 1)], "filter long, count long, parts long")
    assert cell_groups(sizes, 32) * GROUP_ROWS >= 489_000_005
    assert cell_groups(sizes.filter("filter = 2"), 32) == cell_groups(sizes.limit(0), 32) == 32


def test_larger_tables_get_more_filters_and_the_same_recall():
    """Vectors at the threshold share a filter at every size, and unlike ones meet less often in larger tables."""
    chance = np.random.default_rng(3)
    one, other = chance.standard_normal((2, 400, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    near = 0.9 * one + np.sqrt(1 - 0.81) * other / np.linalg.norm(other, axis=1, keepdims=True)
    met = {}
    for members in (1000, 1 << 21, 1 << 24):
        directions, cap = filter_code(members)
        a, b = (decode_filters(v, cap, directions=directions) for v in (one, near))
        assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(a, b, strict=True)]) >= 0.98
        counts = np.unique(np.concatenate(a), return_counts=True)[1]
        met[members] = (counts * (counts - 1)).sum() / (400 * 399)
        assert np.mean([len(x) for x in a]) < 400
    assert met[1 << 21] * 8 < met[1000] and met[1 << 24] * 3 < met[1 << 21]
