"""Comparing a bounded set of queries at a time with blocks of vectors that stay where they are."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_SET = 4096


def as_matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors of a list column as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    width = max(width or 0, int(sizes.max(initial=0)))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def beside_queries(blocks: DataFrame, queries: DataFrame, key: str, size: int = QUERY_SET) -> DataFrame:
    """Each row of ``blocks`` with an array ``queries`` of about ``size`` queries, once for every such set.

    Only a set is broadcast, never all queries, and no block is shuffled. A task sees one set.
    """
    sets = -(-queries.count() // size) or 1
    structs = F.collect_list(F.struct(*queries.columns)).alias("queries")
    return functools.reduce(DataFrame.unionByName, [
        blocks.crossJoin(F.broadcast(queries.filter(F.pmod(F.xxhash64(key), F.lit(sets)) == i).agg(structs)))
        for i in range(sets)])
