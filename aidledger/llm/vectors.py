"""Embedding vectors: near-duplicate classes by spherical-cap filters, and exact top-k search."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.blocks import as_matrix, beside_queries
from aidledger.llm.components import connected_components
from aidledger.llm.tables import read_corpus, stored

COSINE = 0.9
BLOCKS = 3
DIRECTIONS = 64
CAP = 0.87
CODE_MEMBERS = 1 << 17
CAP_GROWTH = 0.01
CELL_MEMBERS = 2048
GROUP_ROWS = 65_536
SEED = 11
TOP = 20
LEVELS = 256
BLOCK_QUERIES = 512
BLOCK_ROWS = 4096


def usable(vectors: DataFrame, *others: str) -> DataFrame:
    """Rows whose vector and all its components are present and finite: ``vec_id``, ``embedding`` (double) and ``others``."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), *others)
            .filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@functools.lru_cache(maxsize=2)
def _codes(width: int, blocks: int, directions: int, seed: int) -> list[np.ndarray]:
    """Random directions for each block of dimensions; a filter is one direction of every block."""
    chance = np.random.default_rng(seed)
    codes = [chance.standard_normal((directions, len(part))) for part in np.array_split(np.arange(width), blocks)]
    return [c / np.linalg.norm(c, axis=1, keepdims=True) / np.sqrt(blocks) if c.shape[1] else c for c in codes]


def filter_code(members: int) -> tuple[int, float]:
    """Directions of each block, and the cap, for a table of ``members`` different vectors.

    The chance that two unlike vectors share a filter falls with the square of the directions. These grow
    with the root of the table, so that a vector meets about as many others in a large table as in a small one.
    A higher cap then keeps the filters of a vector few, and like vectors still share one.
    """
    growth = max(1.0, np.sqrt(members / CODE_MEMBERS))
    return round(DIRECTIONS * growth), CAP + CAP_GROWTH * float(np.log2(growth))


def decode_filters(unit: np.ndarray, cap: float = CAP, blocks: int = BLOCKS, directions: int = DIRECTIONS,
                   seed: int = SEED) -> list[np.ndarray]:
    """All filters in whose cap each unit vector lies, in ascending order.

    The inner product with a filter is a sum of one term per block. Going block by block,
    prefixes that can't reach the cap even with the best terms left are dropped, so the
    product code is never listed in full. The cap begins at ``cap`` times the vector's own
    best inner product, which gives vectors in any direction enough filters to meet in.
    """
    codes, found = _codes(unit.shape[1], blocks, directions, seed), []
    size = max(1, (1 << 21) // directions**2)  # prefixes grow with the directions: fewer vectors at a time
    for start in range(0, len(unit), size):
        parts = np.array_split(unit[start:start + size], blocks, axis=1)
        terms = [p @ c.T for p, c in zip(parts, codes, strict=True)]
        best = [t.max(axis=1) for t in terms]
        least, count = cap * sum(best) - 1e-12, len(terms[0])
        rows, filters, sums = np.arange(count), np.zeros(count, np.int64), np.zeros(count)
        for i, term in enumerate(terms):
            reach = sums[:, None] + term[rows] + sum(best[i + 1:], np.zeros(count))[rows, None]
            kept, choice = np.nonzero(reach >= least[rows, None])
            rows, filters, sums = rows[kept], filters[kept] * directions + choice, sums[kept] + term[rows[kept], choice]
        found += np.split(filters, np.searchsorted(rows, np.arange(1, count)))
    return found


def _labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest row that it is connected with."""
    labels = np.arange(len(linked))
    while True:
        least = np.where(linked, labels[None, :], len(labels)).min(axis=1, initial=len(labels))
        fresh = np.minimum(labels, least)
        fresh = np.minimum(fresh, fresh[fresh])
        if (fresh == labels).all():
            return labels
        labels = fresh


def cell_groups(sizes: DataFrame, least: int) -> int:
    """Number of groups for the cells of all filters, so that each holds about ``GROUP_ROWS`` rows or fewer.

    ``sizes`` has ``count`` (members of a filter) and ``parts``; a member is in one cell with each part.
    """
    return max(least, 1 + (sizes.agg(F.sum(F.col("count") * F.col("parts"))).first()[0] or 0) // GROUP_ROWS)


def near_vector_classes(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors with cosine similarity ``cosine`` or more, and the classes they form.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` for every row. Vectors that are null, zero or hold null or
    non-finite components link with nothing; shorter vectors count as filled up with zeros.

    Equal vectors are one member with a weight. Members meet in the filters whose cap both lie
    in (see ``decode_filters``), whose number grows with the table (see ``filter_code``). Only pairs that meet are verified, in double precision, and a pair is
    counted in the first filter that both share. Large filters are split into cells of pairs.
    """
    spark = vectors.sparkSession
    good = usable(vectors).filter(F.exists("embedding", lambda x: x != 0))
    widest, different = good.agg(F.max(F.size("embedding")), F.approx_count_distinct(F.xxhash64("embedding"))).first()
    width, (directions, cap) = widest or 1, filter_code(different)
    filters_of = functools.partial(decode_filters, cap=cap, directions=directions)
    kind = "<f4" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "<f8"
    key = F.transform("embedding", lambda x: x + F.lit(0.0))
    same = stored(good.withColumn("embedding", key).withColumn("hash", F.xxhash64("embedding")))
    members = same.groupBy("hash", "embedding").agg(F.min("vec_id").alias("member"), F.count("*").alias("weight"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                raw = as_matrix(batch.column("embedding"), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("member"), batch.column("weight"),
                     pa.array([v.tobytes() for v in raw.astype(kind)], pa.binary()),
                     pa.array(filters_of(_units(raw)), pa.list_(pa.int64()))],
                    names=["member", "weight", "vector", "filters"])

    found = stored(members.select("member", "weight", "embedding")
                   .mapInArrow(decode, "member long, weight long, vector binary, filters array<long>"))
    sizes = found.select(F.explode("filters").alias("filter")).groupBy("filter").count().filter("count > 1")
    sizes = stored(sizes.select("filter", "count", F.ceil(F.col("count") / CELL_MEMBERS).alias("parts")))
    groups = cell_groups(sizes, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    part, other = F.pmod(F.xxhash64("member"), F.col("parts")), F.col("other")
    met = (found.select("member", F.explode("filters").alias("filter")).join(sizes, "filter")
           .select("member", "filter", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
           .select("member", "filter", "part", F.least("part", other).alias("low"), F.greatest("part", other).alias("high"))
           .withColumn("bin", F.pmod(F.xxhash64("filter", "low", "high"), F.lit(groups))))

    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("filter", "ascending"), ("low", "ascending"), ("high", "ascending"), ("member", "ascending")])
        cells = np.stack([rows.column(n).to_numpy() for n in ("filter", "low", "high")])
        starts = np.flatnonzero(np.append(True, (cells[:, 1:] != cells[:, :-1]).any(axis=0)))
        ids, parts, weights = (rows.column(n).to_numpy() for n in ("member", "part", "weight"))
        units = _units(np.frombuffer(b"".join(rows.column("vector").to_pylist()), kind).reshape(len(ids), -1).astype("f8"))
        own, out = {}, [np.empty((3, 0), np.int64)]
        for a, b in zip(starts, np.append(starts[1:], len(ids)), strict=True):
            linked = units[a:b] @ units[a:b].T >= cosine
            np.fill_diagonal(linked, False)
            if cells[1, a] != cells[2, a]:
                linked &= parts[a:b, None] != parts[None, a:b]
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked, fresh = linked[np.ix_(some, some)], [i for i in a + some if ids[i] not in own]
            if fresh:
                own |= zip(ids[fresh], filters_of(units[fresh]), strict=True)
            before = [own[i][:np.searchsorted(own[i], cells[0, a])] for i in ids[a + some]]
            names, place = np.unique(np.concatenate(before), return_inverse=True)
            holds = np.zeros((len(some), len(names)), np.float32)
            holds[np.repeat(np.arange(len(some)), [len(f) for f in before]), place] = 1
            first = linked & (holds @ holds.T == 0)
            out.append(np.stack([ids[a + some], ids[a + some[_labels(linked)]], first @ weights[a + some]]))
        member, near, links = np.concatenate(out, axis=1)
        return pa.table({"a": member, "b": near, "links": links})

    links = stored(met.join(found.drop("filters"), "member").groupBy("bin").applyInArrow(verify, "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("member")).agg(F.sum("links").alias("links"))
    classes = connected_components(links.select("a", "b"))
    known = (members.join(counts, "member", "left").join(classes, F.col("member") == F.col("node"), "left")
             .select("hash", F.col("embedding").alias("vector"),
                     (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                     F.coalesce("component", "member").alias("component")))
    linked = (same.join(known, (same.hash == known.hash) & (same.embedding == known.vector))
              .select("vec_id", "links", "component").dropDuplicates(["vec_id"]))
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def top_scores(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` candidates with the highest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``embedding`` with whole numbers; a query never meets its
    own ``vec_id``. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``; a query with fewer candidates gets them all.

    Every block of queries is scored against every block of candidates. A histogram of the
    scores shows in which interval each query's last place lies; that interval is cut up again
    until it is a single score. A last pass then keeps what is above it, and of the scores at
    it the smallest ids. Blocks report only the part of a histogram that can hold their own
    last place, so what is gathered per query doesn't depend on the number of candidates.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    largest, width = candidates.unionByName(queries).agg(F.max(squares), F.max(F.size("embedding"))).first()
    bound = int(largest or 0) + 1

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows.column("vec_id").to_numpy().tobytes()]),
                     pa.array([as_matrix(rows.column("embedding"), width).tobytes()])], names=["ids", "matrix"])

    blocks = stored(candidates.select("vec_id", "embedding").mapInArrow(pack, "ids binary, matrix binary"))
    state = stored(queries.select(F.col("vec_id").alias("query_id"), "embedding", F.lit(-bound).cast("long").alias("low"),
                                  F.lit(0).cast("long").alias("above")))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries = batch.column("queries")[i].values
                ids = np.frombuffer(batch.column("ids")[i].as_py(), np.int64)
                matrix = np.frombuffer(batch.column("matrix")[i].as_py()).reshape(len(ids), -1)
                for start in range(0, len(queries), BLOCK_QUERIES):
                    asked = queries.slice(start, BLOCK_QUERIES)
                    names, low, above = (asked.field(n).to_numpy() for n in ("query_id", "low", "above"))
                    scores = (as_matrix(asked.field("embedding"), width) @ matrix.T).astype(np.int64)
                    yield names, low, above, ids, scores, names[:, None] != ids[None, :]

    def pairs(now: DataFrame) -> DataFrame:
        return beside_queries(blocks, now, "query_id")

    size = 2 * bound
    while size > 1:
        step = -(-size // LEVELS)

        def histogram(batches, size=size, step=step):
            for names, low, _, _, scores, valid in scored(batches):
                offset = scores - low[:, None]
                row, column = np.nonzero(valid & (offset >= 0) & (offset < size))
                level = offset[row, column] // step
                counts = np.bincount(row * LEVELS + level, minlength=len(names) * LEVELS).reshape(-1, LEVELS)
                higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                row, level = np.nonzero((counts > 0) & (higher < top))
                yield pa.RecordBatch.from_arrays([pa.array(names[row]), pa.array(level), pa.array(counts[row, level])],
                                                 names=["query_id", "level", "n"])

        higher = Window.partitionBy("query_id").orderBy(F.desc("level"))
        counted = (pairs(state).mapInArrow(histogram, "query_id long, level long, n long")
                   .groupBy("query_id", "level").agg(F.sum("n").alias("n")).withColumn("sum", F.sum("n").over(higher)))
        reached = (counted.join(state.select("query_id", F.col("above").alias("before")), "query_id")
                   .filter(F.col("sum") + F.col("before") >= top).groupBy("query_id")
                   .agg(F.max_by(F.struct("level", (F.col("sum") - F.col("n")).alias("more")), "level").alias("at")))
        state = stored(state.join(reached, "query_id", "left").select(
            "query_id", "embedding", (F.col("low") + F.coalesce("at.level", F.lit(0)) * step).alias("low"),
            (F.col("above") + F.coalesce("at.more", F.lit(0))).alias("above")))
        size = step

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, low, above, ids, scores, valid in scored(batches):
            order = np.argsort(ids, kind="stable")
            ids, scores, valid = ids[order], scores[:, order], valid[:, order]
            ties = valid & (scores == low[:, None])
            ties &= ties.cumsum(axis=1) <= top - above[:, None]
            row, column = np.nonzero(ties | valid & (scores > low[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(names[row]), pa.array(ids[column]), pa.array(scores[row, column])],
                                             names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs(state).mapInArrow(select, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def near_vectors(spark, root: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_vector_classes(read_corpus(spark, root, "embeddings"))


def nearest_vectors(spark, root: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest inner product, on a grid of 1/64."""
    grid = usable(read_corpus(spark, root, "embeddings")).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * 64).cast("double")))
    return top_scores(grid.filter("vec_id % 20 = 0"), grid)
