"""Exact Jaccard join of documents on word shingles, by a matrix of token groups.

Similar documents are put into groups, each group's union of shingles is kept, and a document
is compared with the members of another group only if enough of its shingles lie in that
union. Three facts keep the work near the input's size without losing a link:

* Documents with the same shingle set are one vertex from the start.
* A vertex with a partner shares at least four fifths of its shingles with it. Counting shared
  shingles over half of the hash space therefore rules out most vertices for good.
* Only classes of linked documents are asked for, so members of a group that are already
  connected are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.components import connected_components
from aidledger.llm.tables import read_corpus, stored
from aidledger.llm.words import mix, shingle_sets, text_slices

WIDTH = 5
LARGEST_CLASSES = 10
PERCENT = 80
GROUP_MEMBERS = 4096
LEADERS = 64
BUCKET_BYTES = 16 << 20
BIN_SHINGLES = 4_000_000
FREQUENT = 32
MOST_FREQUENT = 1_000_000
_SLOT_BITS = 25
_HALF = np.uint64(1 << 63)
_SEEDS = np.array([0, 0x51ED270B7A3C9F15, 0x2545F4914F6CDD1D, 0x6A09E667F3BCC909], np.uint64)


def _least(size, percent: int):
    """Fewest shingles that a set of ``size`` shares with any partner."""
    return -(-size * percent // 100)


def _vertices(sets: list[np.ndarray]) -> np.ndarray:
    """One number per shingle set, equal for equal sets."""
    totals = [np.add.reduce(mix(s + np.uint64(len(s)))) if len(s) else np.uint64(0) for s in sets]
    return np.array(totals, np.uint64).view(np.int64)


def _code(shingles: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A shingle's bucket and its 32-bit code there."""
    return (shingles % np.uint64(buckets)).astype(np.int64), ((shingles >> np.uint64(31)) & np.uint64(0xFFFFFFFF))


def _count_shared(documents: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """Documents with their vertex, and how far each vertex exceeds the shared shingles it needs.

    Shingles of the lower half of the hash space go to buckets. A shingle that several vertices
    of one slice hold is settled there and sent once, so a very common one never piles up.
    Rows are of three kinds: a document (``doc_id``, ``vertex``, ``shingles``), a part of a
    vertex's count (``vertex``, ``found``) and a frequent shingle (``code``, ``holders``).
    """

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(text_slices(batches)):
            sets = shingle_sets(batch.column("text"), width)
            sizes, vertices = np.array([len(s) for s in sets], np.int64), _vertices(sets)
            distinct, first = np.unique(vertices, return_index=True)
            halves = [sets[i][:np.searchsorted(sets[i], _HALF)] for i in first]
            counts = np.array([len(h) for h in halves], np.int64)
            shingles, owner = np.concatenate(halves), np.repeat(np.arange(len(first)), counts)
            values, place, holders = np.unique(shingles, return_inverse=True, return_counts=True)
            several = holders[place] > 1
            found = np.bincount(owner[several], minlength=len(first)) - counts
            found += sizes[first] - _least(sizes[first], percent)
            ids = batch.column("doc_id").cast(pa.int64())
            docs = pa.RecordBatch.from_arrays(
                [ids, pa.array(vertices), pa.array(sizes)], names=["doc_id", "vertex", "shingles"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema) as writer:
                writer.write_batch(docs)
            rows = [(number % buckets, sink.getvalue().to_pybytes(), distinct.tobytes(), found.tobytes())]
            senders = distinct[owner[~several]]
            sent = np.concatenate([shingles[~several], values[holders > 1]])
            senders = np.concatenate([senders, -holders[holders > 1]])
            several = np.concatenate([np.zeros(int((~several).sum()), bool), np.ones(int((holders > 1).sum()), bool)])
            bucket, code = _code(sent, buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            packed = (code.astype("<u4")[order], senders.astype("<i8")[order], several[order])
            rows += [(b, None, packed[0][i:j].tobytes(), packed[1][i:j].tobytes() + packed[2][i:j].tobytes())
                     for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 3), strict=True)],
                names=["bucket", "documents", "a", "b"])

    schema = "doc_id long, vertex long, shingles long, found long, code long, holders long"
    names = [part.split()[0] for part in schema.split(", ")]

    def table(**columns) -> pa.Table:
        size = len(next(iter(columns.values())))
        return pa.table({n: columns.get(n, pa.nulls(size, pa.int64())) for n in names},
                        schema=pa.schema([(n, pa.int64()) for n in names]))

    def count(rows: pa.Table) -> pa.Table:
        bucket, codes, owners, several, out = rows.column("bucket")[0].as_py(), [], [], [], []
        for row in rows.to_pylist():
            if row["documents"] is not None:
                docs = pa.ipc.open_stream(row["documents"]).read_all().combine_chunks()
                out += [table(**{n: docs.column(n) for n in docs.column_names}),
                        table(vertex=np.frombuffer(row["a"], np.int64), found=np.frombuffer(row["b"], np.int64))]
            else:
                codes.append(np.frombuffer(row["a"], "<u4"))
                owners.append(np.frombuffer(row["b"], "<i8", len(codes[-1])))
                several.append(np.frombuffer(row["b"], bool, offset=8 * len(codes[-1])))
        if codes:
            codes, owners, several = map(np.concatenate, (codes, owners, several))
            order = np.argsort(codes, kind="stable")
            codes, owners, several = codes[order], owners[order], several[order]
            starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
            holders = np.add.reduceat(np.where(several, -owners, 1), starts)
            lengths = np.diff(np.append(starts, len(codes)))
            vertices, found = np.unique(owners[np.repeat(shared, lengths) & ~several], return_counts=True)
            often = holders >= FREQUENT
            out += [table(vertex=vertices, found=found),
                    table(code=(codes[starts[often]].astype(np.int64) | bucket << 32), holders=holders[often])]
        return pa.concat_tables(out)

    sent = documents.select("doc_id", "text").mapInArrow(slices, "bucket int, documents binary, a binary, b binary")
    return sent.groupBy("bucket").applyInArrow(count, schema)


def _slots(ids: DataFrame) -> np.ndarray:
    """A bit for each hash slot of ``doc_id`` that is in use: 4 MB, whatever the number of ids."""
    size = 1 << 15
    rows = (ids.select(_slot().alias("slot")).groupBy(F.floor(F.col("slot") / size).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("slot") % size).alias("bits")).collect())
    bits = np.zeros((1 << _SLOT_BITS) // 8, np.uint8)
    for row in rows:
        bits[row.part * size // 8:(row.part + 1) * size // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _slot():
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _SLOT_BITS)


def _sets(documents: DataFrame, ids: DataFrame, frequent: DataFrame, width: int, percent: int,
          buckets: int) -> DataFrame:
    """Shingle sets of the documents in ``ids``, with the keys to group them and to find other groups.

    ``prefix`` holds the shingles of which any partner has at least one, rare ones first. The
    frequent ones only decide this order; leaving some out costs time, not links.
    """
    used = _slots(ids)
    often = frequent.orderBy(F.desc("holders"), "code").limit(MOST_FREQUENT).toArrow().sort_by("code")
    codes, holders = often["code"].to_numpy(), often["holders"].to_numpy()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            slot = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array(used[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1))
            sets = [s for s in shingle_sets(batch.column("text"), width) if len(s)]
            if not sets:
                continue
            prefixes = []
            for s in sets:
                bucket, code = _code(s, buckets)
                code = code.astype(np.int64) | bucket << 32
                at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
                known = (codes[at] == code) & (s < _HALF) if len(codes) else np.zeros(len(s), bool)
                rank = np.where(known, holders[at] if len(codes) else 0, 0)
                prefixes.append(s[np.argsort(rank, kind="stable")[:len(s) - _least(len(s), percent) + 1]].view(np.int64))
            keys = [[int(mix(s ^ seed).min().view(np.int64)) for seed in _SEEDS] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_vertices(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["vertex", "shingles", "keys", "prefix", "members"])

    return documents.select(_slot().alias("slot"), "text").mapInArrow(
        run, "vertex long, shingles long, keys array<long>, prefix array<long>, members binary")


def _groups(sets: DataFrame) -> DataFrame:
    """A group for each vertex: those that agree in a least hash."""
    keys = sets.select("vertex", F.col("keys")[0].alias("own"), F.posexplode("keys").alias("n", "key"))
    best = keys.groupBy("n", "key").agg(F.min("own").alias("near"))
    return keys.join(best, ["n", "key"]).groupBy("vertex").agg(F.min("near").alias("group"))


def _parted(groups: DataFrame, limit: int, turn: int) -> DataFrame:
    """Groups cut into ``parts`` of about ``limit`` members or fewer, by a hash of the member itself.

    However alike the members are, they are dealt out evenly. ``cell`` names the part.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / limit).alias("parts"))
    part = F.pmod(F.xxhash64("vertex", F.lit(turn)), F.col("parts"))
    return groups.join(sizes, "group").select("vertex", "group", "parts", F.xxhash64("group", part).alias("cell"))


class Matrix:
    """Which member holds which shingle, sorted by shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], owners[order]

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members whose Jaccard similarity with ``query`` is at least ``percent`` hundredths.

        They are looked at only if the members' union holds enough of the query.
        """
        first = np.searchsorted(self.shingles, query, "left")
        counts = np.searchsorted(self.shingles, query, "right") - first
        if np.count_nonzero(counts) < _least(len(query), percent):
            return np.empty(0, np.int64)
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (self.sizes + len(query) - common))


def link_members(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the number of the first set that it is connected with.

    Every member in turn is compared with those not yet reached; the matrix is built anew
    whenever half of them are, so large groups of copies shrink quickly.
    """
    root, left = np.full(len(sets), -1), np.arange(len(sets))
    matrix = Matrix(sets) if sets else None
    for start in range(len(sets)):
        if root[start] >= 0:
            continue
        root[start], waiting = start, [start]
        while waiting:
            for i in left[matrix.linked(sets[waiting.pop()], percent)]:
                if root[i] < 0:
                    root[i] = start
                    waiting.append(i)
            if 2 * np.count_nonzero(root[left] < 0) < len(left):
                left = left[root[left] < 0]
                if not len(left):
                    return root
                matrix = Matrix([sets[i] for i in left])
    return root


def _bin(name: str, bins: int):
    return F.pmod(F.xxhash64(name), F.lit(bins)).alias("bin")


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def link_groups(sets: DataFrame, percent: int, bins: int, limit: int = GROUP_MEMBERS) -> DataFrame:
    """Compare the members of each group: ``vertex``, its ``cell``, its ``class`` there, and ``turn`` (0, 1, ...).

    A group above ``limit`` is cut into cells. Of every class found in a cell a few leaders then meet those
    of the group's other cells, in cells of the same size, and so on while there get fewer of them. What
    leaders don't find is left to the search across cells.
    """

    def within(rows: pa.Table) -> pa.Table:
        vertices, cells = rows.column("vertex").to_numpy(), rows.column("cell").to_numpy()
        root = link_members(_arrays(rows.column("members")), percent)
        order = np.lexsort((vertices, root, cells))
        new = np.append(True, (np.diff(root[order]) != 0) | (np.diff(cells[order]) != 0))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        return pa.table({"vertex": vertices, "class": vertices[root], "cell": cells, "group": rows.column("group"),
                         "leads": (place < LEADERS) & (rows.column("parts").to_numpy() > 1)})

    groups, found, before, turn = _groups(sets), None, None, 0
    while True:
        linked = stored(sets.select("vertex", "members").join(_parted(groups, limit, turn), "vertex").groupBy(_bin("cell", bins))
                        .applyInArrow(within, "vertex long, class long, cell long, group long, leads boolean"))
        now = linked.select("vertex", "class", "cell", F.lit(turn).alias("turn"))
        found = now if found is None else found.unionByName(now)
        groups = linked.filter("leads").select("vertex", "group")
        left = groups.count()
        if not left or before is not None and 2 * left > before:
            return found
        before, turn = left, turn + 1


def near_copy_classes(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                      group_members: int = GROUP_MEMBERS) -> DataFrame:
    """The class of near copies of each document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``percent`` hundredths; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null, empty and blank texts have no shingles and are linked with nothing. Rows come back as
    often as they are there; other columns are ignored; an empty table gives an empty result.
    """
    buckets = 16 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    counted = stored(_count_shared(documents, width, percent, buckets))
    docs = counted.filter("shingles is not null").select("doc_id", "vertex", F.col("shingles").alias("n_shingles"))
    hopeful = counted.filter("found is not null").groupBy("vertex").agg(F.sum("found").alias("found")).filter("found >= 0")
    ids = docs.filter("n_shingles > 0").join(hopeful, "vertex").groupBy("vertex").agg(F.min("doc_id").alias("doc_id"))
    frequent = counted.filter("code is not null").select("code", "holders")
    sets = stored(_sets(documents, ids, frequent, width, percent, buckets))
    bins = 1 + (sets.agg(F.sum("shingles")).first()[0] or 0) // BIN_SHINGLES
    bins = max(bins, min(buckets, 64))

    # Each task compares all its members, whatever their cells, so only pairs of different bins are left.
    # Where a group had several cells, classes that leaders have connected are left out too.
    linked = link_groups(sets, percent, bins, group_members)
    own = linked.filter("turn = 0").select("vertex", "class", F.col("cell").alias("group"))
    links = linked.select(F.col("vertex").alias("a"), F.col("class").alias("b"))
    if linked.filter("turn > 0").isEmpty():
        own = own.withColumn("known", F.col("class"))
    else:
        known = connected_components(links)
        own = stored(own.join(known, own.vertex == known.node, "left")
                     .select("vertex", "class", "group", F.coalesce("component", "vertex").alias("known")))
    index = stored(sets.select("vertex", F.explode("prefix").alias("shingle"))
                   .join(own.select("vertex", "group", "known"), "vertex").distinct())
    union = index.groupBy("shingle", F.col("group").alias("other")).agg(F.min("known").alias("least"), F.max("known").alias("most"))
    elsewhere = ((F.col("other") < F.col("group")) & (_bin("other", bins) != _bin("group", bins))
                 & ((F.col("least") != F.col("known")) | (F.col("most") != F.col("known"))))
    asked = stored(index.alias("i").join(union.alias("u"), (F.col("i.shingle") == F.col("u.shingle")) & elsewhere)
                   .select("vertex", "other").distinct())

    def across(members: pa.Table, queries: pa.Table) -> pa.Table:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        groups, sought = members.column("group").to_numpy(), queries.column("other").to_numpy()
        held, asking = _arrays(members.column("members")), _arrays(queries.column("query"))
        classes, names = members.column("class").to_numpy(), queries.column("asking").to_numpy()
        order, ask = np.argsort(groups, kind="stable"), np.argsort(sought, kind="stable")
        for group in np.unique(sought):
            inside = order[slice(*np.searchsorted(groups[order], [group, group + 1]))]
            matrix = Matrix([held[i] for i in inside])
            for i in ask[slice(*np.searchsorted(sought[ask], [group, group + 1]))]:
                b.append(np.unique(classes[inside[matrix.linked(asking[i], percent)]]))
                a.append(np.full(len(b[-1]), names[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    held = (own.join(asked.select(F.col("other").alias("group")).distinct(), "group", "left_semi")
            .join(sets.select("vertex", "members"), "vertex"))
    asking = asked.join(sets, "vertex").select(F.col("vertex").alias("asking"), "other", F.col("members").alias("query"))
    classes = connected_components(links.unionByName(
        held.groupBy(_bin("group", bins)).cogroup(asking.groupBy(_bin("other", bins))).applyInArrow(across, "a long, b long")))
    key = F.when(F.col("n_shingles") > 0, F.coalesce("component", "vertex"))
    keyed = stored(docs.join(classes, docs.vertex == classes.node, "left").select("doc_id", "n_shingles", key.alias("key")))
    first = keyed.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    return keyed.join(first, "key", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def near_copies(spark, root: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return near_copy_classes(read_corpus(spark, root, "documents"))


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The documents without near copies: of each class one row stays, one with the smallest ``doc_id``.

    Rows are told apart by themselves, not by ``doc_id``, which may be null or repeated. A row
    that is in no class with others always stays.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    classes = near_copy_classes(rows.select(F.col("row").alias("doc_id"), "document.text"), **options)
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")
    kept = (rows.join(classes.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .groupBy("component_id").agg(F.min_by("row", order).alias("row")).select("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def report_near_copies(documents: DataFrame, largest: int = LARGEST_CLASSES, **options) -> DataFrame:
    """Per source: its ``documents``, how many of them near copies of others have ``removed``, and the ``largest_classes``.

    Words are runs of letters, marks and digits of the lower-cased text, so copies that differ in
    punctuation meet. A class keeps its smallest ``doc_id``, whatever its source; ``largest_classes`` holds that id and the
    number removed from this source for the ``largest`` classes, largest first, ties by the smaller id. A null source is
    one of its own. Null and wordless texts are copies of nothing; rows with a null ``doc_id`` are kept only where no other
    row is; all rows with the id that stays are kept. An empty table gives no rows.
    """
    words = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", words.alias("text")))
    classes = near_copy_classes(rows.select(F.col("row").alias("doc_id"), "text"), **options)
    # Summed by class and source before classes are put together: a class may hold a third of all rows.
    counts = (rows.select("row", "doc_id", "source").join(classes.select(F.col("doc_id").alias("row"), "component_id"), "row")
              .groupBy("component_id", "source", "doc_id").agg(F.count("*").alias("n"))
              .groupBy("component_id", "source")
              .agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("firsts")))
    kept = counts.withColumn("kept", F.min("first").over(Window.partitionBy("component_id")))
    removed = kept.withColumn("removed", F.col("n") - F.when(F.col("first").eqNullSafe(F.col("kept")), F.col("firsts")).otherwise(0))
    order = Window.partitionBy("source").orderBy(F.desc("removed"), "kept")
    removed = stored(removed.select("source", "kept", "n", "removed"))
    top = (removed.filter("removed > 0").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= largest)
           .groupBy(F.col("source").alias("from"))
           .agg(F.sort_array(F.collect_list(F.struct("place", F.col("kept").alias("kept_doc_id"), "removed"))).alias("top")))
    totals = removed.groupBy("source").agg(F.sum("n").alias("documents"), F.sum("removed").alias("removed"))
    listed = F.transform("top", lambda c: F.struct(c.kept_doc_id.alias("kept_doc_id"), c.removed.alias("removed")))
    none = F.array().cast("array<struct<kept_doc_id:bigint,removed:bigint>>")
    return (totals.join(top, F.col("source").eqNullSafe(F.col("from")), "left")
            .select("source", "documents", "removed", F.coalesce(listed, none).alias("largest_classes")))


def near_copy_report(spark, root: str) -> DataFrame:
    """Per source, how many documents the classes of near copies remove, and the largest classes."""
    return report_near_copies(read_corpus(spark, root, "documents"))
