"""Removing passages that earlier documents already hold, by merging Burrows-Wheeler transforms.

A passage is a string of ``PASSAGE`` bytes. Texts are cut into runs of neighbouring passages that
have the same anchor, the substring of ``ANCHOR`` bytes with the least hash. Equal passages have
equal anchors, so runs can meet by anchor in buckets, and runs whose anchor is nowhere else are
left out from the start. Where runs with one anchor differ, those of a bucket are split into
shards, each shard's suffixes are sorted into a transform, and the transforms are merged by
refining their interleave: it begins as one shard after the other, and every step orders it by
``STEP`` more characters, which are read from the transforms alone. Positions that no step has
told apart begin with the same passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.tables import read_corpus, stored
from aidledger.llm.words import mix, text_slices

PASSAGE = 50
ANCHOR = 24
STEP = 5
SHARD_BYTES = 1 << 17
BUCKET_BYTES = 8 << 20
CROWD = 2048
SENT = 2_000_000
POOL_BYTES = 16 << 20
POOL_RUNS = 1 << 20
_LAST = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _packed(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as out, pa.ipc.new_stream(out, table.schema) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.CompressedInputStream(pa.BufferReader(data), "zstd")).read_all().combine_chunks()


def _order(values: np.ndarray) -> np.ndarray:
    """The stable ascending order of whole numbers from 0 on, by 16 bits at a time, which numpy sorts fastest."""
    order, shift = np.argsort(values.astype(np.uint16), kind="stable"), 16
    while int(values.max(initial=0)) >> shift:
        order = order[np.argsort((values >> shift).astype(np.uint16)[order], kind="stable")]
        shift += 16
    return order


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hashes' base and of its inverse."""
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


class Hashes:
    """64-bit hashes of any substrings of ``data``."""

    def __init__(self, data: np.ndarray):
        with np.errstate(over="ignore"):
            powers, self.inverse = _powers(1 << len(data).bit_length())
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * powers[:len(data)])])

    def __call__(self, starts, ends) -> np.ndarray:
        whole = isinstance(starts, slice)
        return mix((self.sums[ends] - self.sums[starts]) * (self.inverse[:len(self.sums)] if whole else self.inverse)[starts])


def anchored_runs(data: np.ndarray, ends: np.ndarray, hashes: Hashes, passage: int = PASSAGE,
                  anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one anchor: where each starts, its passages, its text's number and its anchor's hash.

    ``data`` holds all texts in a row, ``ends`` where each ends. No passage crosses texts.
    """
    if len(data) < passage:
        return (*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64))
    least = hashes(slice(None, len(data) - anchor + 1), slice(anchor, None))
    width, span = passage - anchor + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(data) - passage + 1], least[width - span:])
    change = np.append(True, least[1:] != least[:-1])
    borders = np.concatenate([ends, ends - passage + 1])
    change[borders[(borders >= 0) & (borders < len(change))]] = True
    starts = np.flatnonzero(change)
    owner = np.searchsorted(ends, starts, side="right")
    inside = starts + passage <= ends[owner]
    return starts[inside], np.diff(np.append(starts, len(change)))[inside], owner[inside], least[starts[inside]]


def suffix_transform(strings: list[bytes], step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of some strings, ``step`` characters at a time.

    For each suffix in ascending order: the ``step`` characters before it (as one number), its
    string and its offset. Every string is a circle closed by an end mark.
    """
    sizes = np.array([len(s) + 1 for s in strings])
    letters = np.frombuffer(b"".join(s + b"\0" for s in strings), np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    letters[ends - 1] = 0
    string = np.repeat(np.arange(len(sizes)), sizes)
    first, size = (ends - sizes)[string], sizes[string]
    offset = np.arange(len(letters)) - first
    grams = np.zeros(len(letters), np.int64)
    for i in range(step):
        grams = grams << 9 | letters[first + (offset + i) % size]
    key, width = grams, step
    while True:
        values, rank = np.unique(key, return_inverse=True)
        if len(values) == len(key) or width >= 2 * sizes.max():
            break
        key, width = rank * len(key) + rank[first + (offset + width) % size], 2 * width
    order = np.argsort(rank, kind="stable")
    return grams[(first + (offset - step) % size)[order]], string[order], offset[order]


def merge_transforms(transforms: list[np.ndarray], steps: int) -> np.ndarray:
    """For every suffix of every transform in a row the number of its group in the merged order.

    Suffixes of one group agree in their first ``steps`` grams. Only the interleave, which
    transform each merged place belongs to, is refined; no suffix is looked at again.
    """
    symbols = np.concatenate(transforms)
    values, symbols = np.unique(symbols, return_inverse=True)
    symbols = symbols.astype(np.uint16 if len(values) <= 1 << 16 else np.int32)
    small = np.uint8 if len(transforms) <= 256 else np.uint16 if len(transforms) <= 1 << 16 else np.int64
    source = np.repeat(np.arange(len(transforms)).astype(small), [len(t) for t in transforms])
    group, merged = np.zeros(len(symbols), np.int64), np.empty_like(symbols)
    for _ in range(steps):
        merged[np.argsort(source, kind="stable")] = symbols
        order = _order(merged)
        source, ordered, before = source[order], merged[order], group[order]
        group = np.cumsum(np.append(False, (ordered[1:] != ordered[:-1]) | (before[1:] != before[:-1])))
    return group[np.argsort(source, kind="stable")]


def first_holders(strings: list[bytes], holders: np.ndarray, passage: int = PASSAGE,
                  shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """For every passage of every string in a row the least holder of any string that has it."""
    step = next(s for s in range(STEP, 0, -1) if passage % s == 0)
    sizes = np.array([len(s) for s in strings])
    shard = np.cumsum(sizes) // shard_bytes
    bounds = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(strings))
    parts = [suffix_transform(strings[a:b], step) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    group = merge_transforms([p[0] for p in parts], passage // step)
    string = np.concatenate([p[1] + a for p, a in zip(parts, bounds, strict=False)])
    offset = np.concatenate([p[2] for p in parts])
    whole = offset + passage <= sizes[string]
    group, string, offset = group[whole], string[whole], offset[whole]
    least = np.full(group.max(initial=0) + 1, _LAST)
    np.minimum.at(least, group, holders[string])
    counts = sizes - passage + 1
    found = np.empty(counts.sum(), np.int64)
    found[(np.cumsum(counts) - counts)[string] + offset] = least[group]
    return found


def _expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start on, ``counts`` of them, and which start each belongs to."""
    owner = np.repeat(np.arange(len(starts)), counts)
    return starts[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner], owner


def _split(buckets: np.ndarray, number: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each bucket that has any."""
    order = _order(buckets)
    ends = np.searchsorted(buckets[order], np.arange(number + 1))
    return ((b, order[i:j]) for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i)


def _texts(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a slice in a row, where each text ends, and the ids. Texts without an id count as empty."""
    rows = _unpacked(packed)
    texts = pc.fill_null(pc.if_else(pc.is_null(rows["doc_id"]), "", rows["text"]), "")
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    return data, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), pc.fill_null(rows["doc_id"], _LAST).to_numpy()


def _pool(rows: pa.ListScalar) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The slices of a pool like ``_texts``, each with the place in the pool where its bytes start."""
    base = 0
    for packed in rows.values:
        data, ends, ids = _texts(packed.as_py())
        yield base, data, ends, ids
        base += len(data)


def _code(anchors: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An anchor's bucket, and its bucket and 32-bit code there as one number."""
    anchors = mix(anchors * np.uint64(_BASE))
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    return bucket, bucket << 32 | (anchors >> np.uint64(32)).astype(np.int64)


def _shared_anchors(pools: DataFrame, buckets: int, passage: int, anchor: int, crowd: int) -> DataFrame:
    """For each pool the codes of anchors found elsewhere too, and of those found in very many slices."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column("pool"), batch.column("rows"), strict=True):
                sent = [np.empty(0, np.uint64)]
                for _, data, ends, _ in _pool(rows):
                    _, _, owner, anchors = anchored_runs(data, ends, Hashes(data), passage, anchor)
                    order = np.argsort(anchors, kind="stable")
                    anchors, owner = anchors[order], owner[order]
                    heads = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)])
                    several = np.flatnonzero(np.minimum.reduceat(owner, heads) != np.maximum.reduceat(owner, heads)) if len(heads) else heads
                    # An anchor that several texts of the slice hold is sent twice, however many they are.
                    sent += [anchors[heads], anchors[heads[several]]]
                bucket, codes = _code(np.concatenate(sent), buckets)
                out = [(number.as_py(), b, codes[at].astype("<u4").tobytes()) for b, at in _split(bucket, buckets)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)],
                                                     names=["pool", "bucket", "codes"])

    def count(rows: pa.Table) -> pa.Table:
        codes = [np.frombuffer(c, "<u4") for c in rows.column("codes").to_pylist()]
        _, place, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        times = np.split(times[place], np.cumsum([len(c) for c in codes])[:-1])
        return pa.table({"pool": rows.column("pool"), "bucket": rows.column("bucket"),
                         "shared": [np.unique(c[t > 1]).tobytes() for c, t in zip(codes, times, strict=True)],
                         "crowded": [np.unique(c[t > crowd]).tobytes() for c, t in zip(codes, times, strict=True)]})

    return (pools.mapInArrow(send, "pool long, bucket long, codes binary").groupBy("bucket")
            .applyInArrow(count, "pool long, bucket long, shared binary, crowded binary")
            .filter("octet_length(shared) > 0").groupBy("pool").agg(F.collect_list(F.struct("bucket", "shared", "crowded"))
                                                                    .alias("found")))


def _known(found: list[dict], name: str) -> np.ndarray:
    """The codes of all buckets, sorted."""
    return np.sort(np.concatenate([np.frombuffer(f[name], "<u4").astype(np.int64) | f["bucket"] << 32 for f in found]))


def _repeats(pools: DataFrame, shared: DataFrame, buckets: int, passage: int, anchor: int) -> DataFrame:
    """Stretches of each pool that documents with smaller ids hold: ``pool``, ``starts`` and ``ends``."""

    def runs_of(slices: Iterable[tuple], found: list[dict]) -> Iterator[tuple[int, bytes, list[np.ndarray]]]:
        """Runs with shared anchors, from as many slices as are sent at once, the bytes they lie in and where those start."""
        crowd, known = _known(found, "crowded"), _known(found, "shared")
        first, texts, parts, held = 0, [], [], 0
        for base, data, ends, ids in slices:
            hashes = Hashes(data)
            starts, counts, owner, anchors = anchored_runs(data, ends, hashes, passage, anchor)
            codes = _code(anchors, buckets)[1]
            crowded = _among(codes, crowd)
            wanted = _among(codes, known) & ~crowded
            # Passages around an anchor that is everywhere meet one by one, each as an anchor of its own.
            single, run = _expand(starts[crowded], counts[crowded])
            anchors = np.concatenate([anchors[wanted], hashes(single, single + passage)])
            starts = np.concatenate([starts[wanted], single])
            owner = np.concatenate([owner[wanted], owner[crowded][run]])
            counts = np.concatenate([counts[wanted], np.ones(len(single), np.int64)])
            parts.append((anchors, hashes(starts, starts + counts + passage - 1), ids[owner], starts + base, counts))
            texts.append(data)
            held += len(starts)
            if held > POOL_RUNS:
                yield first, b"".join(texts), [np.concatenate(c) for c in zip(*parts, strict=True)]
                first, texts, parts, held = base + len(data), [], [], 0
        if held:
            yield first, b"".join(texts), [np.concatenate(c) for c in zip(*parts, strict=True)]

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.empty(0, np.uint64)
        for batch in batches:
            for number, slices, found in zip(*(batch.column(n) for n in ("pool", "rows", "found")), strict=True):
                for base, text, (anchors, prints, docs, starts, counts) in runs_of(_pool(slices), found.as_py()):
                    # A task sends each string once; the set of those already sent starts anew when it gets large.
                    new, rows, first = np.zeros(len(starts), bool), [], np.unique(prints, return_index=True)
                    new[first[1][~_among(first[0], sent)]] = True
                    sent = np.sort(np.concatenate([sent, prints[new]]) if len(sent) < SENT else prints[new])
                    for b, at in _split(_code(anchors, buckets)[0], buckets):
                        begin = starts[at] - base
                        strings = [text[a:z] if f else None for a, z, f in
                                   zip(begin.tolist(), (begin + counts[at] + passage - 1).tolist(), new[at].tolist(), strict=True)]
                        rows.append((number.as_py(), b, _packed(pa.table({
                            "anchor": anchors[at], "print": prints[at], "doc": docs[at], "start": starts[at].astype(np.uint32),
                            "count": counts[at].astype(np.uint32), "string": pa.array(strings, pa.binary())}))))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                     names=["pool", "bucket", "runs"])

    def compare(rows: pa.Table) -> pa.Table:
        parts = [_unpacked(r) for r in rows.column("runs").to_pylist()]
        runs = pa.concat_tables(parts).combine_chunks()
        source = np.repeat(rows.column("pool").to_numpy(), [p.num_rows for p in parts])
        held = pc.is_valid(runs["string"]).to_numpy()
        anchors, prints, docs, starts, counts = (runs[n].to_numpy() for n in ("anchor", "print", "doc", "start", "count"))
        order = np.lexsort((~held, prints, anchors))
        anchors, prints, docs, starts, counts, source = (
            x[order] for x in (anchors, prints, docs, starts.astype(np.int64), counts.astype(np.int64), source))
        new = np.append(True, anchors[1:] != anchors[:-1])
        fresh = new | np.append(True, prints[1:] != prints[:-1])
        heads, string = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        least = np.minimum.reduceat(docs, heads)
        group = (np.cumsum(new) - 1)[heads]
        mixed = np.flatnonzero(np.bincount(group)[group] > 1)
        # By default the whole string has one first holder; strings that share an anchor are merged.
        place, holders = np.full(len(heads), -1), np.empty(0, np.int64)
        if len(mixed):
            strings = runs["string"].take(pa.array(order[heads[mixed]])).to_pylist()
            place[mixed] = np.cumsum(counts[heads[mixed]]) - counts[heads[mixed]]
            holders = first_holders(strings, least[mixed], passage)
        one = (place[string] < 0) & (least[string] < docs)
        begin, length, of = starts[one], counts[one], source[one]
        some = np.flatnonzero(place[string] >= 0)
        at, run = _expand(place[string[some]], counts[some])
        later = holders[at] < docs[some[run]]
        edge = np.flatnonzero(later & ~np.append(False, later[:-1] & (run[1:] == run[:-1]))[:len(later)])
        stop = np.flatnonzero(later & ~np.append(later[1:] & (run[1:] == run[:-1]), False)[:len(later)])
        here = some[run[edge]]
        begin = np.concatenate([begin, starts[here] + at[edge] - place[string[here]]])
        length, of = np.concatenate([length, stop - edge + 1]), np.concatenate([of, source[here]])
        order = np.argsort(of, kind="stable")
        names, first = np.unique(of[order], return_index=True)
        begin, end = begin[order], (begin + length + passage - 1)[order]
        cut = list(zip(first, np.append(first[1:], len(of)), strict=True))
        return pa.table({"pool": names, "starts": pa.array([begin[a:b].tobytes() for a, b in cut], pa.binary()),
                         "ends": pa.array([end[a:b].tobytes() for a, b in cut], pa.binary())})

    return (pools.join(shared, "pool").mapInArrow(send, "pool long, bucket long, runs binary").groupBy("bucket")
            .applyInArrow(compare, "pool long, starts binary, ends binary"))


def remove_repeats(documents: DataFrame, passage: int = PASSAGE, anchor: int = ANCHOR, crowd: int = CROWD) -> DataFrame:
    """Every document without the bytes of passages that a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id``, ``spans`` (maximal removed stretches, as byte offsets ``start`` and ``end``) and
    ``kept``, the other bytes of the UTF-8 text in a row (which may cut a character). Passages are
    strings of ``passage`` bytes, looked for in the texts as given, and may overlap. Null texts are empty;
    texts shorter than a passage stay whole; rows without ``doc_id`` stay whole and take nothing from
    others; rows with the same ``doc_id`` take nothing from each other; other columns are ignored.

    An anchor found in more than ``crowd`` places (slices of about 2 MB that have it) is not used to
    bring runs together; the passages around it then meet by their own hash.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, rows = TaskContext.get().partitionId() << 32, 0, []
        for batch in text_slices(batches):
            more = pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            if rows and size + more > POOL_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([size]), pa.array([rows])], names=["pool", "size", "rows"])
                number, size, rows = number + 1, 0, []
            size += more
            rows.append(_packed(batch))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([size]), pa.array([rows])], names=["pool", "size", "rows"])

    # Every pool sends a row to every bucket. Both grow in number with the input, so a pool holds several slices.
    pools = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                   .mapInArrow(pack, "pool long, size long, rows array<binary>"))
    buckets = 16 + (pools.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
    pools = pools.select("pool", "rows")
    # Each step is written, so that what it shuffled can be deleted before the next one.
    shared = stored(_shared_anchors(pools, buckets, passage, anchor, crowd))
    repeats = (stored(_repeats(pools, shared, buckets, passage, anchor)).groupBy("pool")
               .agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool, starts, ends in zip(*(batch.column(n) for n in ("rows", "starts", "ends")), strict=True):
                starts, ends = (np.frombuffer(b"".join(places.as_py() or []), np.int64) for places in (starts, ends))
                base = 0
                for packed in pool.values:
                    rows, spans, kept = _unpacked(packed.as_py()), [], []
                    texts = [(t or "").encode() for t in rows["text"].to_pylist()]
                    sizes = np.array([0 if d is None else len(t) for d, t in zip(rows["doc_id"].to_pylist(), texts, strict=True)])
                    stop = base + sizes.sum()
                    depth = np.bincount(starts[(starts >= base) & (starts < stop)] - base, minlength=stop - base + 1)
                    depth -= np.bincount(ends[(ends > base) & (ends <= stop)] - base, minlength=stop - base + 1)
                    gone, at, base = np.cumsum(depth) > 0, 0, stop
                    for text, size in zip(texts, sizes.tolist(), strict=True):
                        own = gone[at:at + size]
                        edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                        spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                        cuts = [0, *edges, len(text)]
                        kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
                        at += size
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"].combine_chunks(), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         pa.array(kept, pa.binary())], names=["doc_id", "spans", "kept"])

    return (pools.join(repeats, "pool", "left")
            .mapInArrow(cut, "doc_id long, spans array<struct<start:long,end:long>>, kept binary"))


def repeated_passages(spark, root: str) -> DataFrame:
    """What ``remove_repeats`` takes from each document, and the SHA-256 of the bytes that stay."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(read_corpus(spark, root, "documents")).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
