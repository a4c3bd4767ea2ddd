"""Prefix trie of conversations that begin with the head of another one.

A sequence of turns has a fingerprint ``(length, hash)`` with ``hash`` the sum of each turn's code times
``BASE`` to the power of its place, modulo ``PRIME``. Fingerprints of parts combine to that of
the whole: ``(n, a) + (m, b) = (n + m, a + BASE**n * b)``. Prefixes of rebuilt conversations
therefore come from those of the stored ones, whose texts are never put together anew, and one
long conversation can be summed up in parts on many machines.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from aidledger.llm.tables import read_corpus, stored

PRIME = (1 << 61) - 1
BASE = 1_234_567_890_123_457
MOST_SHARED = 5
FAMILY = 100
_NODE = ["depth", "hash"]


def _parts(turns: DataFrame) -> DataFrame:
    """Turns in order, with the fingerprint of those before and up to each within its task.

    The order runs over tasks by ranges of conversation and turn, so a long conversation has several parts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, at, total, power, length = TaskContext.get().partitionId(), None, 0, 0, 1, 0
        for batch in batches:
            rows = []
            for conv, code, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != last:
                    last, at, total, power, length = conv, 0, 0, 1, 0
                after = (total + code % PRIME * power) % PRIME
                rows.append((conv, part, at, code, size, total, after, length))
                at, total, power, length = at + 1, after, power * BASE % PRIME, length + size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    names = ["conv_id", "part", "at", "code", "size", "inner_before", "inner_after", "inner_size"]
    order = ["conv_id", "turn", "role", "text"]
    return (turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "code", "size")
            .mapInArrow(run, ", ".join(f"{n} long" for n in names)))


@F.arrow_udf(LongType())
def _moved(places: pa.Array, value: pa.Array) -> pa.Array:
    """``value`` as part of a fingerprint in which it begins ``places`` later (or earlier, if negative)."""
    return pa.array([v if not n else pow(BASE, n, PRIME) * v % PRIME
                     for n, v in zip(places.to_pylist(), value.to_pylist(), strict=True)], pa.int64())


def _modulo(value: Column) -> Column:
    return F.pmod(value, F.lit(PRIME)).cast("long")


def _rebuilt(parts: DataFrame, base: Column, head: Column) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included.

    ``depth``, ``hash`` and ``parent`` (the hash of the prefix without its last turn), the last turn's
    ``code`` and ``size``, the ``before`` characters in front of it, and whether the conversation ``ends`` there.
    """
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (parts.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.max_by("inner_after", "at").alias("sum"),
                                                  F.sum("size").alias("chars"))
             .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .withColumn("sum", _moved("start", "sum").cast("decimal(38,0)"))
             .withColumn("prior", _modulo(F.coalesce(F.sum("sum").over(before), F.lit(0))))
             .withColumn("prior_size", F.coalesce(F.sum("chars").over(before), F.lit(0))))
    spans = stored(spans.select("conv_id", "part", "n", "start", "prior", "prior_size"))

    def whole(inner: str) -> Column:
        return _modulo(F.col("prior") + _moved("start", inner))

    first = (parts.filter(F.col("at") < MOST_SHARED).join(spans, ["conv_id", "part"])
             .withColumn("place", F.col("start") + F.col("at")).filter(F.col("place") < MOST_SHARED)
             .select("conv_id", F.struct(
                 (F.col("place") + 1).alias("depth"), whole("inner_after").alias("hash"), whole("inner_before").alias("parent"),
                 "code", "size", (F.col("prior_size") + F.col("inner_size")).alias("before")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("first")))
    first = stored(first)
    turn = "struct<depth:long,hash:long,parent:long,code:long,size:long,before:long>"
    nothing = F.array().cast(f"array<{turn}>")

    def last(turns: str, count: str) -> Column:
        return F.when(F.col(count) > 0, F.get(turns, F.col(count) - 1))

    plan = (spans.groupBy("conv_id").agg(F.sum("n").alias("n")).withColumn("base", base)
            .withColumn("head", F.least(head, F.lit(MOST_SHARED)).cast("int"))
            .join(first.withColumnRenamed("first", "own"), "conv_id")
            .join(first.select(F.col("conv_id").alias("base"), F.col("first").alias("shared")), "base", "left")
            .withColumn("shared", F.slice(F.coalesce("shared", nothing), F.lit(1), F.col("head")))
            .withColumn("taken", F.size("shared")).withColumn("from", last("shared", "taken")).withColumn("left", last("own", "head"))
            .select("conv_id", "head", "taken", "shared",
                    (F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("turns"),
                    F.coalesce("from.hash", F.lit(0)).alias("from"), F.coalesce("left.hash", F.lit(0)).alias("left"),
                    (F.coalesce(F.col("from.before") + F.col("from.size"), F.lit(0))
                     - F.coalesce(F.col("left.before") + F.col("left.size"), F.lit(0))).alias("gained")))
    plan = stored(plan)

    def joined(inner: str) -> Column:
        own = _modulo(whole(inner) - F.col("left"))
        return _modulo(F.col("from") + _moved(F.col("taken") - F.col("head"), own))

    own = (parts.join(spans.join(plan.drop("shared"), "conv_id"), ["conv_id", "part"])
           .filter(F.col("start") + F.col("at") >= F.col("head"))
           .select("conv_id", "turns", (F.col("start") + F.col("at") - F.col("head") + F.col("taken") + 1).alias("depth"),
                   joined("inner_after").alias("hash"), joined("inner_before").alias("parent"), "code", "size",
                   (F.col("prior_size") + F.col("inner_size") + F.col("gained")).alias("before")))
    root = F.array(F.struct(*[F.lit(0).cast("long").alias(n) for n in ("depth", "hash", "parent", "code", "size", "before")]))
    head_turns = plan.select("conv_id", "turns", F.inline(F.concat(root, "shared")))
    return own.unionByName(head_turns).withColumn("ends", F.col("depth") == F.col("turns")).drop("turns")


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in blocks of neighbouring numbers first, and a node's blocks go through the hash in turn.
    """
    blocks = (ends.groupBy(*_NODE, F.shiftright("conv_id", 16).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            rows = []
            for depth, code, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (depth, code) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (depth, code), hashlib.sha256(ids.encode())
            yield table(rows)
        if node:
            yield table([(*node, digest.hexdigest())])

    def table(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    schema = pa.schema([("depth", pa.int64()), ("hash", pa.int64()), ("ends_sha256", pa.string())])
    return (blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids")
            .mapInArrow(run, "depth long, hash long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """The trie of all conversations, each rebuilt from the head of another one and its own later turns.

    ``base`` and ``head`` are expressions of ``conv_id``: the first ``head`` turns (``MOST_SHARED`` at most) come
    from conversation ``base`` (fewer if it is shorter, none if it is absent), the others are the conversation's own
    turns after its first ``head``. Returns one row per distinct prefix: ``conv_id`` (smallest conversation with it),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that need not be
    stored again below and at the node when prefixes are shared) and ``ends_sha256`` (of the conversations that end there).

    Turns are ordered by ``turn``, null first, then by role and text, so equal turns of one number and
    repeated rows have a fixed order. Null roles and texts are empty; rows without ``conv_id`` take no part;
    other columns are ignored; an empty table has no trie.

    Prefixes are grouped by fingerprint. The groups are right if all turns with one code are equal, and all
    members of a group have the same last turn and the same group before it; both are checked, and other
    codes are taken if they don't hold.
    """
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    for seed in itertools.count():
        coded = turns.withColumn("code", F.xxhash64(F.lit(seed), "role", "text")).withColumn("size", F.length("text").cast("long"))
        parts = stored(_parts(coded))
        members = stored(_rebuilt(parts, base, head))
        nodes = stored(members.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"),
            F.min_by("before", "conv_id").alias("before"),
            ((F.min("parent") != F.max("parent")) | (F.min("code") != F.max("code"))).alias("differs")))
        equal = coded.select("code", "role", "text").distinct().groupBy("code").count().filter("count > 1")
        if nodes.filter("differs").isEmpty() and equal.isEmpty():
            break
    children = (nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("hash"))
                .agg(F.count("*").alias("n_children")))
    nodes = stored(nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    # From the first node on of which a conversation is the smallest member, it is so at all later ones. The
    # characters before that are in a smaller conversation too: these are what sharing prefixes saves.
    leads = nodes.groupBy("conv_id").agg(F.min("before").alias("own_from"),
                                         F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    whole = members.filter("ends").select("conv_id", (F.col("before") + F.col("size")).alias("chars"))
    leads = whole.join(leads, "conv_id", "left").select(
        "conv_id", F.coalesce("own_from", "chars").alias("own_from"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = members.select("conv_id", *_NODE, "before").join(leads, "conv_id").groupBy(*_NODE).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("own_from") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, _NODE).join(_digests(members.filter("ends")), _NODE, "left").join(parents, ["depth", "parent"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def conversation_trie(spark, root: str) -> DataFrame:
    """Trie of all conversations; those of a hundred ids share up to five first turns with the first of them."""
    conv = F.col("conv_id")
    return prefix_trie(read_corpus(spark, root, "conversations"), conv - conv % FAMILY,
                       F.crc32(conv.cast("string").cast("binary")) % (MOST_SHARED + 1))
