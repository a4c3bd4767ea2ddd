"""Packing documents into token sequences whose mixture holds in every window.

Each source is a queue of documents. Windows are filled by deficit round-robin: in every
window a source may use its share of the tokens, and the fraction of a token it couldn't
use is carried to its next turn. Counted from the first window, what a queue has been
served before window ``w`` is therefore ``floor(w * window * share)``, a closed form, so
every task can place its own documents without waiting for the windows before them: only
token totals per task and source are exchanged, never the tokens.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.tables import read_corpus, stored
from aidledger.llm.words import text_slices

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 256 * SEQUENCE_TOKENS
SEPARATOR = 0
MAX_QUEUES = 4096
VOCABULARY = "byte_bpe_50k"
_SPECIAL = {"<|endoftext|>": 50256}
_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


@functools.lru_cache(maxsize=2)
def tokenizer(folder: str, name: str = VOCABULARY):
    """The byte-level vocabulary ``name``, read from its rank file (same ids as its JSON form)."""
    import base64

    import tiktoken

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=_SPECIAL)


def tokenize(documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and how many tokens of its source its task saw before it.

    ``ids`` is little-endian 16-bit, ended by the separator. Write the result before use:
    ``task`` and ``before`` describe the order in which it was written.
    """
    schema = "doc_id long, source string, task int, before long, tokens long, ids binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = functools.partial(tokenizer(folder).encode_to_numpy, allowed_special="all")
        task, seen = TaskContext.get().partitionId(), {}
        for batch in text_slices(batches):
            ids = [np.append(encode(text or ""), SEPARATOR).astype("<u2") for text in batch.column("text").to_pylist()]
            before = []
            for source, own in zip(batch.column("source").to_pylist(), ids, strict=True):
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + len(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source").cast(pa.string()),
                 pa.array([task] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                 pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "source", "task", "before", "tokens", "ids"])

    return documents.select("doc_id", "source", "text").mapInArrow(run, schema)


class Schedule:
    """What each queue has been served before each window, and where that lies in the packed stream."""

    def __init__(self, totals: list[int], shares: list[float], window: int = WINDOW_TOKENS):
        self.totals = np.array(totals, np.int64)
        self.rates = np.array(shares, np.float64) * window
        self.windows = int(np.ceil((self.totals / self.rates).max())) if len(totals) else 0

    def served(self, window: int) -> np.ndarray:
        """Tokens of each queue in all earlier windows."""
        if window >= self.windows:
            return self.totals
        return np.minimum(self.totals, np.floor(window * self.rates).astype(np.int64))

    @functools.lru_cache(maxsize=1 << 14)
    def layout(self, window: int) -> tuple[list[int], list[int], list[int]]:
        """Per queue: the positions served from and up to in this window, and where that begins in the stream."""
        first, last = self.served(window), self.served(window + 1)
        places = first.sum() + np.cumsum(last - first) - (last - first)
        return first.tolist(), last.tolist(), places.tolist()

    def pieces(self, queue: int, start: int, length: int,
               sequence: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int]]:
        """Cut a document at window and sequence ends: its token offset, length, sequence and offset there."""
        done, window = 0, max(0, int(start / self.rates[queue]) - 1)
        while done < length:
            first, last, places = self.layout(window)
            here = min(length - done, last[queue] - start - done)
            place = places[queue] + start + done - first[queue]
            while here > 0:
                size = min(here, sequence - place % sequence)
                yield done, size, place // sequence, place % sequence
                done, here, place = done + size, here - size, place + size
            window += 1


def pack_documents(documents: DataFrame, tokenizer_dir: str, weights: Mapping[str | None, float] | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Place every token of ``documents`` in sequences of ``sequence_tokens`` tokens.

    ``weights`` gives each source's share of a window; by default it is the source's share of
    all tokens, so the mixture stays the same from the first window to the last. A queue that
    runs out leaves its share to the others. Returns one row per piece of a document:
    ``doc_id``, ``source``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``ids`` (little-endian 32-bit). Sequences are full but for the very last, so padding is
    less than one sequence. A null or empty text is its separator alone; null sources share a
    queue; repeated rows are packed as often as they occur; an empty table gives no pieces.

    The schedule needs one total per queue. Beyond ``MAX_QUEUES`` sources, sources share
    queues by hash, which keeps that list bounded.
    """
    tokens = stored(tokenize(documents, tokenizer_dir))
    parts = stored(tokens.groupBy("source", "task").agg(F.sum("tokens").alias("tokens")))
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    if weights is None and parts.select("source").distinct().count() > MAX_QUEUES:
        name = F.pmod(F.xxhash64("source"), F.lit(MAX_QUEUES)).cast("string")
    parts = parts.withColumn("queue", name)
    queues = parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).orderBy("queue").collect()
    totals = [q.tokens for q in queues]
    given = {"" if k is None else f"={k}": v for k, v in (weights or {}).items()}
    wanted = [given.get(q.queue, 0.0) if weights else q.tokens for q in queues]
    least = min((x for x in wanted if x > 0), default=1.0)
    wanted = [x if x > 0 else least for x in wanted]
    schedule = Schedule(totals, [x / sum(wanted) for x in wanted], window_tokens)
    number = {q.queue: i for i, q in enumerate(queues)}
    earlier = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(parts.select("source", "task", "queue", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
                                 .alias("first")))
    placed = (tokens.alias("t").join(starts.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))
                                     & (F.col("t.task") == F.col("s.task")))
              .select("doc_id", "t.source", "queue", (F.col("first") + F.col("before")).alias("start"),
                      F.col("tokens").alias("doc_tokens"), "ids"))
    schema = ("doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
    types = [pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()]
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            rows = []
            for doc_id, source, queue, start, size, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wide = np.frombuffer(ids, "<u2").astype("<u4")
                rows += [(doc_id, source, a, n, size, sequence, offset, wide[a:a + n].tobytes())
                         for a, n, sequence, offset in schedule.pieces(number[queue], start, size, sequence_tokens)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return placed.mapInArrow(run, schema)


def pack_corpus(spark, root: str) -> DataFrame:
    """Pack all documents into sequences; one row per piece with a checksum of its token ids."""
    pieces = pack_documents(read_corpus(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
