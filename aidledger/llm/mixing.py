"""Mixing sources to target weights with a limit on how often a text may repeat.

Everything here is DataFrame operations; only one row per source (and per source and
hash bucket) is ever sorted together, never the documents of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.tables import read_corpus, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 17
_BUCKET_BITS = 16


def count_words(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    space = r"[\x20\x09-\x0D]"
    word = r"[^\x20\x09-\x0D]+"
    marks = F.regexp_replace(F.regexp_replace(text, f"^{space}+", ""), f"{word}{space}*", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS, share: float = 1.0) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size``, ``target``.

    ``weights`` repeat over the sources in code-point order, null last. The budget, ``share``
    of all words, is split by weight; a source stops at ``max_epochs`` times its size and what
    it can't take goes to the others by weight. Sources sorted by the level at which they fill
    up show the final level at once: it is the one that leaves the next source unfilled.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nth = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = (sources
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(max_epochs))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    levelled = (weighed
                .withColumn("left", F.lit(share) * F.sum("source_size").over(everything)
                            - F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("left", F.coalesce("left", F.lit(share) * F.sum("source_size").over(everything)))
                .withColumn("level", F.col("left") / F.sum("weight").over(rest)))
    level = F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything)
    return levelled.select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("weight") * level, "limit")).alias("target"))


def _ticket(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                share: float = 1.0, seed: int = SEED) -> DataFrame:
    """How to reach each source's target: whole passes and the tickets that get one more.

    ``sized`` has ``doc_id``, ``source`` and ``size``. Every document draws a seeded ticket;
    one further copy goes to the tickets up to ``last_ticket``, the point where the source's
    taken words are nearest to the target. Running sums go by ticket range first and by ticket
    only inside a range, so a source holding most documents is spread over many tasks.
    """
    tickets = (sized.withColumn("ticket", _ticket(seed))
               .groupBy("source", "ticket").agg(F.sum("size").alias("size"))
               .withColumn("range", F.shiftright("ticket", 64 - _BUCKET_BITS)))
    ranges = stored(tickets.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    targets = stored(source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                                    weights, max_epochs, share)
                     .withColumn("passes", F.when(F.col("source_size") > 0,
                                                  F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                     .withColumn("part", F.col("target") - F.col("passes") * F.col("source_size")))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    same = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    cut = stored(same.select("r.source", "range", "range_size", "part")
                 .withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
                 .filter((F.col("before") < F.col("part"))
                         & (F.col("before") + F.col("range_size") >= F.col("part"))))
    within = Window.partitionBy("r.source").orderBy("ticket").rowsBetween(Window.unboundedPreceding, -1)
    last = (tickets.alias("r")
            .join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))
                  & (F.col("r.range") == F.col("c.range")))
            .withColumn("taken", F.col("before") + F.coalesce(F.sum("r.size").over(within), F.lit(0)))
            .withColumn("chosen", F.col("taken") + F.col("r.size") / 2 <= F.col("part"))
            .groupBy(F.col("r.source").alias("source"), F.col("c.range").alias("range"))
            .agg(F.max(F.when(F.col("chosen"), F.col("ticket"))).alias("ticket")))
    # Where no ticket of the range at the cut is taken, all lower ranges are.
    floor = F.shiftleft(F.col("range"), 64 - _BUCKET_BITS) - 1
    return stored(targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
                  .select("t.source", "source_size", "target", "passes",
                          F.when(F.col("range").isNotNull(), F.coalesce("ticket", floor)).alias("last_ticket")))


def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                share: float = 1.0, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document, and how many words that is.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words); other columns are ignored.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken``. Null sources are one source of their own; documents without words belong to
    the mix like any other but count nothing; rows with the same ``doc_id`` and source are
    taken equally often; an empty table gives an empty result. The same seed gives the same mix.
    """
    sized = sized.select("doc_id", "source", "size")
    plan = mixing_plan(sized, weights, max_epochs, share, seed)
    copies = F.col("passes") + F.when(_ticket(seed) <= F.col("last_ticket"), 1).otherwise(0)
    return (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "d.source", "size", "source_size", "target", copies.cast("int").alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, columns unchanged."""
    packed = documents.select(F.struct("*").alias("row"), "doc_id", "source")
    sizes = stored(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    seed = options.get("seed", SEED)
    plan = mixing_plan(sizes, **options)
    copies = F.col("passes") + F.when(_ticket(seed) <= F.col("last_ticket"), 1).otherwise(0)
    return (packed.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select("row.*"))


def mix_documents(spark, root: str) -> DataFrame:
    """Mix all documents: per document its size, its source's size and target, and the words taken."""
    documents = read_corpus(spark, root, "documents")
    sized = stored(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
