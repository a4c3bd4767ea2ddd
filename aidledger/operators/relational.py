"""Relational building blocks: joins, set operations, reshaping, windows.

These wrap Spark's own operators with the conventions the accounting rules
need (named keys, zero-filled measures, keyed overrides). None of them
collects data to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def size_checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Used for dimensions that grow with the data (organisations, their
    coding). The check reads at most ``max_rows + 1`` rows. Above the bound the
    frame is returned unhinted, so the join becomes a shuffle join that adaptive
    execution can still split for skewed keys. Nothing is cached: a later job in
    the same session sees the tables as they are then.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


SMALL_TABLE_PARTITIONS = 4


def keep_small(df: DataFrame) -> DataFrame:
    """Checkpoint a small derived table that several branches of a job reuse.

    Used for tables whose size is fixed by the number of countries, donors
    and years (macro series, deflator panels, donor totals), never for the
    ledger. The table is written to the session's checkpoint folder, which
    cuts its lineage: later plans stay small, and a lost executor does not
    force the whole chain that built the table to run again.
    """
    # A few partitions are plenty for these tables and keep a cluster's large
    # shuffle-partition setting from writing thousands of tiny files.
    return df.repartition(SMALL_TABLE_PARTITIONS).checkpoint(eager=True)


def fixed_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose size does not grow with the data.

    Used for the country crosswalk, code lists, the deflator panel (countries
    x years) and one-row parameter frames.
    """
    return F.broadcast(df)


KEY_WORDS = 1 << 20


def split_by_possible_key(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be in ``keys`` (one column), and all others.

    A join with a large table of keys shuffles every row with all its columns, though few may have a
    match. Here each key sets one of 2**26 bits by its hash. Every task can hold those, however many keys
    there are, so rows are told apart where they are read and only the first part needs the join. It
    also has some rows whose key merely shares a bit; rows without a key are in the second part.
    """
    def place(column: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(column)
        return F.pmod(hashed, F.lit(KEY_WORDS)), F.shiftrightunsigned(hashed, 58).cast("int")

    word, bit = place(keys.columns[0])
    bits = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bits = bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word, bit = place(key)
    marked = df.join(F.broadcast(bits), word == F.col("_word"), "left")
    possible = F.col(key).isNotNull() & (F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1)
    return marked.filter(possible).select(*df.columns), marked.filter(~possible).select(*df.columns)


def override_by_key(base: DataFrame, patch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``patch`` replace the rows of ``base`` with the same key."""
    return base.join(patch.select(*keys).distinct(), list(keys), "left_anti").unionByName(
        patch, allowMissingColumns=True)


def combine_components(frames: Sequence[DataFrame], on: Sequence[str],
                       fill: Iterable[str] = ()) -> DataFrame:
    """Chained full outer joins on ``on``; key columns coalesce; ``fill`` -> 0."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(on), "full")
    fill = list(fill)
    if fill:
        out = out.fillna(0.0, subset=fill)
    return out


def drop_aggregate_rows(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Remove embedded total rows whose label contains any of ``patterns``."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(F.col(column).contains(p), F.lit(False))
    return df.filter(~cond)


def unpivot_columns(df: DataFrame, ids: Sequence[str], pattern: str, name: str,
                    value: str, to_int: bool = True) -> DataFrame:
    """Wide -> long over the columns whose name matches ``pattern``.

    The first group of ``pattern`` becomes the ``name`` column (an int when
    ``to_int``). Missing cells are kept as null values.
    """
    rx = re.compile(pattern)
    cols = [c for c in df.columns if rx.fullmatch(c)]
    pairs = [
        F.struct(F.lit(int(rx.fullmatch(c).group(1)) if to_int else rx.fullmatch(c).group(1)).alias(name),
                 F.col(c).alias(value))
        for c in cols
    ]
    return df.select(*ids, F.inline(F.array(*pairs)))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under an explicit order.

    Written as ``row_number() == 1`` over a window partitioned by the keys.
    Spark plans this with a partial group limit before the shuffle, so each
    map task sends at most one row per key (a key holding a large share of
    the rows never reaches one task whole), and columns the caller never
    uses are pruned from the scan.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).filter(F.col("_first_rank") == 1).drop(
        "_first_rank")


def carry_forward(df: DataFrame, year_col: str, from_year: Column | int, to_year: Column | int) -> DataFrame:
    """Copies of the rows of ``from_year`` for every year after it up to ``to_year``."""
    src = df.filter(F.col(year_col) == from_year)
    lo = F.lit(from_year) if isinstance(from_year, int) else from_year
    hi = F.lit(to_year) if isinstance(to_year, int) else to_year
    years = F.when(hi > lo, F.sequence(lo + 1, hi)).otherwise(F.array().cast("array<int>"))
    return src.withColumn(year_col, F.explode(years))


def pivot_years(df: DataFrame, dims: Sequence[str], years: Sequence[int], value: str = "value",
                year_col: str = "year", fill: float | None = 0.0, prefix: str = "") -> DataFrame:
    """Observations -> one row per series and one column per listed year, named ``prefix`` and year.

    Several values of one cell are added, absent cells get ``fill``. All columns come from
    one aggregation, without a pass to find the distinct years.
    """
    def cell(year: int) -> Column:
        total = F.sum(F.when(F.col(year_col) == year, F.col(value)))
        return (total if fill is None else F.coalesce(total, F.lit(fill))).alias(f"{prefix}{year}")

    return df.groupBy(*dims).agg(*[cell(y) for y in years])
