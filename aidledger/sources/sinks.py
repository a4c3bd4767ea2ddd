"""Sinks and year-partitioned stores.

Reports are written as CSV with a header. The curated ledger and other
yearly tables live in a Parquet store partitioned by ``year``: a refresh
rewrites only the chosen year partitions (Spark's dynamic partition
overwrite commits all new partitions at once at the end of the job, so a
failed job leaves every old partition as it was), and a read prunes to the
requested year folders and aligns columns that drift between years by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, compression: str | None = None, single_file: bool = False) -> None:
    """Write a report as CSV with a header (optionally compressed, e.g. ``gzip``).

    The folder must not exist yet: a report never replaces files it did not write.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists").option("header", True)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


# Every text comes back as it was written: quotes are doubled, so backslashes are plain characters,
# and line breaks may stand inside quotes.
EXACT_CSV = {"quoteAll": True, "escape": '"', "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
ROWS_PER_CSV = 500_000  # such files can't be split, so they are kept small


def write_yearly_csv(df: DataFrame, path: str, year_col: str, order: str) -> None:
    """One folder of CSV files per year, read back exactly with the options ``EXACT_CSV``.

    Rows are dealt by ranges of year and ``order``: a year with most of the rows is written by many tasks.
    """
    (df.repartitionByRange(year_col, order).write.mode("errorifexists").options(**EXACT_CSV).option("header", True)
     .option("maxRecordsPerFile", ROWS_PER_CSV).partitionBy(year_col).csv(path))


def write_year_partitions(df: DataFrame, root: str, year_col: str = "year") -> None:
    """Write one Parquet partition per year, replacing only the years present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(year_col).parquet(root))


def read_if_there(spark: SparkSession, *paths: str, base: str | None = None) -> DataFrame | None:
    """The Parquet files under ``paths``, or None where there are none yet.

    Any other failure to read them is raised: a store that can't be read is not an empty one.
    """
    reader = spark.read.option("mergeSchema", True)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored_years(spark: SparkSession, root: str, year_col: str = "year") -> DataFrame:
    """Distinct years stored under ``root`` (empty when the store does not exist yet).

    Only the partition column is selected, so no data pages are read.
    """
    store = read_if_there(spark, root)
    return spark.createDataFrame([], f"{year_col} int") if store is None else store.select(year_col).distinct()


def read_year_partitions(spark: SparkSession, root: str, years: Iterable[int], year_col: str = "year",
                         schema: str | None = None) -> DataFrame:
    """Rows of the requested year partitions, columns aligned by name.

    Only the requested year folders are listed and read (a path glob), and
    Parquet schema merging unions their columns, filling a column a year
    lacks with null. With no requested year stored, the result is empty.
    """
    ys = sorted({int(y) for y in years})
    base = root.rstrip("/")
    glob = f"{base}/{year_col}={{{','.join(str(y) for y in ys)}}}"
    found = read_if_there(spark, glob, base=base) if ys else None
    if found is not None:
        return found
    if schema is not None:
        return spark.createDataFrame([], schema)
    everything = read_if_there(spark, base, base=base)
    return spark.createDataFrame([], f"{year_col} int") if everything is None else everything.limit(0)


def refresh_partitions(incoming: DataFrame, root: str, years: Sequence[int],
                       update_years: Sequence[int] | None = None, year_col: str = "year") -> DataFrame:
    """Write requested years that are absent from the store or forced; leave all others alone.

    ``incoming`` is the full table (only the chosen years of it are
    computed and written). Returns one row per requested year with whether
    it was written and its row count after the job. Running it twice gives
    the same store; a rerun after a failure writes the years still missing.
    """
    spark = incoming.sparkSession
    requested = sorted({int(y) for y in years})
    forced = set(requested if update_years is None else (int(y) for y in update_years))
    present = {r[0] for r in stored_years(spark, root, year_col).collect()}
    chosen = [y for y in requested if y not in present or y in forced]
    if chosen:
        counts = Observation()
        rows = incoming.filter(F.col(year_col).isin(chosen))
        write_year_partitions(rows.observe(counts, *[F.count_if(F.col(year_col) == y).alias(str(y)) for y in chosen]),
                              root, year_col)
        # A chosen year without rows has no partition to replace its old one, so it gets an empty one.
        for year in (y for y in chosen if y in present and not counts.get[str(y)]):
            incoming.limit(0).drop(year_col).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{year_col}={year}")
    plan = spark.createDataFrame([(y, y in chosen) for y in requested], f"{year_col} int, written boolean")
    counts = (read_year_partitions(spark, root, requested, year_col)
              .groupBy(year_col).agg(F.count(F.lit(1)).alias("rows")))
    return (plan.join(counts, year_col, "left")
            .select(year_col, "written", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
            .orderBy(year_col))
