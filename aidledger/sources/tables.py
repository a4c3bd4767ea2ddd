"""Readers for the landed input tables.

Each table lives in ``<root>/<name>.parquet`` (a file or a folder of part
files). Tables are read with their declared schema; Catalyst then prunes the
columns a job does not touch and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidledger.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables under one root folder.

    ``Tables(spark, root).flow_records`` reads the table once per instance, so
    a job that uses a table in several branches shares a single scan node.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def read_landed_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", encoding: str = "UTF-8",
                    null_tokens: tuple[str, ...] = ("NULL", "n/a", "--"),
                    blank_text: tuple[str, ...] = (), **options) -> DataFrame:
    """Delimited text with a header, read with a declared schema.

    Placeholder text becomes null; the columns in ``blank_text`` (ledger text
    and id columns, where an empty field means "none") read missing as ``""``
    rather than null. ``options`` go to Spark's CSV reader. Multi-file reads align by position, so every file under
    ``path`` must share one header layout; read layouts separately and union
    them by name otherwise.
    """
    from aidledger.functions.columns import nullify_tokens

    df = (spark.read.schema(schema).option("header", True).option("sep", sep).option("encoding", encoding)
          .option("multiLine", encoding.upper().startswith("UTF-16")).options(**options).csv(path))
    df = nullify_tokens(df, null_tokens)
    if blank_text:
        df = df.fillna("", subset=list(blank_text))
    return df
