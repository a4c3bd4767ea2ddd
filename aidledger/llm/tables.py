"""Reading corpus tables, and intermediate tables in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aidledger.session import ensure_checkpoint_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs only the tasks it was running, and Spark knows the table's size when it plans
    the joins: it broadcasts a small one and shuffles a large one.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
