"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job needs: ANSI arithmetic with explicit try_* functions,
# UTC timestamps, adaptive execution with skew splitting for hot keys (one
# source organisation or destination country can hold a large share of the
# flows), shuffle partitions coalesced to about 128 MB after each exchange, and
# dynamic partition overwrite so that refreshing a year rewrites only that year.
CORE_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "aidledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``CORE_CONF``.

    On a cluster, pass ``master=None`` semantics through ``spark-submit`` and
    size ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(CORE_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in CORE_CONF.items():
        spark.conf.set(key, value)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``DataFrame.checkpoint`` and intermediate tables are written to.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``, which must be
    set. Only a local session without the setting gets a fresh private folder, which
    the Spark context keeps for later calls.
    """
    context = spark.sparkContext
    named, used = spark.conf.get("spark.checkpoint.dir", None), context.getCheckpointDir()
    if named:
        if used is None:
            context.setCheckpointDir(named)
        return named
    if used is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="aidledger-checkpoint-"))
    return context.getCheckpointDir()
