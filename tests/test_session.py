"""A local session without any Spark settings can run jobs that write intermediate tables."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from aidledger.session import ensure_checkpoint_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
folder = ensure_checkpoint_dir(spark)
assert folder == ensure_checkpoint_dir(spark)
spark.range(5).write.parquet(folder + "/numbers")
assert spark.range(5).checkpoint().count() == spark.read.parquet(folder + "/numbers").count() == 5
print("done")
"""


def test_fresh_local_session(scratch):
    environment = {k: v for k, v in os.environ.items() if not k.startswith("SPARK")} | {"SPARK_CONF_DIR": scratch}
    run = subprocess.run([sys.executable, "-c", SCRIPT], env=environment, capture_output=True, text=True, timeout=120)
    assert run.stdout.strip() == "done", run.stderr[-2000:]
