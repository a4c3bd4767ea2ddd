"""Command line: run one job over a folder of landed tables and write its result.

    python -m aidledger <job> --root <tables folder> --out <output folder>

Reports are written as CSV with a header; the curated ledger one Parquet
partition per year; caseloads one Parquet partition per plan year; the
donor job writes both its component and its published (summed) table.
Outputs go to a new folder (the command fails rather than replace existing
files), except the ledger, whose year partitions are replaced one by one.
On a cluster, submit it with ``spark-submit`` and set ``spark.checkpoint.dir``
to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from aidledger import jobs
from aidledger.operators.needs import plan_caseloads as caseloads_with_year
from aidledger.plans import totals
from aidledger.plans.context import Context
from aidledger.session import CORE_CONF, ensure_checkpoint_dir
from aidledger.sources.sinks import write_csv, write_year_partitions
from aidledger.sources.tables import read_table

CSV_REPORTS = {
    "funding_by_recipient", "funding_by_channel", "funding_by_sector", "build_exchange_rates",
    "recipient_assistance", "annual_assistance", "donor_assistance", "government_assistance",
}


def write_result(spark: SparkSession, job: str, root: str, out: str) -> None:
    if job == "curate_flows":
        write_year_partitions(jobs.curate_flows(spark, root), out)
    elif job == "plan_caseloads":
        caseloads_with_year(read_table(spark, root, "plan_documents")).write.mode("errorifexists") \
            .partitionBy("plan_year").parquet(out)
    elif job == "build_deflators":
        jobs.build_deflators(spark, root).coalesce(1).write.mode("errorifexists").parquet(out)
    elif job == "donor_assistance":
        write_csv(jobs.donor_assistance(spark, root), f"{out}/components", single_file=True)
        write_csv(jobs.donor_assistance_summed(spark, root), f"{out}/summed", single_file=True)
    elif job == "government_assistance":
        context = Context(spark, root)  # shared, so that the ledger is curated once for all three reports
        write_csv(totals.government_components(context), f"{out}/detailed", single_file=True)
        write_csv(totals.government_assistance(context), f"{out}/short", single_file=True)
        write_csv(totals.annual_assistance(context), f"{out}/annual", single_file=True)
    elif job in CSV_REPORTS:
        write_csv(getattr(jobs, job)(spark, root), out, single_file=True)
    else:
        getattr(jobs, job)(spark, root).write.mode("errorifexists").parquet(out)


def main() -> None:
    parser = argparse.ArgumentParser(prog="aidledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. curate_flows or government_assistance")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args()
    builder = SparkSession.builder.appName(f"aidledger-{args.job}").config("spark.ui.enabled", "false")
    for key, value in CORE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    write_result(spark, args.job, args.root, args.out)


if __name__ == "__main__":
    main()
