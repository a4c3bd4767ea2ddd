"""The curated ledger kept current from a stream of flow records.

Records arrive in any order and batching, including late corrections that
land years after the year they were listed under. Of the rows that list a
flow on a shared boundary only one counts, so a new row can replace a
curated one of any earlier batch and year. All other rows stand on their own.

The ledger is partitioned by ``year``, by ``boundary_kind`` (``shared`` or
``single``) and by ``batch_id``. Next to it lies a small store of choices: for
each flow on a shared boundary what its chosen row is ordered by, and the years
that row went to. Each micro-batch

1. picks its best shared row per flow and drops those that an earlier choice beats;
2. curates the rows left and adds them to the years they belong to;
3. takes the rows of replaced choices out of the partitions that hold them;
4. stores its own choices.

No raw row is kept or read again, and of the ledger only the partitions with replaced
rows are. A batch that runs again after a failure overwrites its own partitions and
sees only the choices of earlier batches, so it gives the same ledger. After the stream
is drained the ledger equals a batch curation of all rows, whatever the arrival
order, batch sizes or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidledger.operators.flows import shared_flows, shared_order, unshared_flows
from aidledger.operators.relational import first_per_key
from aidledger.sources.sinks import read_if_there

PLACE = ("year", "boundary_kind", "batch_id")
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def _write_places(rows: DataFrame, ledger: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PLACE).parquet(ledger))


def _take_out(spark: SparkSession, replaced: DataFrame, ledger: str) -> None:
    """Rewrite the ledger partitions that hold rows of ``replaced`` (``id``, ``old_batch``, ``old_years``) without them."""
    places = replaced.select(F.explode("old_years").alias("year"), "old_batch").distinct().collect()
    if not places:
        return
    folders = [f"{ledger}/year={NO_YEAR if p.year is None else p.year}/boundary_kind=shared/batch_id={p.old_batch}"
               for p in places]
    held = spark.read.option("basePath", ledger).option("mergeSchema", True).parquet(*folders)
    gone = replaced.select(F.col("id").alias("_id"), "old_batch")
    kept = held.join(gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("batch_id") == F.col("old_batch")), "left_anti")
    # The rows are written elsewhere first: the files they come from are about to be replaced.
    kept = kept.checkpoint(eager=True)
    _write_places(kept, ledger)
    left = {(r.year, r.batch_id) for r in kept.select("year", "batch_id").distinct().collect()}
    for place, folder in zip(places, folders, strict=True):
        if (place.year, place.old_batch) not in left:
            kept.limit(0).drop(*PLACE).write.mode("overwrite").parquet(folder)


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, choices: str, ledger: str,
                 curate: Callable[[DataFrame], DataFrame]) -> None:
    """Bring one micro-batch into the ledger.

    ``curate`` turns raw rows into ledger rows with ``id`` and ``year``, each raw row by itself
    once the shared ones are chosen.
    """
    choices, ledger = choices.rstrip("/"), ledger.rstrip("/")
    best = (first_per_key(shared_flows(batch), ["id"], shared_order())
            .withColumn("_order", F.struct(*[c.alias(f"o{i}") for i, c in enumerate(shared_order())])))
    stored = read_if_there(spark, choices)
    earlier = None if stored is None else stored.filter(F.col("batch_id") < batch_id)
    if earlier is None:
        chosen = best.withColumn("_old", F.lit(None).cast("struct<old_batch:bigint,old_years:array<int>>"))
    else:
        same = F.col("_id").eqNullSafe(F.col("id"))
        known = (earlier.withColumnRenamed("id", "_id").join(best.select("id"), same, "left_semi").groupBy("_id")
                 .agg(F.min("order").alias("_least"),
                      F.min_by(F.struct(F.col("batch_id").cast("bigint").alias("old_batch"), F.col("years").alias("old_years")),
                               "order").alias("_old")))
        chosen = (best.join(known, same, "left").filter(F.col("_least").isNull() | (F.col("_order") < F.col("_least")))
                  .drop("_id", "_least"))
    chosen = chosen.checkpoint(eager=True)

    def placed(raw: DataFrame, kind: str) -> DataFrame:
        return curate(raw).withColumn("boundary_kind", F.lit(kind)).withColumn("batch_id", F.lit(batch_id))

    _write_places(placed(unshared_flows(batch), "single").unionByName(placed(chosen.drop("_order", "_old"), "shared")), ledger)
    _take_out(spark, chosen.filter("_old is not null").select("id", "_old.*"), ledger)
    written = read_if_there(spark, f"{ledger}/year=*/boundary_kind=shared/batch_id={batch_id}", base=ledger)
    made = chosen.select("id", F.col("_order").alias("order"))
    if written is None:
        made = made.withColumn("years", F.array().cast("array<int>"))
    else:
        # A row without a year has the year null, which collect_set would leave out.
        years = (written.select(F.col("id").alias("_id"), F.struct(F.col("year").cast("int").alias("year")).alias("y"))
                 .groupBy("_id").agg(F.collect_set("y").alias("y")))
        made = (made.join(years, F.col("_id").eqNullSafe(F.col("id")), "left")
                .select("id", "order", F.coalesce("y.year", F.array().cast("array<int>")).alias("years")))
    made.write.mode("overwrite").parquet(f"{choices}/batch_id={batch_id}")


def as_stream_source(path: str) -> str:
    """A glob that matches exactly ``path``, so a single landed file (not only a
    folder) can be read as a file stream; a folder matched this way is
    listed recursively as usual."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def start_ledger_stream(spark: SparkSession, source: str, schema: str, choices: str, ledger: str,
                        checkpoint: str, curate: Callable[[DataFrame], DataFrame],
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``ledger`` equal to the curation of all rows under ``source``.

    ``source`` is a folder (or glob) that landed Parquet files of flow
    records keep arriving in; see :func:`as_stream_source` for one file.
    ``choices`` and ``ledger`` are folders that only this stream writes to.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, batch_id, choices, ledger, curate)

    writer = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName("aidledger_ledger_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
