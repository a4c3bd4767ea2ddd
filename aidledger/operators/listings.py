"""Checks of raw flow listings before they are curated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.functions.columns import sum_or_zero
from aidledger.operators.relational import fixed_broadcast, size_checked_broadcast, split_by_possible_key

STATUSES = ("paid", "commitment", "pledge")


def _parts(text: str) -> Column:
    """The values of a ``;``-joined cell; a missing cell has one blank value."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), ";"), lambda part: F.trim(part))


def _unknown_sources(flows: DataFrame, organisations: DataFrame) -> DataFrame:
    """Source cells of which some value is no registered organisation; blank values are left to the caller."""
    cells = flows.select("source_org_id").distinct().select("source_org_id", F.explode(_parts("source_org_id")).alias("part"))
    known = organisations.select(F.col("org_id").cast("string").alias("part"))
    return cells.filter("part != ''").join(known, "part", "left_anti").select(F.col("source_org_id").alias("_unknown")).distinct()


def failing_listings(flows: DataFrame, organisations: DataFrame, countries: DataFrame, years: Sequence[int],
                     broadcast_row_limit: int) -> DataFrame:
    """Flow records that fail a check, each with its ``findings``.

    A record is a repeat if an earlier listing holds the same flow; ids are reduced to their first
    listing before the join, so a much repeated flow is never gathered in one task. Only records whose
    id may be a repeated one take part in it.
    """
    place = F.struct("query_year", "row_ordinal")
    repeated = (flows.filter("id is not null").groupBy(F.col("id").alias("_id"))
                .agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    maybe, once = split_by_possible_key(flows, "id", repeated.select("_id"))
    placed = maybe.join(repeated, F.col("id") == F.col("_id"), "left").unionByName(once, allowMissingColumns=True)
    unknown = size_checked_broadcast(_unknown_sources(flows, organisations), broadcast_row_limit)
    named = countries.select(F.col("name_fts").alias("_place")).distinct()
    usable = [str(y) for y in years]
    checks = {
        "amount_missing": F.col("amount_usd").isNull(),
        "amount_negative": F.col("amount_usd") < 0,
        "status_unknown": ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)),
        "payment_undated": (F.col("status") == "paid") & F.col("flow_date").isNull(),
        "year_unusable": F.exists(_parts("dest_usage_year"), lambda part: ~part.isin(*usable)),
        "source_unknown": F.col("_unknown").isNotNull() | F.array_contains(_parts("source_org_id"), ""),
        "destination_unplaced": F.col("_place").isNull() & ~F.coalesce(F.col("dest_location_name").contains(";"), F.lit(False)),
        "flow_repeated": place > F.col("_first"),
    }
    findings = F.array_compact(F.array(*[F.when(failed, name) for name, failed in checks.items()]))
    return (placed.join(unknown, F.col("source_org_id") == F.col("_unknown"), "left")
            .join(fixed_broadcast(named), F.col("dest_location_name") == F.col("_place"), "left")
            .withColumn("findings", findings).filter(F.size("findings") > 0)
            .drop("_id", "_first", "_unknown", "_place"))


def count_findings(failing: DataFrame) -> DataFrame:
    """Failing records and their money by listing year and finding."""
    return (failing.select("query_year", F.explode("findings").alias("finding"), "amount_usd")
            .groupBy("query_year", "finding")
            .agg(F.count(F.lit(1)).alias("rows"), sum_or_zero("amount_usd").alias("amount_usd")))
