"""Humanitarian assistance by recipient.

A recipient's assistance is what committee donors and multilaterals give it
(from the donor-by-recipient cube, plus the refugee agencies' spending that
the cube does not count as humanitarian), what the pooled emergency fund
allocates to it, and its share of the coordination office's core income.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidledger.functions.columns import recode, safe_divide
from aidledger.operators.donors import (
    COORDINATION_CHANNEL,
    GROSS_ODA_CODE,
    HUMANITARIAN_CODE,
    TOTAL_RECIPIENT_CODE,
    codes,
    cube_rows,
)
from aidledger.operators.relational import combine_components, fixed_broadcast

DAC_COUNTRIES_CODE = 20001
MULTILATERALS_CODE = 20002
REFUGEE_AGENCY_WORDS = ("Refugee", "Works")
TOTAL_RECIPIENT = "Developing Countries, Total"


def refugee_agencies(code_lists: DataFrame) -> DataFrame:
    """Codes of the agencies whose whole spending counts (labels with 'Refugee' or 'Works')."""
    lab = F.col("label")
    cond = F.lit(False)
    for w in REFUGEE_AGENCY_WORDS:
        cond = cond | F.coalesce(lab.contains(w), F.lit(False))
    return codes(code_lists, "share_override").filter(cond).select(F.col("code").alias("donor_code"))


def recipient_base_aid(cube: DataFrame, code_lists: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """Committee + multilateral humanitarian aid + refugee agencies' non-humanitarian spending.

    One conditional aggregation per (recipient, year); the refugee-agency
    term is a difference of sums (an absent row counts 0) and is added only
    where a multilateral row exists.
    """
    agencies = fixed_broadcast(refugee_agencies(code_lists).withColumn("_refugee", F.lit(True)))
    rows = (cube_rows(cube, "DAC2A").filter(F.col("year").isin(list(years)))
            .join(agencies, "donor_code", "left"))
    refugee = F.coalesce(F.col("_refugee"), F.lit(False))
    code = F.col("aid_type_code")
    is_d = (F.col("donor_code") == DAC_COUNTRIES_CODE) & (code == HUMANITARIAN_CODE)
    is_m = (F.col("donor_code") == MULTILATERALS_CODE) & (code == HUMANITARIAN_CODE)
    rel = rows.filter(is_d | is_m | (refugee & code.isin(HUMANITARIAN_CODE, GROSS_ODA_CODE)))
    agg = rel.groupBy("recipient", "year").agg(
        F.count(F.when(is_d, 1)).alias("_nd"),
        F.count(F.when(is_m, 1)).alias("_nm"),
        F.coalesce(F.sum(F.when(is_d, F.col("value"))), F.lit(0.0)).alias("_d"),
        F.coalesce(F.sum(F.when(is_m, F.col("value"))), F.lit(0.0)).alias("_m"),
        (F.coalesce(F.sum(F.when(refugee & (code == GROSS_ODA_CODE), F.col("value"))), F.lit(0.0))
         - F.coalesce(F.sum(F.when(refugee & (code == HUMANITARIAN_CODE), F.col("value"))), F.lit(0.0))
         ).alias("_u"),
    )
    value = F.col("_d") + F.when(F.col("_nm") > 0, F.col("_m") + F.col("_u")).otherwise(F.lit(0.0))
    return agg.filter((F.col("_nd") > 0) | (F.col("_nm") > 0)).select("recipient", "year", value.alias("value"))


def pooled_fund_allocations(pooled: DataFrame, deflators: DataFrame, years: tuple[int, ...],
                            renames: dict[str, str]) -> DataFrame:
    """Allocations by recipient and year in constant USD millions; years without the aggregate's deflator are left out."""
    dac = fixed_broadcast(deflators.filter((F.col("iso") == "DAC") & F.col("gdp_defl").isNotNull())
                          .select(F.col("year").alias("_dy"), F.col("gdp_defl").alias("_defl")))
    rows = pooled.filter((F.col("kind") == "allocation") & F.col("year").isin(list(years)))
    return (rows.join(dac, F.col("year") == F.col("_dy"), "inner")
            .select(recode("name", renames).alias("recipient"), "year",
                    safe_divide(F.col("amount_usd") / F.lit(1_000_000.0), F.col("_defl")).alias("cerf_value")))


def allocate_core_funding(cube: DataFrame) -> DataFrame:
    """Coordination office core income spread by each recipient's earmarked share."""
    rows = cube_rows(cube, "MUMS").filter((F.col("donor_code") == DAC_COUNTRIES_CODE)
                                          & (F.col("channel_code") == COORDINATION_CHANNEL))
    earmarked = rows.filter((F.col("flow_type") == "20") & (F.col("sector_code") == 700))
    by_year = Window.partitionBy("year")
    earmarked = earmarked.withColumn(
        "share", safe_divide(F.col("value"),
                             F.max(F.when(F.col("recipient") == TOTAL_RECIPIENT, F.col("value"))).over(by_year)))
    core = (rows.filter((F.col("flow_type") == "10") & (F.col("sector_code") == 1000)
                        & (F.col("recipient_code") == TOTAL_RECIPIENT_CODE))
            .groupBy(F.col("year").alias("_cy")).agg(F.sum("value").alias("_core")))
    return (earmarked.join(fixed_broadcast(core), F.col("year") == F.col("_cy"), "inner")
            .select("recipient", "year", (F.col("_core") * F.col("share")).alias("ocha_value")))


def recipient_assistance(base: DataFrame, pooled: DataFrame, core: DataFrame) -> DataFrame:
    """All components per (recipient, year), missing parts as 0."""
    parts = combine_components([base, pooled, core], ["recipient", "year"],
                               fill=["value", "cerf_value", "ocha_value"])
    return parts.select("recipient", "year",
                        (F.col("value") + F.col("cerf_value") + F.col("ocha_value")).alias("total_iha"))
