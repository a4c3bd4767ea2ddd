"""Humanitarian assistance by donor, from the official aid cubes.

A donor's assistance has three parts: what it gives directly (bilateral),
its imputed share of what multilateral agencies spend on humanitarian aid
(through its core contributions to them), and its imputed share of what EU
institutions spend. Years the detailed cubes do not cover yet are estimated
from advance figures, growth in UN contributions and a trend in the
concessional lender's humanitarian share.

The cubes hold a fixed number of donors, agencies and years, so the shares
and per-year scalars computed here are small; they are broadcast to the
contribution rows they weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.functions.columns import safe_divide
from aidledger.operators.relational import carry_forward, combine_components, fixed_broadcast

TOTAL_RECIPIENT_CODE = 10100
HUMANITARIAN_CODE = 216
GROSS_ODA_CODE = 240
DAC1_UN_CODE = 2101
DAC1_EU_CODE = 2102
DAC1_IDA_CODE = 2103
DAC1_WORLD_BANK_CODE = 547
COORDINATION_CHANNEL = 41127
DAC_TOTAL = "DAC Countries, Total"
NON_DAC_TOTAL = "Non-DAC Countries, Total"
EU_DONOR = "EU Institutions"


def cube_rows(cube: DataFrame, name: str) -> DataFrame:
    return cube.filter(F.col("cube") == name)


def codes(code_lists: DataFrame, list_name: str, parents: tuple[str, ...] | None = None) -> DataFrame:
    """Codes of one code list (as bigint ``code``) with their labels."""
    df = code_lists.filter(F.col("list_name") == list_name)
    if parents is not None:
        df = df.filter(F.col("parent_code").isin(list(parents)))
    return df.select(F.col("code").try_cast("bigint").alias("code"), "label").dropDuplicates(["code"])


def cube_metadata(cube: DataFrame) -> DataFrame:
    """Per cube: price base year of constant-price rows, first and last year with a value, row count."""
    has_value = F.col("value").isNotNull()
    return cube.groupBy("cube").agg(
        F.max(F.when(F.col("amount_type") == "D", F.col("price_base_year"))).alias("base_year"),
        F.min(F.when(has_value, F.col("year"))).alias("first_year"),
        F.max(F.when(has_value, F.col("year"))).alias("last_year"),
        F.count(F.lit(1)).alias("rows"),
    )


def cube_years(cube: DataFrame) -> DataFrame:
    """One row: last year with a value in DAC1, DAC2A and MUMS, and the last share year.

    The last share year is the last DAC2A year with rows at the all-recipient
    total, which is where agency shares come from.
    """
    has_value = F.col("value").isNotNull()

    def last(c: Column) -> Column:
        return F.max(F.when(c & has_value, F.col("year")))

    return cube.agg(
        last(F.col("cube") == "DAC1").alias("dac1_last"),
        last(F.col("cube") == "DAC2A").alias("dac2a_last"),
        last(F.col("cube") == "MUMS").alias("mums_last"),
        F.max(F.when((F.col("cube") == "DAC2A") & (F.col("recipient_code") == TOTAL_RECIPIENT_CODE),
                     F.col("year"))).alias("share_last"),
    )


def _deflator_by_name(donor_defl: DataFrame) -> DataFrame:
    return (donor_defl.filter(F.col("donor_name").isNotNull())
            .groupBy("donor_name", "year").agg(F.max("gdp_defl").alias("_own_defl")))


def _aggregate_deflator(donor_defl: DataFrame) -> DataFrame:
    return donor_defl.filter(F.col("iso") == "DAC").select(F.col("year").alias("_dac_year"),
                                                           F.col("gdp_defl").alias("_dac_defl"))


def advance_estimates(cube: DataFrame, donor_defl: DataFrame, years: DataFrame) -> DataFrame:
    """Preliminary humanitarian aid for the year after the last DAC2A year, in constant prices."""
    y = fixed_broadcast(years.select("dac1_last", "dac2a_last"))
    rows = (cube_rows(cube, "ADVANCE")
            .filter(F.coalesce(F.col("aid_type").contains("Humanitarian"), F.lit(False))
                    & ~F.coalesce(F.col("donor") == "Total DAC", F.lit(False)))
            .join(y, (F.col("year") == F.col("dac1_last")) & (F.col("dac1_last") > F.col("dac2a_last"))))
    own = fixed_broadcast(_deflator_by_name(donor_defl))
    dac = fixed_broadcast(_aggregate_deflator(donor_defl))
    out = (rows.join(own, (F.col("donor") == F.col("donor_name")) & (rows["year"] == own["year"]), "left")
           .drop(own["year"])
           .join(dac, F.col("year") == F.col("_dac_year"), "left"))
    return out.select("donor", "year", F.lit("Developing Countries, Total").alias("recipient"),
                      safe_divide("value", F.coalesce("_own_defl", "_dac_defl")).alias("value"))


def bilateral_aid(cube: DataFrame, code_lists: DataFrame, advance: DataFrame) -> DataFrame:
    """Humanitarian aid of country donors and EU institutions, plus advance estimates."""
    donors = codes(code_lists, "donor", ("20001", "20006")).select(F.col("label").alias("donor"))
    rows = (cube_rows(cube, "DAC2A")
            .filter((F.col("recipient_code") == TOTAL_RECIPIENT_CODE) & (F.col("aid_type") == "Humanitarian Aid")))
    listed = rows.join(fixed_broadcast(donors.distinct()), "donor", "left_semi")
    eu = rows.filter(F.col("donor") == EU_DONOR).join(fixed_broadcast(donors.distinct()), "donor", "left_anti")
    return (listed.unionByName(eu).select("donor", "year", F.col("value").alias("total_bilat"))
            .unionByName(advance.select("donor", "year", F.col("value").alias("total_bilat"))))


def humanitarian_share(cube: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Humanitarian over gross aid per DAC2A donor (agencies included) and year."""
    rows = cube_rows(cube, "DAC2A").filter(F.col("recipient_code") == TOTAL_RECIPIENT_CODE)
    ha = F.coalesce(F.sum(F.when(F.col("aid_type_code") == HUMANITARIAN_CODE, F.col("value"))), F.lit(0.0))
    gross = F.coalesce(F.sum(F.when(F.col("aid_type_code") == GROSS_ODA_CODE, F.col("value"))), F.lit(0.0))
    shares = rows.groupBy("donor_code", "year").agg(F.first("donor", ignorenulls=True).alias("donor"),
                                                    safe_divide(ha, gross).alias("ha_share"))
    override = fixed_broadcast(codes(code_lists, "share_override").select(F.col("code").alias("_ov")))
    return (shares.join(override, F.col("donor_code") == F.col("_ov"), "left")
            .select("donor_code", "donor", "year",
                    F.when(F.col("_ov").isNotNull(), F.lit(1.0)).otherwise(F.col("ha_share")).alias("ha_share")))


def core_contributions(cube: DataFrame, code_lists: DataFrame, shares: DataFrame) -> DataFrame:
    """Gross core contributions to the listed agencies, each with the agency's share."""
    agencies = fixed_broadcast(codes(code_lists, "agency", ("core",)).select(F.col("code").alias("recipient_code")))
    share = fixed_broadcast(shares.select(F.col("donor_code").alias("_agency"), F.col("year").alias("_sy"),
                                          "ha_share"))
    rows = (cube_rows(cube, "DAC2A").filter(F.col("aid_type_code") == GROSS_ODA_CODE)
            .join(agencies, "recipient_code", "left_semi"))
    return (rows.join(share, (F.col("recipient_code") == F.col("_agency")) & (F.col("year") == F.col("_sy")), "left")
            .select("donor", "year", "recipient_code", "recipient", "value", "ha_share"))


def _weighted(value: str, weight: str) -> Column:
    """Σ value × weight, products with a missing term skipped, 0 when none remain."""
    return F.coalesce(F.sum(F.col(value) * F.col(weight)), F.lit(0.0))


def impute_multilateral(contributions: DataFrame) -> DataFrame:
    """Per donor and year: Σ core contribution × agency humanitarian share."""
    return contributions.groupBy("donor", "year").agg(_weighted("value", "ha_share").alias("dac2a_imputed"))


def other_channel_contributions(cube: DataFrame, contributions: DataFrame, shares: DataFrame) -> DataFrame:
    """Core contributions through multilateral channels not covered by the listed agencies."""
    covered = fixed_broadcast(contributions.select(F.col("recipient").alias("channel")).distinct())
    share = (shares.groupBy(F.col("donor").alias("_ch"), F.col("year").alias("_sy"))
             .agg(F.max("ha_share").alias("_share")))
    rows = (cube_rows(cube, "MUMS")
            .filter((F.col("flow_type") == "10") & (F.col("sector_code") == 1000)
                    & (F.col("recipient_code") == TOTAL_RECIPIENT_CODE))
            .join(covered, "channel", "left_anti"))
    out = rows.join(fixed_broadcast(share), (F.col("channel") == F.col("_ch")) & (F.col("year") == F.col("_sy")),
                    "left")
    weight = F.when(F.col("channel_code") == COORDINATION_CHANNEL, F.lit(1.0)).otherwise(F.col("_share"))
    return out.select("donor", "year", "channel_code", "channel", "value", weight.alias("weight"))


def impute_other_channels(channel_rows: DataFrame) -> DataFrame:
    """Per donor and year: Σ core contribution × channel humanitarian share."""
    return channel_rows.groupBy("donor", "year").agg(_weighted("value", "weight").alias("mums_imputed"))


def _dac1_value(cube: DataFrame, code: int, name: str) -> DataFrame:
    return (cube_rows(cube, "DAC1").filter(F.col("aid_type_code") == code)
            .groupBy("donor", "year").agg(F.sum("value").alias(name)))


def _missing_years_bounds(years: DataFrame) -> DataFrame:
    """One row: first and last year of the estimation span, present only when it spans two or more years."""
    return (years.select(F.col("share_last").alias("m_first"), F.col("dac1_last").alias("m_last"))
            .filter(F.col("m_last") > F.col("m_first")))


def nowcast_un(cube: DataFrame, code_lists: DataFrame, contributions: DataFrame, channel_rows: DataFrame,
               years: DataFrame) -> DataFrame:
    """UN part of imputed aid one year past the last share year, grown with UN contributions."""
    m = fixed_broadcast(_missing_years_bounds(years))
    in_m = (F.col("year") >= F.col("m_first")) & (F.col("year") <= F.col("m_last"))
    prev_in_m = (F.col("year") - 1 >= F.col("m_first")) & (F.col("year") - 1 <= F.col("m_last"))

    un = _dac1_value(cube, DAC1_UN_CODE, "_un").join(m, in_m)
    growth = (un.alias("cur").join(un.alias("prev"), (F.col("cur.donor") == F.col("prev.donor"))
                                   & (F.col("cur.year") == F.col("prev.year") + 1))
              .select(F.col("cur.donor").alias("donor"), F.col("cur.year").alias("year"),
                      safe_divide(F.col("cur._un"), F.col("prev._un")).alias("growth")))

    dac2a_un = fixed_broadcast(codes(code_lists, "un_agency_dac2a").select(F.col("code").alias("recipient_code")))
    p1 = (contributions.join(dac2a_un, "recipient_code", "left_semi")
          .withColumn("year", F.col("year") + 1).join(m, prev_in_m)
          .groupBy("donor", "year").agg(_weighted("value", "ha_share").alias("_p1")))
    mums_un = fixed_broadcast(codes(code_lists, "un_agency_mums").select(F.col("code").alias("channel_code")))
    p2 = (channel_rows.join(mums_un, "channel_code", "left_semi")
          .withColumn("year", F.col("year") + 1).join(m, prev_in_m)
          .groupBy("donor", "year").agg(_weighted("value", "weight").alias("_p2")))
    out = combine_components([growth, p1, p2], ["donor", "year"])
    return out.select("donor", "year", (F.col("growth") * (F.col("_p1") + F.col("_p2"))).alias("un_nowcast"))


def nowcast_ida(cube: DataFrame, code_lists: DataFrame, shares: DataFrame, years: DataFrame,
                base_year: int) -> DataFrame:
    """Humanitarian part of World Bank contributions for years past the last share year."""
    m = fixed_broadcast(_missing_years_bounds(years))
    in_m = (F.col("year") >= F.col("m_first")) & (F.col("year") <= F.col("m_last"))
    wb = _dac1_value(cube, DAC1_WORLD_BANK_CODE, "_wb").join(m, in_m).drop("m_first", "m_last")
    ida = _dac1_value(cube, DAC1_IDA_CODE, "_ida").join(m, in_m).drop("m_first", "m_last")
    base = (ida.filter(F.col("year") == base_year).select("donor", "_ida")
            .join(wb.filter(F.col("year") == base_year).select("donor", F.col("_wb").alias("_wb_base")),
                  "donor", "full")
            .select("donor", safe_divide("_ida", "_wb_base").alias("_f")))
    ida_agency = fixed_broadcast(codes(code_lists, "ida").select(F.col("code").alias("donor_code")))
    trend = (shares.join(ida_agency, "donor_code", "left_semi")
             .agg(F.regr_slope("ha_share", F.col("year").cast("double")).alias("_slope"),
                  F.regr_intercept("ha_share", F.col("year").cast("double")).alias("_icpt")))
    rows = wb.filter(F.col("year") != base_year).join(base, "donor", "left").crossJoin(fixed_broadcast(trend))
    t = F.col("_slope") * F.col("year") + F.col("_icpt")
    return rows.select("donor", "year", (F.col("_wb") * F.col("_f") * t).alias("ida_nowcast"))


def extend_other_channels(imputed: DataFrame, donor_defl: DataFrame, years: DataFrame) -> DataFrame:
    """Carry the last MUMS year forward to the last DAC2A year and restate in constant prices.

    When MUMS already reaches the last DAC2A year the input is returned as it
    is; otherwise the last year's rows are repeated and every row is divided
    by the donor's deflator of the last MUMS year (the aggregate's of the
    row's own year where the donor has none).
    """
    y = fixed_broadcast(years.select("mums_last", "dac2a_last"))
    tagged = imputed.crossJoin(y)
    behind = F.col("mums_last") < F.col("dac2a_last")
    carried = carry_forward(tagged, "year", F.col("mums_last"), F.col("dac2a_last"))
    kept = tagged.filter(~behind | (F.col("year") <= F.col("mums_last")))
    allrows = kept.unionByName(carried)
    own = fixed_broadcast(_deflator_by_name(donor_defl).withColumnRenamed("year", "_own_year"))
    dac = fixed_broadcast(_aggregate_deflator(donor_defl))
    out = (allrows.join(own, (F.col("donor") == F.col("donor_name")) & (F.col("_own_year") == F.col("mums_last")),
                        "left")
           .join(dac, F.col("year") == F.col("_dac_year"), "left"))
    restated = safe_divide("mums_imputed", F.coalesce("_own_defl", "_dac_defl"))
    return out.select("donor", "year",
                      F.when(behind, restated).otherwise(F.col("mums_imputed")).alias("mums_imputed"))


def eu_contribution_shares(cube: DataFrame) -> DataFrame:
    """Per DAC1 EU-contribution row: the donor's share of all contributions to the EU that year."""
    rows = cube_rows(cube, "DAC1").filter(F.col("aid_type_code") == DAC1_EU_CODE).select("donor", "year", "value")
    totals = (rows.groupBy(F.col("year").alias("_ty"))
              .agg(F.max(F.when(F.col("donor") == DAC_TOTAL, F.col("value"))).alias("_dac"),
                   F.max(F.when(F.col("donor") == NON_DAC_TOTAL, F.col("value"))).alias("_non_dac")))
    return (rows.join(fixed_broadcast(totals), F.col("year") == F.col("_ty"), "left")
            .select("donor", "year", "value", "_dac", "_non_dac",
                    safe_divide("value", F.col("_dac") + F.col("_non_dac")).alias("share")))


def imputed_total(dac2a_imputed: DataFrame, nowcast_un_df: DataFrame, nowcast_ida_df: DataFrame,
                  mums: DataFrame) -> DataFrame:
    """total_imha per (donor, year): DAC2A imputations (with nowcasts) plus other channels."""
    nowcast = (nowcast_un_df.join(nowcast_ida_df, ["donor", "year"], "left")
               .select("donor", "year", (F.coalesce("un_nowcast", F.lit(0.0))
                                         + F.coalesce("ida_nowcast", F.lit(0.0))).alias("dac2a_imputed")))
    dac2a_part = dac2a_imputed.unionByName(nowcast)
    both = combine_components([dac2a_part, mums], ["donor", "year"], fill=["dac2a_imputed", "mums_imputed"])
    return both.select("donor", "year", (F.col("dac2a_imputed") + F.col("mums_imputed")).alias("total_imha"))


def impute_eu(shares: DataFrame, bilateral: DataFrame, imputed: DataFrame) -> DataFrame:
    """Each donor's share of the EU institutions' bilateral and imputed aid."""
    eu_total = (bilateral.filter(F.col("donor") == EU_DONOR).select(F.col("year").alias("_ey"), "total_bilat")
                .join(imputed.filter(F.col("donor") == EU_DONOR).select(F.col("year").alias("_ey"), "total_imha"),
                      "_ey")
                .select("_ey", (F.col("total_bilat") + F.col("total_imha")).alias("_eu_total")))
    return (shares.join(fixed_broadcast(eu_total), F.col("year") == F.col("_ey"), "left")
            .select("donor", "year", (F.col("share") * F.col("_eu_total")).alias("eu_imha")))


def donor_assistance(bilateral: DataFrame, imputed: DataFrame, eu: DataFrame) -> DataFrame:
    """Bilateral, imputed multilateral and imputed EU parts and their sum, per donor and year."""
    parts = combine_components([bilateral, imputed, eu], ["donor", "year"],
                               fill=["total_bilat", "total_imha", "eu_imha"])
    return parts.select("donor", "year", "total_bilat", "total_imha", "eu_imha",
                        (F.col("total_bilat") + F.col("total_imha") + F.col("eu_imha")).alias("total_iha"))
