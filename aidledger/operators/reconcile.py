"""Reconciled government humanitarian assistance.

Two sources report what governments give: the official aid cubes (complete
but late, preliminary for the latest year) and the flow ledger (timely but
self-reported). For committee donors the official figures are used, except
that for the latest year the ledger's figure wins where it is larger. Money
given to recipients that are not eligible for official aid, which the cubes
leave out, is added from the ledger. Non-committee donors are counted from
the ledger plus their imputed share of EU spending.

The ledger is aggregated to donor x year before it meets anything else, so
the only shuffle of ledger rows is one partial-aggregated group-by; every
later step joins small donor tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.functions.columns import not_true, recode, safe_divide
from aidledger.operators.donors import EU_DONOR, codes, cube_rows
from aidledger.operators.relational import combine_components, drop_aggregate_rows, fixed_broadcast

EU_SOURCE_COUNTRY = "European Commission"
ELIGIBLE_DESTINATION_NAMES = ("Global", "", "Serbia and Montenegro (until 2006-2009)")


def years_of_interest(assistance: DataFrame) -> DataFrame:
    """One row (d_first, d_last): the year span of donor assistance without aggregate donors."""
    rows = drop_aggregate_rows(assistance, "donor", [", Total"])
    return rows.agg(F.min("year").alias("d_first"), F.max("year").alias("d_last"))


def restate_accounting_year(curated: DataFrame, deflators: DataFrame, span: DataFrame) -> DataFrame:
    """Paid flows move to their payment year; originals are deflated again at that year."""
    year = F.when(F.col("status") == "paid", F.year("flow_date")).otherwise(F.col("year"))
    rows = (curated.withColumn("year", year)
            .join(fixed_broadcast(span), (F.col("year") >= F.col("d_first")) & (F.col("year") <= F.col("d_last")))
            .drop("d_first", "d_last"))
    panel = fixed_broadcast(deflators.filter(F.col("gdp_defl").isNotNull())
                            .select(F.col("iso").alias("_r_iso"), F.col("year").alias("_r_year"),
                                    F.col("gdp_defl").alias("_r_defl")))
    out = rows.join(panel, (F.col("source_org_iso3") == F.col("_r_iso")) & (F.col("year") == F.col("_r_year")),
                    "left")
    redo = not_true(F.col("dummy")) & F.col("_r_defl").isNotNull()
    defl = safe_divide("amount_usd", "_r_defl")
    return (out.withColumn("amount_usd_defl", F.when(redo, defl).otherwise(F.col("amount_usd_defl")))
            .withColumn("amount_usd_defl_millions",
                        F.when(redo, defl / F.lit(1_000_000.0)).otherwise(F.col("amount_usd_defl_millions")))
            .drop("_r_iso", "_r_year", "_r_defl"))


def eligible_recipients(cube: DataFrame, countries: DataFrame, span: DataFrame, base_year: int) -> DataFrame:
    """(iso3, year) of recipients eligible for official aid in each year of the span but the last.

    The base year's list is also used for the year after it.
    """
    s = fixed_broadcast(span)
    names = (cube_rows(cube, "DAC2A").select("recipient", "year").distinct()
             .filter(not_true(F.col("recipient").contains(", Total") | F.col("recipient").contains(", regional")))
             .join(s, (F.col("year") >= F.col("d_first")) & (F.col("year") < F.col("d_last")))
             .select("recipient", "year"))
    iso = countries.select(F.col("name_oecd").alias("recipient"), "iso3")
    listed = names.join(fixed_broadcast(iso), "recipient").select("iso3", "year")
    carried = listed.filter(F.col("year") == base_year).withColumn("year", F.lit(base_year + 1))
    return listed.unionByName(carried).distinct()


def flag_eligibility(restated: DataFrame, eligible: DataFrame) -> DataFrame:
    """``oda_eligible``: destination on the year's list, or global, multiple or blank."""
    lst = fixed_broadcast(eligible.select(F.col("iso3").alias("_e_iso"), F.col("year").alias("_e_year"),
                                          F.lit(True).alias("_on_list")))
    out = restated.join(lst, (F.col("destination_org_iso3") == F.col("_e_iso"))
                        & (F.col("year") == F.col("_e_year")), "left")
    special = (F.coalesce(F.col("destination_org_iso3") == "MULTI", F.lit(False))
               | F.coalesce(F.col("destination_org_country").isin(list(ELIGIBLE_DESTINATION_NAMES)), F.lit(False)))
    return (out.withColumn("oda_eligible", F.coalesce(F.col("_on_list"), F.lit(False)) | special)
            .drop("_e_iso", "_e_year", "_on_list"))


def new_money(flagged: DataFrame, pooled_fund_name: str) -> DataFrame:
    """New, non-domestic money not sent to the pooled fund, summed by source country, type, year and eligibility.

    All reported parts of the totals come from this table, whose size depends on the number
    of countries and years, so the ledger behind it is curated once. Mirror rows stay apart.
    """
    rows = flagged.filter(not_true(F.col("domestic_response")) & F.coalesce(F.col("new_money"), F.lit(False))
                          & not_true(F.col("dest_org_name") == pooled_fund_name))
    return rows.groupBy("source_org_country", "source_org_iso3", "source_orgtype", "year", "dummy", "oda_eligible").agg(
        F.sum("amount_usd_defl").alias("amount_usd_defl"))


def _eligibility_sums(df: DataFrame, keys: list[str], oda: str, nonoda: str) -> DataFrame:
    amt = F.col("amount_usd_defl")
    return df.groupBy(*keys).agg(
        (F.coalesce(F.sum(F.when(F.col("oda_eligible"), amt)), F.lit(0.0)) / F.lit(1_000_000.0)).alias(oda),
        (F.coalesce(F.sum(F.when(~F.col("oda_eligible"), amt)), F.lit(0.0)) / F.lit(1_000_000.0)).alias(nonoda))


def reported_donor_flows(money: DataFrame) -> DataFrame:
    """New money of committee governments and EU institutions, USD millions, by eligibility."""
    rows = money.filter(
        (F.coalesce(F.col("source_orgtype") == "DAC governments", F.lit(False))
         | F.coalesce(F.col("source_org_iso3") == "EUI", F.lit(False)))
        & not_true(F.col("dummy")))
    rows = rows.withColumn("donor", recode("source_org_country", {EU_SOURCE_COUNTRY: EU_DONOR}))
    return _eligibility_sums(rows, ["donor", "year"], "fts_oda_ha", "fts_nonoda_ha")


def reported_eu_flows(money: DataFrame) -> DataFrame:
    """Per year: reported EU institution flows to eligible and other recipients, USD millions."""
    rows = money.filter(F.coalesce(F.col("source_org_country") == EU_SOURCE_COUNTRY, F.lit(False))
                        & not_true(F.col("dummy")))
    return _eligibility_sums(rows, ["year"], "eu_oda", "eu_nonoda").withColumnRenamed("year", "_eu_year")


def committee_donors(code_lists: DataFrame) -> DataFrame:
    return codes(code_lists, "donor", ("20001",)).select(F.col("label").alias("donor")).distinct()


def allocate_eu_flows(eu_shares: DataFrame, eu_flows: DataFrame, code_lists: DataFrame,
                      span: DataFrame) -> DataFrame:
    """Reported EU flows shared among committee donors by their EU contribution shares."""
    s = fixed_broadcast(span)
    rows = (eu_shares.join(fixed_broadcast(committee_donors(code_lists)), "donor", "left_semi")
            .join(s, (F.col("year") >= F.col("d_first")) & (F.col("year") <= F.col("d_last"))))
    out = rows.join(fixed_broadcast(eu_flows), F.col("year") == F.col("_eu_year"), "left")
    return out.select("donor", "year", (F.col("share") * F.col("eu_oda")).alias("fts_oda_imeu"),
                      (F.col("share") * F.col("eu_nonoda")).alias("fts_nonoda_imeu"))


def reconcile_latest_year(reported: DataFrame, eu_alloc: DataFrame, assistance: DataFrame,
                          code_lists: DataFrame, span: DataFrame) -> DataFrame:
    """Per donor in the latest year: reported or official bilateral and imputed aid.

    Keeps the inputs (f, b, m, official EU part, reported EU part) next to
    the outcome so that later steps can settle the EU part and top-ups.
    """
    last = fixed_broadcast(span.select(F.col("d_last")))
    at_last = F.col("year") == F.col("d_last")
    f = reported.crossJoin(last).filter(at_last).select("donor", F.col("fts_oda_ha").alias("f"))
    e = eu_alloc.crossJoin(last).filter(at_last).select("donor", "fts_oda_imeu")
    official = (assistance.join(fixed_broadcast(committee_donors(code_lists)), "donor", "left_semi")
                .crossJoin(last).filter(at_last)
                .select("donor", F.col("total_bilat").alias("b"), F.col("total_imha").alias("m"), "eu_imha"))
    both = combine_components([f, e, official], ["donor"], fill=["f", "fts_oda_imeu", "b", "m", "eu_imha"])
    fb, b, m = F.col("f"), F.col("b"), F.col("m")
    return both.crossJoin(last).select(
        "donor", F.col("d_last").alias("year"),
        F.when((fb > b + m) | (fb > b), fb).otherwise(b).alias("total_bilat"),
        F.when(fb > b + m, F.lit(0.0)).otherwise(m).alias("total_imha"),
        F.when(fb > b + m, F.lit("FTS only")).when(fb > b, F.lit("FTS bilat + DAC imputed"))
        .otherwise(F.lit("DAC only")).alias("prelim_source"),
        "f", "b", "m", "eu_imha", "fts_oda_imeu")


def choose_eu_source(reconciled: DataFrame) -> DataFrame:
    """EU part of every donor: official imputation when the EU itself ended 'DAC only' with b > f."""
    c = (reconciled.filter(F.col("donor") == EU_DONOR)
         .agg(F.coalesce(F.max(F.col("b") > F.col("f")), F.lit(False)).alias("_c")))
    return (reconciled.crossJoin(fixed_broadcast(c))
            .select("donor", "year",
                    F.when(F.col("_c"), F.col("eu_imha")).otherwise(F.col("fts_oda_imeu")).alias("eu_imha"),
                    "_c"))


def pooled_contributions(pooled: DataFrame, donor_defl: DataFrame, span: DataFrame,
                         renames: dict[str, str]) -> DataFrame:
    """Per donor: latest-year payments to the pooled fund in constant USD millions."""
    last = fixed_broadcast(span.select("d_last"))
    rows = (pooled.filter(F.col("kind") == "contribution").join(last, F.col("year") == F.col("d_last"))
            .withColumn("donor", recode("name", renames)))
    defl = fixed_broadcast(donor_defl.filter(F.col("donor_name").isNotNull())
                           .groupBy("donor_name", F.col("year").alias("_dy")).agg(F.max("gdp_defl").alias("_defl")))
    out = rows.join(defl, (F.col("donor") == F.col("donor_name")) & (F.col("year") == F.col("_dy")), "left")
    value = safe_divide(F.col("amount_usd") / F.lit(1_000_000.0), F.col("_defl"))
    return out.groupBy("donor").agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("missing_cerf"))


def add_pooled_contributions(reconciled: DataFrame, contributions: DataFrame) -> DataFrame:
    """total_imha of the latest year plus the donor's pooled fund payments."""
    out = reconciled.join(contributions, "donor", "left").withColumn(
        "missing_cerf", F.coalesce(F.col("missing_cerf"), F.lit(0.0)))
    return out.select("donor", "year", (F.col("total_imha") + F.col("missing_cerf")).alias("total_imha"),
                      "missing_cerf")


def member_donor_totals(assistance: DataFrame, reconciled: DataFrame, topped_up: DataFrame,
                        eu_choice: DataFrame, reported: DataFrame, eu_alloc: DataFrame,
                        code_lists: DataFrame, span: DataFrame) -> DataFrame:
    """Committee donors per year: official parts, the reconciled latest year, ineligible reported aid."""
    last = fixed_broadcast(span.select("d_last"))
    earlier = (drop_aggregate_rows(assistance, "donor", [", Total"]).crossJoin(last)
               .filter(F.col("year") < F.col("d_last"))
               .select("donor", "year", "total_bilat", "total_imha", "eu_imha",
                       F.lit(None).cast("string").alias("prelim_source")))
    latest = (reconciled.select("donor", "year", "total_bilat", "prelim_source")
              .join(topped_up.select("donor", "total_imha"), "donor", "left")
              .join(eu_choice.select("donor", "eu_imha"), "donor", "left")
              .select("donor", "year", "total_bilat", "total_imha", "eu_imha", "prelim_source"))
    parts = (earlier.unionByName(latest)
             .join(fixed_broadcast(committee_donors(code_lists)), "donor", "left_semi"))
    both = combine_components(
        [parts, reported.select("donor", "year", "fts_nonoda_ha"),
         eu_alloc.select("donor", "year", "fts_nonoda_imeu")],
        ["donor", "year"], fill=["total_bilat", "total_imha", "eu_imha", "fts_nonoda_ha", "fts_nonoda_imeu"])
    return both.select(
        "donor", "year", "total_bilat", "total_imha", "eu_imha", "prelim_source",
        (F.col("total_bilat") + F.col("total_imha") + F.col("fts_nonoda_ha")).alias("total_donor_ha"),
        (F.col("eu_imha") + F.col("fts_nonoda_imeu")).alias("total_donor_imeu"))


def other_donor_totals(money: DataFrame, eu_shares: DataFrame, eu_flows: DataFrame, members: DataFrame,
                       code_lists: DataFrame, span: DataFrame) -> DataFrame:
    """Non-committee donors: reported new money plus imputed EU shares."""
    ndd = (money.filter(F.coalesce(F.col("source_orgtype") == "NDD", F.lit(False)))
           .groupBy(F.col("source_org_country").alias("donor"), "year")
           .agg((F.coalesce(F.sum("amount_usd_defl"), F.lit(0.0)) / F.lit(1_000_000.0)).alias("fts_ndd")))
    s = fixed_broadcast(span)
    dac1 = eu_shares.join(s, (F.col("year") >= F.col("d_first")) & (F.col("year") <= F.col("d_last")))
    others = (dac1.join(fixed_broadcast(committee_donors(code_lists)), "donor", "left_anti")
              .filter(not_true(F.col("donor").contains(", Total"))))
    eu_total = members.filter(F.col("donor") == EU_DONOR).select(F.col("year").alias("_m_year"),
                                                                 F.col("total_donor_ha").alias("_eu_ha"))
    imputed = (others.join(fixed_broadcast(eu_flows), F.col("year") == F.col("_eu_year"), "left")
               .join(fixed_broadcast(eu_total), F.col("year") == F.col("_m_year"), "left")
               .select("donor", "year",
                       (F.col("share") * F.col("eu_nonoda")).alias("_a"),
                       (F.col("share") * safe_divide("_non_dac", "_dac") * F.col("_eu_ha")).alias("_b")))
    both = combine_components([ndd, imputed], ["donor", "year"], fill=["fts_ndd", "_a", "_b"])
    return both.select("donor", "year", (F.col("fts_ndd") + F.col("_a") + F.col("_b")).alias("total_donor_ha"))


def government_assistance(members: DataFrame, others: DataFrame, countries: DataFrame,
                          overrides: dict[str, str]) -> DataFrame:
    """One figure per government donor and year, with its country code, sorted by year and donor."""
    rows = (members.select("donor", "year", "total_donor_ha")
            .unionByName(others.select("donor", "year", "total_donor_ha")))
    rows = drop_aggregate_rows(rows, "donor", [", Total", "Total DAC"])
    iso = countries.groupBy(F.col("name_fts").alias("donor")).agg(F.min("iso3").alias("_iso"))
    out = rows.join(fixed_broadcast(iso), "donor", "left")
    ov = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
    return (out.select("donor", "year", "total_donor_ha",
                       F.coalesce(F.try_element_at(ov, F.col("donor")), F.col("_iso")).alias("iso3"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("donor")))


def annual_assistance(government: DataFrame) -> DataFrame:
    """Total public humanitarian assistance per year."""
    return (government.groupBy("year")
            .agg(F.coalesce(F.sum("total_donor_ha"), F.lit(0.0)).alias("total_public_iha"))
            .orderBy("year"))
