"""Hand-worked cases of the aid estimates, caseloads, risk scores and checks, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aidledger.operators import donors as dn
from aidledger.operators import listings, relational
from aidledger.operators import recipients as rp
from aidledger.sources.schemas import SCHEMAS
from tests.test_flows import raw_rows
from tests.test_rules import rows

TOTAL = {"recipient_code": 10100, "recipient": "Developing Countries, Total"}


@pytest.fixture
def cube(spark):
    """Makes aid figures: columns not given are null."""
    schema = spark.createDataFrame([], SCHEMAS["oecd_cube"]).schema

    def make(*given):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in given], schema)
    return make


def years(spark, **known):
    return spark.createDataFrame([tuple(known.values())], ", ".join(f"{name} int" for name in known))


def code_list(spark, *given):
    return spark.createDataFrame(list(given), SCHEMAS["code_lists"])


@pytest.fixture
def prices(spark):
    return spark.createDataFrame(
        [("NOR", "Norway", 2020, 2.0), ("NOR", "Norway", 2023, 1.25), ("DAC", None, 2019, 0.5), ("DAC", None, 2020, 1.0),
         ("DAC", None, 2021, 1.5), ("DAC", None, 2022, 3.0), ("DAC", None, 2023, 1.2)],
        "iso string, donor_name string, year int, gdp_defl double")


def test_advance_figures_fill_the_year_that_the_cube_lacks(spark, cube, prices):
    def figure(donor, kind, year, value):
        return {"cube": "ADVANCE", "donor": donor, "aid_type": kind, "year": year, "value": value}

    figures = cube(figure("Norway", "Humanitarian aid", 2023, 50.0), figure("Chile", "of which: Humanitarian", 2023, 6.0),
                   figure("Total DAC", "Humanitarian aid", 2023, 900.0), figure("Norway", "Debt relief", 2023, 8.0),
                   figure("Norway", "Humanitarian aid", 2022, 9.0))
    found = dn.advance_estimates(figures, prices, years(spark, dac1_last=2023, dac2a_last=2022))
    assert rows(found, "donor", "year", "recipient", "value") == [
        ("Chile", 2023, "Developing Countries, Total", 5.0), ("Norway", 2023, "Developing Countries, Total", 40.0)]
    assert dn.advance_estimates(figures, prices, years(spark, dac1_last=2023, dac2a_last=2023)).count() == 0


def test_bilateral_aid_of_countries_and_eu_institutions(spark, cube):
    def aid(donor, value, **other):
        return {"cube": "DAC2A", "donor": donor, "aid_type": "Humanitarian Aid", "year": 2021, "value": value} | TOTAL | other

    figures = cube(aid("Norway", 10.0), aid("Qatar", None), aid("EU Institutions", 7.0), aid("World Bank", 3.0),
                   aid("Norway", 99.0, recipient_code=55), aid("Norway", 99.0, aid_type="Gross aid"))
    donors = code_list(spark, ("donor", "1", "20001", "Norway"), ("donor", "2", "20006", "Qatar"), ("donor", "3", "20002", "World Bank"))
    advance = spark.createDataFrame([("Norway", 2022, 40.0)], "donor string, year int, value double")
    assert rows(dn.bilateral_aid(figures, donors, advance), "donor", "year", "total_bilat") == [
        ("EU Institutions", 2021, 7.0), ("Norway", 2021, 10.0), ("Norway", 2022, 40.0), ("Qatar", 2021, None)]


def test_humanitarian_share_of_agencies(spark, cube):
    def aid(code, kind, value):
        return {"cube": "DAC2A", "donor_code": code, "donor": f"agency {code}", "aid_type_code": kind, "year": 2021, "value": value} | TOTAL

    figures = cube(aid(7, 216, 4.0), aid(8, 240, 5.0), aid(9, 216, 3.0), aid(9, 240, 12.0), aid(10, 240, 6.0))
    shares = dn.humanitarian_share(figures, code_list(spark, ("share_override", "8", None, "Relief agency")))
    assert rows(shares, "donor_code", "ha_share") == [(10, 0.0), (7, None), (8, 1.0), (9, 0.25)]


def test_aid_through_other_channels(spark, cube):
    def core(donor, channel, code, value, **other):
        return {"cube": "MUMS", "donor": donor, "channel": channel, "channel_code": code, "flow_type": "10", "sector_code": 1000,
                "year": 2021, "value": value} | TOTAL | other

    figures = cube(core("D", "Fund", 1, 8.0), core("D", "Coordination", 41127, 3.0), core("D", "No share", 2, 100.0),
                   core("D", "Listed agency", 3, 50.0), core("D", "Fund", 1, 60.0, flow_type="20"), core("E", "No share", 2, 1.0))
    listed = spark.createDataFrame([("Listed agency",)], "recipient string")
    shares = spark.createDataFrame([("Fund", 2021, 0.5), ("Fund", 2020, 0.9)], "donor string, year int, ha_share double")
    found = dn.impute_other_channels(dn.other_channel_contributions(figures, listed, shares))
    assert rows(found, "donor", "year", "mums_imputed") == [("D", 2021, 7.0), ("E", 2021, 0.0)]


def test_un_part_grows_with_un_contributions(spark, cube):
    def paid(donor, year, value):
        return {"cube": "DAC1", "aid_type_code": 2101, "donor": donor, "year": year, "value": value}

    figures = cube(paid("D", 2021, 1.0), paid("D", 2022, 100.0), paid("D", 2023, 110.0), paid("E", 2023, 5.0))
    lists = code_list(spark, ("un_agency_dac2a", "900", None, "UN agency"), ("un_agency_mums", "41127", None, "Coordination"))
    core = spark.createDataFrame([("D", 2022, 900, 20.0, 0.5), ("D", 2022, 901, 100.0, 1.0), ("D", 2021, 900, 70.0, 1.0),
                                  ("E", 2022, 900, 4.0, 1.0)],
                                 "donor string, year int, recipient_code bigint, value double, ha_share double")
    channels = spark.createDataFrame([("D", 2022, 41127, 5.0, 1.0), ("D", 2022, 7, 5.0, 1.0)],
                                     "donor string, year int, channel_code bigint, value double, weight double")
    found = dn.nowcast_un(figures, lists, core, channels, years(spark, share_last=2022, dac1_last=2023))
    assert rows(found, "donor", "year", "un_nowcast") == [("D", 2023, 16.5), ("E", 2023, None)]
    assert dn.nowcast_un(figures, lists, core, channels, years(spark, share_last=2023, dac1_last=2023)).count() == 0


def test_world_bank_part_follows_the_share_line(spark, cube):
    def paid(donor, kind, year, value):
        return {"cube": "DAC1", "aid_type_code": kind, "donor": donor, "year": year, "value": value}

    figures = cube(paid("D", 547, 2021, 50.0), paid("D", 547, 2022, 60.0), paid("D", 547, 2023, 80.0), paid("D", 2103, 2021, 25.0),
                   paid("E", 547, 2022, 10.0))
    shares = spark.createDataFrame([(905, 2019, 0.1), (905, 2020, 0.2), (905, 2021, 0.3), (1, 2021, 0.9)],
                                   "donor_code bigint, year int, ha_share double")
    found = dn.nowcast_ida(figures, code_list(spark, ("ida", "905", None, "IDA")), shares,
                           years(spark, share_last=2021, dac1_last=2023), 2021)
    assert rows(found, "donor", "year", "ida_nowcast") == [("D", 2022, 12.0), ("D", 2023, 20.0), ("E", 2022, None)]


def test_last_channel_year_is_repeated_and_restated(spark, prices):
    imputed = spark.createDataFrame([("Norway", 2019, 10.0), ("Norway", 2020, 20.0), ("Chile", 2020, 6.0)],
                                    "donor string, year int, mums_imputed double")
    found = dn.extend_other_channels(imputed, prices, years(spark, mums_last=2020, dac2a_last=2022))
    assert rows(found, "donor", "year", "mums_imputed") == [
        ("Chile", 2020, 6.0), ("Chile", 2021, 4.0), ("Chile", 2022, 2.0),
        ("Norway", 2019, 5.0), ("Norway", 2020, 10.0), ("Norway", 2021, 10.0), ("Norway", 2022, 10.0)]
    same = dn.extend_other_channels(imputed, prices, years(spark, mums_last=2022, dac2a_last=2022))
    assert rows(same, "donor", "year", "mums_imputed") == rows(imputed, "donor", "year", "mums_imputed")


def test_recipient_aid_counts_refugee_agencies_with_multilaterals(spark, cube):
    def aid(donor, recipient, kind, value, year=2020):
        return {"cube": "DAC2A", "donor_code": donor, "recipient": recipient, "aid_type_code": kind, "year": year, "value": value}

    figures = cube(aid(20001, "R", 216, 10.0), aid(20002, "R", 216, 5.0), aid(967, "R", 240, 30.0), aid(967, "R", 216, 20.0),
                   aid(20001, "S", 216, 4.0), aid(967, "S", 240, 9.0), aid(967, "T", 240, 9.0), aid(20001, "R", 216, 1.0, 1999),
                   aid(20002, "U", 216, None))
    agencies = code_list(spark, ("share_override", "967", None, "UN Refugee Agency"), ("share_override", "20002", None, "Other"))
    assert rows(rp.recipient_base_aid(figures, agencies, (2020,)), "recipient", "year", "value") == [
        ("R", 2020, 25.0), ("S", 2020, 4.0), ("U", 2020, 0.0)]


def test_findings_of_raw_listings(spark):
    sound = dict(id=1, query_year=2020, row_ordinal=1, amount_usd=1.0, status="commitment", dest_usage_year="2020; 2021",
                 source_org_id="5", dest_location_name="Chad")
    flows = raw_rows(spark, [
        sound, sound | dict(row_ordinal=2, amount_usd=10.0), sound | dict(id=2, row_ordinal=3, amount_usd=-4.0, status="Paid"),
        sound | dict(id=3, row_ordinal=4, amount_usd=None, status="paid", dest_location_name="Chad; Mali"),
        sound | dict(id=4, row_ordinal=5, source_org_id="5; 6", dest_usage_year="2020; x", dest_location_name="Atlantis")])
    orgs = spark.createDataFrame([(5,)], "org_id long")
    places = spark.createDataFrame([("Chad",)], "name_fts string")
    found = listings.count_findings(listings.failing_listings(flows, orgs, places, range(2000, 2024), 1000))
    assert rows(found, "finding", "rows", "amount_usd") == [
        ("amount_missing", 1, 0.0), ("amount_negative", 1, -4.0), ("destination_unplaced", 1, 1.0), ("flow_repeated", 1, 10.0),
        ("payment_undated", 1, 0.0), ("source_unknown", 1, 1.0), ("status_unknown", 1, -4.0), ("year_unusable", 1, 1.0)]


def test_few_rows_need_a_join_with_many_keys(spark):
    flows = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("wide").alias("text"))
    keys = flows.filter("id % 10 = 3").select(F.col("id").alias("key"))
    possible, others = relational.split_by_possible_key(flows, "id", keys)
    assert possible.join(keys, possible.id == keys.key, "left_semi").count() == 5000
    assert possible.count() < 5100 and others.filter("id is null").count() == 1
    assert sorted(possible.unionByName(others).collect(), key=str) == sorted(flows.collect(), key=str)
