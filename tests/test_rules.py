"""Hand-worked cases of the classification, price and reconciliation rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from aidledger.operators import donors as dn
from aidledger.operators import flows as fl
from aidledger.operators import prices as pr
from aidledger.operators import reconcile as rc
from aidledger.operators import recipients as rp


def rows(frame, *columns):
    """The rows as tuples in a fixed order, numbers rounded."""
    found = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in frame.select(*columns).collect()]
    return sorted(found, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture
def donors(spark):
    return spark.createDataFrame([("donor", "1", "20001", "Norway"), ("donor", "918", "20001", "EU Institutions"),
                                  ("donor", "546", "20006", "Qatar")], "list_name string, code string, parent_code string, label string")


@pytest.fixture
def span(spark):
    return spark.createDataFrame([(2020, 2022)], "d_first int, d_last int")


def test_organisation_facts_come_from_the_first_entries(spark):
    orgs = spark.createDataFrame(
        [(1, [("Government",), ("Other",)], [(7, "Norway"), (8, "Chad")]), (2, [], []), (3, None, [(99, "Nowhere")])],
        "org_id long, categories array<struct<name:string>>, locations array<struct<id:long,name:string>>")
    countries = spark.createDataFrame([(7, "NOR"), (8, "TCD")], "location_id long, iso3 string")
    assert rows(fl.build_organisations(orgs, countries), "org_id", "org_type", "org_country", "org_iso3") == [
        (1, "Government", "Norway", "NOR"), (2, None, None, None), (3, None, "Nowhere", None)]


def test_destination_country(spark):
    flows = spark.createDataFrame([("Chad",), ("Chad; Mali",), ("",), ("Atlantis",)], "dest_location_name string")
    countries = spark.createDataFrame([("Chad", "TCD"), ("Mali", "MLI")], "name_fts string, iso3 string")
    found = {r.dest_location_name: r for r in fl.resolve_destination(flows, countries).collect()}
    assert {k: r.destination_org_iso3 for k, r in found.items()} == {"Chad": "TCD", "Chad; Mali": "MULTI", "": None, "Atlantis": None}
    assert found["Atlantis"].destination_org_country == "Atlantis" and ";" not in found["Chad; Mali"].destination_org_country


def test_source_country(spark):
    """Governments keep their country, EU institutions count for the EU, all others for the committee."""
    flows = spark.createDataFrame(
        [("1", "Government", None, "Norway", "NOR"), ("2", "NGO", "DAC governments", "Norway", "NOR"), ("3", "NGO", "", "Chad", "TCD"),
         ("4", None, "NDD", "Qatar", "QAT"), ("5", "Government", None, None, None), ("41", "Government", None, "Belgium", "BEL"),
         ("1; 2", None, None, None, None)],
        "source_org_id string, _reg_type string, _coded_type string, _reg_country string, _reg_iso3 string")
    assert rows(fl.attribute_source(flows, ["41", "42"]), "source_org_id", "source_org_country", "source_org_iso3") == [
        ("1", "Norway", "NOR"), ("1; 2", "Total DAC", "DAC"), ("2", "Norway", "NOR"), ("3", "Total DAC", "DAC"),
        ("4", "Total DAC", "DAC"), ("41", "European Commission", "EUI"), ("5", "Total DAC", "DAC")]


def test_organisation_types(spark):
    flows = spark.createDataFrame(
        [(1, "NGO", "", None, "UN agency", None), (2, "UN agency", None, "", "NGO", "Red Cross"), (3, "Government", "NDD", "yes", "", ""),
         (4, "Private organization/foundation", None, None, "NGO", "")],
        "id int, source_org_type string, _coded_type string, _coded_private string, dest_org_type string, _dst_coded_type string")
    assert rows(fl.classify_organisations(flows), "id", "source_orgtype", "destination_orgtype", "source_privatemoney") == [
        (1, "NGOs", "UN Multi", "no"), (2, "UN Multi", "Red Cross", "no"), (3, "NDD", "", "yes"),
        (4, "Private organization/foundation", "NGOs", "private")]


def test_delivery_channel(spark):
    flows = spark.createDataFrame([(1, "NGO", "Public sector"), (2, "NGO", ""), (3, "NGO; UN agency", None), (4, "Other", None)],
                                  "id int, dest_org_type string, _dst_coded_channel string")
    found = dict(rows(fl.assign_channel(flows, {"NGO": "NGOs and CSOs", "UN agency": "Multilateral"}), "id", "destination_deliverychannel"))
    assert found[1] == "Public sector" and found[2] == "NGOs and CSOs" and found[3] not in ("NGOs and CSOs", "Multilateral")


def test_clusters(spark):
    """The map decides on the raw text in any case, then the reported cluster; several are one label."""
    mapping = fl.cluster_mapping(spark.createDataFrame(
        [("cluster_map", "WASH", "Water"), ("cluster_map", "WASH", "Water"), ("other", "FOOD", "No")], "list_name string, code string, label string"))
    flows = spark.createDataFrame([(1, "Wash", "Health"), (2, "food", "Food Security"), (3, "a", "A; B"), (4, "x; y", ""), (5, "", "")],
                                  "id int, dest_cluster string, dest_global_cluster string")
    flows = flows.selectExpr("*", "'' AS source_cluster", "'' AS source_global_cluster")
    assert rows(fl.harmonise_clusters(flows, mapping), "id", "destination_globalcluster", "source_globalcluster") == [
        (1, "Water", "Unspecified"), (2, "Food Security", "Unspecified"), (3, "Multiple clusters specified", "Unspecified"),
        (4, "Multiple clusters specified", "Unspecified"), (5, "Unspecified", "Unspecified")]


def test_flags(spark):
    flows = spark.createDataFrame(
        [(1, "Government", "TCD", "TCD", "5", "5", "Covid-19 plan", None), (2, "NGO", "TCD", "TCD", "5", "6", None, "COVID"),
         (3, "Government", "NOR", None, "5", "", "co", "vid"), (4, "Government", None, None, "", "7", None, None)],
        "id int, source_org_type string, source_org_iso3 string, destination_org_iso3 string, source_location_id string, "
        "dest_location_id string, description string, dest_plan_name string")
    flagged = fl.flag_keyword(fl.flag_new_money(fl.flag_domestic(flows)), "covid", ["description", "dest_plan_name"])
    # Texts are joined before the search, so a keyword may run across two columns.
    assert rows(flagged, "id", "domestic_response", "new_to_country", "covid") == [
        (1, True, False, True), (2, False, True, True), (3, False, False, True), (4, False, True, False)]


def test_funding_reports(spark):
    ledger = spark.createDataFrame(
        [(2020, "Chad", "NGOs", "Local NGO", "paid", "p", "Health", 5.0), (2020, "Chad", "NGOs", "Local NGO", "paid", "", "Health", 2.0),
         (2020, "Chad", "NGOs", None, "commitment", "p", "Health; Water", None), (2019, "Mali", "NGOs", None, "paid", "p", "Water", -1.5)],
        "year int, destination_org_country string, destination_orgtype string, destination_ngotype string, status string, "
        "dest_plan_id string, dest_global_cluster string, amount_usd_defl double")
    assert [tuple(r) for r in fl.funding_by_recipient(ledger).collect()] == [
        (2019, "Mali", "paid", -1.5), (2020, "Chad", "commitment", 0.0), (2020, "Chad", "paid", 7.0)]
    assert [tuple(r) for r in fl.funding_by_channel(ledger).collect()] == [
        (2019, "NGOs", None, "paid", -1.5), (2020, "NGOs", "Local NGO", "paid", 7.0), (2020, "NGOs", None, "commitment", 0.0)]
    assert [tuple(r) for r in fl.funding_by_sector(ledger).collect()] == [
        (2019, "Water", "paid", -1.5), (2020, "Health", "paid", 5.0), (2020, "Multiple sectors specified", "commitment", 0.0)]


def test_deflators_from_gdp(spark):
    gdp = spark.createDataFrame([("NOR", 2020, 90.0, 100.0), ("DEU", 2020, 30.0, 20.0), ("TCD", 2020, 7.0, 1.0), ("NOR", 2021, 50.0, 50.0),
                                 ("DEU", 2022, 5.0, 0.0)], "iso string, year int, gdp_cur double, gdp_con double")
    assert rows(pr.implicit_deflator(gdp), "iso", "year", "gdp_defl") == [
        ("DEU", 2020, 1.5), ("DEU", 2022, None), ("NOR", 2020, 0.9), ("NOR", 2021, 1.0), ("TCD", 2020, 7.0)]
    official = spark.createDataFrame([("NOR", 2021, 1.0), ("DEU", 2021, 1.0), ("DAC", 2021, 1.0), (None, 2021, 1.0)],
                                     "iso string, year int, gdp_defl double")
    # Members only: (90 + 30) / (100 + 20); 2021 has an official value.
    assert rows(pr.composite_deflator(gdp, official), "iso", "year", "gdp_defl") == [("DAC", 2020, 1.0), ("DAC", 2022, None)]


def test_deflators_by_name(spark):
    panel = spark.createDataFrame([("KOR", 2020, 1.1), ("DAC", 2020, 1.2)], "iso string, year int, gdp_defl double")
    countries = spark.createDataFrame([("KOR", "Korea, Republic")], "iso3 string, name_oecd string")
    assert rows(pr.deflators_by_donor_name(panel, countries, {"Korea, Republic": "Korea"}), "donor_name", "gdp_defl") == [
        ("Korea", 1.1), (None, 1.2)]


def test_best_exchange_rate(spark):
    countries = spark.createDataFrame([("NOR", "NO", "Norway"), ("TCD", "TD", "Chad")], "iso3 string, iso2 string, name_oecd string")
    rates = spark.createDataFrame(
        [("OECD", "Norway", 2020, 9.0), ("WB", "NOR", 2020, 8.0), ("OECD", "Norway", 2019, 0.0), ("WB", "NOR", 2019, None), ("IMF", "NO", 2019, 7.0),
         ("WB", "TCD", 2020, 500.0), ("IMF", "TD", 2020, 501.0)], "source string, country_key string, year int, rate double")
    found = pr.build_exchange_rates(rates, countries).filter("rate is not null")
    assert rows(found, "iso3", "year", "rate") == [("NOR", 2019, 7.0), ("NOR", 2020, 9.0), ("TCD", 2020, 500.0)]


def test_paid_flows_move_to_their_payment_year(spark, span):
    day = dt.date(2022, 3, 1)
    flows = spark.createDataFrame(
        [(1, "paid", 2020, day, "NOR", False, 4e6, 9.0), (2, "commitment", 2020, day, "NOR", False, 4e6, 9.0), (3, "paid", 2020, day, "NOR", True, 4e6, 9.0),
         (4, "paid", 2020, dt.date(2023, 1, 1), "NOR", False, 4e6, 9.0), (5, "paid", 2020, None, "NOR", False, 4e6, 9.0),
         (6, "paid", 2020, day, "XXX", None, 4e6, 9.0)],
        "id int, status string, year int, flow_date date, source_org_iso3 string, dummy boolean, amount_usd double, amount_usd_defl double")
    deflators = spark.createDataFrame([("NOR", 2022, 2.0), ("NOR", 2020, 0.5)], "iso string, year int, gdp_defl double")
    flows = flows.withColumn("amount_usd_defl_millions", flows.amount_usd_defl / 1e6)
    assert rows(rc.restate_accounting_year(flows, deflators, span), "id", "year", "amount_usd_defl") == [
        (1, 2022, 2e6), (2, 2020, 8e6), (3, 2022, 9.0), (6, 2022, 9.0)]


def test_eligibility(spark):
    flows = spark.createDataFrame([(1, "TCD", "Chad", 2020), (2, "TCD", "Chad", 2021), (3, "MULTI", "Multiple", 2021), (4, None, "Global", 2021),
                                   (5, None, "", 2021), (6, None, "Atlantis", 2021)],
                                  "id int, destination_org_iso3 string, destination_org_country string, year int")
    listed = spark.createDataFrame([("TCD", 2020)], "iso3 string, year int")
    assert rows(rc.flag_eligibility(flows, listed), "id", "oda_eligible") == [
        (1, True), (2, False), (3, True), (4, True), (5, True), (6, False)]


@pytest.fixture
def money(spark):
    """New money by source, as the reconciliation reads it: USD, with mirror rows apart."""
    return spark.createDataFrame(
        [("Norway", "NOR", "DAC governments", 2022, False, True, 3e6), ("Norway", "NOR", "DAC governments", 2022, False, False, 1e6),
         ("Norway", "NOR", "DAC governments", 2022, True, True, 9e6), ("European Commission", "EUI", "EU institutions", 2022, False, True, 8e6),
         ("European Commission", "EUI", "EU institutions", 2022, False, False, 2e6), ("Qatar", "QAT", "NDD", 2022, False, True, 5e6),
         ("Qatar", "QAT", "NDD", 2022, False, False, None), ("Total DAC", "DAC", "NGOs", 2022, False, True, 7e6)],
        "source_org_country string, source_org_iso3 string, source_orgtype string, year int, dummy boolean, oda_eligible boolean, "
        "amount_usd_defl double")


def test_reported_flows_and_shared_eu_part(spark, money, donors, span):
    assert rows(rc.reported_donor_flows(money), "donor", "year", "fts_oda_ha", "fts_nonoda_ha") == [
        ("EU Institutions", 2022, 8.0, 2.0), ("Norway", 2022, 3.0, 1.0)]
    shares = spark.createDataFrame([("Norway", 2022, 0.25), ("Norway", 2021, 0.5), ("Norway", 2019, 0.5), ("Qatar", 2022, 0.1)],
                                   "donor string, year int, share double")
    shared = rc.allocate_eu_flows(shares, rc.reported_eu_flows(money), donors, span)
    assert rows(shared, "donor", "year", "fts_oda_imeu", "fts_nonoda_imeu") == [("Norway", 2021, None, None), ("Norway", 2022, 2.0, 0.5)]


@pytest.mark.parametrize(("official", "parts"), [(9.0, [("EU Institutions", 6.0), ("Norway", 4.0)]), (7.0, [("EU Institutions", 1.0), ("Norway", 2.0)])])
def test_source_of_the_eu_part(spark, official, parts):
    """All donors use the official part only where the EU's own official figure is above its reported one."""
    latest = spark.createDataFrame([("EU Institutions", 2022, 8.0, official, 6.0, 1.0), ("Norway", 2022, 1.0, 5.0, 4.0, 2.0)],
                                   "donor string, year int, f double, b double, eu_imha double, fts_oda_imeu double")
    assert rows(rc.choose_eu_source(latest), "donor", "eu_imha") == parts


def test_pooled_fund_payments_and_allocations(spark, span):
    pooled = spark.createDataFrame([("contribution", 2022, "Kingdom of Norway", 6e6), ("contribution", 2022, "Norway", 2e6),
                                    ("contribution", 2021, "Norway", 5e6), ("contribution", 2022, "Unknown", 1e6), ("allocation", 2022, "Tchad", 4e6),
                                    ("allocation", 2021, "Tchad", 4e6)], "kind string, year int, name string, amount_usd double")
    deflators = spark.createDataFrame([("Norway", 2022, 2.0)], "donor_name string, year int, gdp_defl double")
    paid = rc.pooled_contributions(pooled, deflators, span, {"Kingdom of Norway": "Norway"})
    assert rows(paid, "donor", "missing_cerf") == [("Norway", 4.0), ("Unknown", 0.0)]
    latest = spark.createDataFrame([("Norway", 2022, 1.5), ("Chile", 2022, 3.0)], "donor string, year int, total_imha double")
    assert rows(rc.add_pooled_contributions(latest, paid), "donor", "total_imha", "missing_cerf") == [("Chile", 3.0, 0.0), ("Norway", 5.5, 4.0)]
    panel = spark.createDataFrame([("DAC", 2022, 0.5), ("DAC", 2021, None), ("NOR", 2022, 9.0)], "iso string, year int, gdp_defl double")
    # A year whose deflator is missing has no constant-price allocations.
    assert rows(rp.pooled_fund_allocations(pooled, panel, (2021, 2022), {"Tchad": "Chad"}), "recipient", "year", "cerf_value") == [("Chad", 2022, 8.0)]


def test_totals_of_members_and_others(spark, money, donors, span):
    parts = "donor string, year int, total_bilat double, total_imha double, eu_imha double"
    assistance = spark.createDataFrame([("Norway", 2021, 10.0, 2.0, 1.0), ("Norway", 2022, 99.0, 99.0, 99.0), ("DAC, Total", 2021, 50.0, 5.0, 5.0)], parts)
    latest = spark.createDataFrame([("Norway", 2022, 20.0, "DAC only")], "donor string, year int, total_bilat double, prelim_source string")
    topped = spark.createDataFrame([("Norway", 3.0)], "donor string, total_imha double")
    chosen = spark.createDataFrame([("Norway", 4.0)], "donor string, eu_imha double")
    shared = spark.createDataFrame([("Norway", 2022, 0.5)], "donor string, year int, fts_nonoda_imeu double")
    members = rc.member_donor_totals(assistance, latest, topped, chosen, rc.reported_donor_flows(money), shared, donors, span)
    # 2022: 20 + 3 + 1 reported to other recipients, and 4 + 0.5 through the EU.
    assert rows(members.filter("donor = 'Norway'"), "year", "total_donor_ha", "total_donor_imeu") == [(2021, 12.0, 1.0), (2022, 24.0, 4.5)]
    shares = spark.createDataFrame([("Qatar", 2022, 0.1, 1.0, 4.0), ("Norway", 2022, 0.2, 1.0, 4.0)],
                                   "donor string, year int, share double, _non_dac double, _dac double")
    others = rc.other_donor_totals(money, shares, rc.reported_eu_flows(money), members, donors, span)
    # 5 reported, a tenth of the EU's 2 to other recipients, and 0.1 * 1/4 of the EU's own total of 2.
    assert rows(others, "donor", "year", "total_donor_ha") == [("Qatar", 2022, 5.25)]
    countries = spark.createDataFrame([("Norway", "NOR"), ("Qatar", "QAT")], "name_fts string, iso3 string")
    government = rc.government_assistance(members, others, countries, {"EU Institutions": "EUI"})
    assert rows(government, "donor", "year", "total_donor_ha", "iso3") == [
        ("EU Institutions", 2022, 2.0, "EUI"), ("Norway", 2021, 12.0, "NOR"), ("Norway", 2022, 24.0, "NOR"), ("Qatar", 2022, 5.25, "QAT")]
    assert rows(rc.annual_assistance(government), "year", "total_public_iha") == [(2021, 12.0), (2022, 31.25)]
