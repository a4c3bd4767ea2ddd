"""Hand-worked cases and laws of the flow-ledger rules, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aidledger.operators import flows as fl
from aidledger.sources.schemas import SCHEMAS

RAW = SCHEMAS["flow_records"]


def raw_rows(spark, rows):
    """Made-up flow records: every text column defaults to '' and the rest to null."""
    schema = spark.createDataFrame([], RAW).schema
    defaults = {f.name: ("" if f.dataType.simpleString() == "string" else None) for f in schema.fields}
    full = []
    for r in rows:
        d = dict(defaults)
        d.update(r)
        full.append(tuple(d[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_dedupe_prefers_first_incoming_then_internal(spark):
    df = raw_rows(spark, [
        dict(id=1, query_year=2020, row_ordinal=1, boundary="internal", on_boundary="shared"),
        dict(id=1, query_year=2021, row_ordinal=2, boundary="incoming", on_boundary="shared"),
        dict(id=1, query_year=2019, row_ordinal=3, boundary="incoming", on_boundary="shared"),
        dict(id=2, query_year=2020, row_ordinal=4, boundary="internal", on_boundary="shared"),
        dict(id=2, query_year=2020, row_ordinal=5, boundary="internal", on_boundary="shared"),
        dict(id=3, query_year=2020, row_ordinal=6, boundary="outgoing", on_boundary="shared"),
        dict(id=4, query_year=2020, row_ordinal=7, boundary="incoming", on_boundary="single"),
        dict(id=4, query_year=2021, row_ordinal=8, boundary="incoming", on_boundary=""),
        dict(id=5, query_year=2021, row_ordinal=9, boundary="outgoing", on_boundary="single"),
        # A repeated row (the same listing twice) off the shared boundary stays twice.
        dict(id=6, query_year=2021, row_ordinal=10, boundary="incoming", on_boundary="single"),
        dict(id=6, query_year=2021, row_ordinal=10, boundary="incoming", on_boundary="single"),
    ])
    got = sorted(r.row_ordinal for r in fl.dedupe_boundary_flows(df).collect())
    assert got == [3, 4, 7, 8, 10, 10]


def test_split_divides_amounts_and_conserves_them(spark):
    df = raw_rows(spark, [
        dict(id=1, row_ordinal=1, amount_usd=90.0, dest_usage_year="2019; 2020;2021"),
        dict(id=2, row_ordinal=2, amount_usd=10.0, dest_usage_year="2020"),
        dict(id=3, row_ordinal=3, amount_usd=None, dest_usage_year="2020; x"),
        dict(id=4, row_ordinal=4, amount_usd=8.0, dest_usage_year=""),
    ])
    out = fl.split_multi_year(df).select("row_ordinal", "year", "amount_usd", "multiyear").collect()
    by = {}
    for r in out:
        by.setdefault(r.row_ordinal, []).append(r)
    assert sorted(r.year for r in by[1]) == [2019, 2020, 2021]
    assert sum(r.amount_usd for r in by[1]) == pytest.approx(90.0)
    assert all(r.multiyear for r in by[1]) and not by[2][0].multiyear
    assert sorted((r.year is None, r.amount_usd) for r in by[3]) == [(False, None), (True, None)]
    assert by[4][0].year is None and by[4][0].amount_usd == 8.0


def test_mirror_cancels_internal_money_and_swaps_sides(spark):
    df = raw_rows(spark, [
        dict(id=1, row_ordinal=1, amount_usd=50.0, new_money=False, source_org_id="7", dest_org_id="8",
             source_location_id="12", dest_location_id="12", dest_usage_year="2020", dest_plan_name="P"),
        dict(id=2, row_ordinal=2, amount_usd=5.0, new_money=False, source_location_id="1", dest_location_id="2"),
        dict(id=3, row_ordinal=3, amount_usd=3.0, new_money=None, source_location_id="", dest_location_id=""),
    ])
    out = fl.mirror_internal_flows(df, negate=("amount_usd",)).collect()
    rows = {(r.row_ordinal, r.dummy): r for r in out}
    assert len(out) == 5
    assert rows[(1, False)].amount_usd + rows[(1, True)].amount_usd == 0
    m = rows[(1, True)]
    assert (m.source_org_id, m.dest_org_id) == ("8", "7")
    assert m.new_money_dest is True and m.dest_usage_year is None and m.dest_plan_name is None
    assert rows[(2, False)].new_money_dest is False
    assert rows[(3, False)].new_money_dest is True and (3, True) in rows


def test_classify_ngo_rules(spark):
    df = raw_rows(spark, [
        dict(row_ordinal=1, dest_org_type="NGO", dest_org_subtype="Affiliated National NGO"),
        dict(row_ordinal=2, dest_org_type="NGO", dest_org_subtype=""),
        dict(row_ordinal=3, dest_org_type="NGO", dest_org_subtype="International NGO; National NGO"),
        dict(row_ordinal=4, dest_org_type="NGO", dest_org_subtype="Local NGO; Local NGO"),
        dict(row_ordinal=5, dest_org_type="UN agency", dest_org_subtype="Local NGO"),
        dict(row_ordinal=6, dest_org_type="NGO", dest_org_subtype="Private organization/foundation/individual"),
    ]).withColumn("_dst_coded_ngo", F.lit(None).cast("string"))
    got = {r.row_ordinal: r.destination_ngotype for r in fl.classify_ngo(df).collect()}
    assert got == {1: "Internationally Affiliated National NGO", 2: "Undefined NGO", 3: "Other",
                   4: "Local NGO", 5: None, 6: "Private NGO"}


def test_deflate_falls_back_to_the_aggregate(spark):
    flows = spark.createDataFrame([(1, "FRA", 2020, 100.0), (2, "XXX", 2020, 100.0), (3, "FRA", 2021, 10.0)],
                                  "row_ordinal long, source_org_iso3 string, year int, amount_usd double")
    panel = spark.createDataFrame([("DAC", 2020, 0.8), ("FRA", 2021, 0.0), ("FRA", 2020, None)],
                                  "iso string, year int, gdp_defl double")
    got = {r.row_ordinal: r for r in fl.deflate_flows(flows, panel).collect()}
    assert got[1].amount_usd_defl == pytest.approx(125.0)
    assert got[2].amount_usd_defl == pytest.approx(125.0)
    assert got[2].amount_usd_defl_millions == pytest.approx(125.0 / 1e6)
    assert got[3].deflator == 0.0 and got[3].amount_usd_defl is None


def test_curation_without_broadcast_dimensions_is_the_same(spark):
    """Above the broadcast bound the organisation joins become shuffle joins; rows must not change."""
    from aidledger import jobs
    from aidledger.params import Params
    from tests.conftest import data_dir
    root = f"{data_dir()}/odd"
    cols = ["row_ordinal", "year", "dummy", "source_org_country", "destination_orgtype", "destination_ngotype",
            "amount_usd_defl"]
    small = jobs.curate_flows(spark, root).select(*cols)
    shuffled = jobs.curate_flows(spark, root, Params(broadcast_row_limit=0)).select(*cols)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)
