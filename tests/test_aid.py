"""Hand-worked cases of the donor, recipient and reconciliation rules."""

from __future__ import annotations

import pytest

from aidledger.operators import donors as dn
from aidledger.operators import reconcile as rc
from aidledger.operators import recipients as rp


def test_impute_multilateral_worked_example(spark):
    contrib = spark.createDataFrame([("D", 2020, 900, "A1", 40.0, 0.25), ("D", 2020, 901, "A2", 8.0, 1.0),
                                     ("D", 2020, 902, "A3", 5.0, None)],
                                    "donor string, year int, recipient_code bigint, recipient string, "
                                    "value double, ha_share double")
    got = dn.impute_multilateral(contrib).collect()
    assert got[0].dac2a_imputed == pytest.approx(18.0)


def test_impute_eu_and_donor_total(spark):
    shares = spark.createDataFrame([("D", 2020, 20.0, 90.0, 10.0, 0.2)],
                                   "donor string, year int, value double, _dac double, _non_dac double, share double")
    bilateral = spark.createDataFrame([("EU Institutions", 2020, 450.0), ("D", 2020, 200.0)],
                                      "donor string, year int, total_bilat double")
    imputed = spark.createDataFrame([("EU Institutions", 2020, 50.0), ("D", 2020, 18.0)],
                                    "donor string, year int, total_imha double")
    eu = dn.impute_eu(shares, bilateral, imputed)
    assert eu.collect()[0].eu_imha == pytest.approx(100.0)
    total = {r.donor: r for r in dn.donor_assistance(bilateral, imputed, eu).collect()}
    assert total["D"].total_iha == pytest.approx(318.0)
    assert total["EU Institutions"].eu_imha == 0.0


def test_core_funding_and_recipient_total(spark):
    cube = spark.createDataFrame(
        [("MUMS", 20001, 41127, "20", 700, 1, "R", 2015, 10.0),
         ("MUMS", 20001, 41127, "20", 700, 10100, "Developing Countries, Total", 2015, 200.0),
         ("MUMS", 20001, 41127, "10", 1000, 10100, "Developing Countries, Total", 2015, 50.0)],
        "cube string, donor_code bigint, channel_code bigint, flow_type string, sector_code bigint, "
        "recipient_code bigint, recipient string, year int, value double")
    core = rp.allocate_core_funding(cube)
    got = {r.recipient: r.ocha_value for r in core.collect()}
    assert got["R"] == pytest.approx(2.5) and got["Developing Countries, Total"] == pytest.approx(50.0)
    base = spark.createDataFrame([("R", 2015, 145.0)], "recipient string, year int, value double")
    pooled = spark.createDataFrame([("R", 2015, 2.5)], "recipient string, year int, cerf_value double")
    total = {r.recipient: r.total_iha for r in rp.recipient_assistance(base, pooled, core).collect()}
    assert total["R"] == pytest.approx(150.0)


@pytest.mark.parametrize("f,m,expected", [(130.0, 20.0, (130.0, 0.0, "FTS only")),
                                          (120.0, 20.0, (120.0, 20.0, "FTS bilat + DAC imputed")),
                                          (100.0, 20.0, (100.0, 20.0, "DAC only")),
                                          (90.0, -20.0, (90.0, 0.0, "FTS only"))])
def test_reconcile_outcomes(spark, f, m, expected):
    span = spark.createDataFrame([(2000, 2022)], "d_first int, d_last int")
    reported = spark.createDataFrame([("D", 2022, f, 0.0)], "donor string, year int, fts_oda_ha double, "
                                                             "fts_nonoda_ha double")
    eu_alloc = spark.createDataFrame([], "donor string, year int, fts_oda_imeu double, fts_nonoda_imeu double")
    assistance = spark.createDataFrame([("D", 2022, 100.0, m, 1.0, 101.0 + m)],
                                       "donor string, year int, total_bilat double, total_imha double, "
                                       "eu_imha double, total_iha double")
    code_lists = spark.createDataFrame([("donor", "1", "20001", "D")],
                                       "list_name string, code string, parent_code string, label string")
    r = rc.reconcile_latest_year(reported, eu_alloc, assistance, code_lists, span).collect()[0]
    assert (r.total_bilat, r.total_imha, r.prelim_source) == expected
