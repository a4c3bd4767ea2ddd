"""Hand-worked cases of the GDP and deflator rules, on small made-up series."""

from __future__ import annotations

import datetime as dt

import pytest

from aidledger.operators import prices as pr


def test_constant_price_gdp_worked_example(spark):
    rows = []
    gdp = [None, 100.0, 132.0, 174.24, None]
    growth = [None, None, 10.0, 10.0, None]
    for i, y in enumerate(range(2017, 2022)):
        rows.append(("AAA", "NGDPD", y, gdp[i]))
        rows.append(("AAA", "NGDP_RPCH", y, growth[i]))
    long = spark.createDataFrame(rows, "iso string, subject_code string, year int, value double")
    got = {r.year: r.gdp_con for r in pr.constant_price_gdp(long, 2019).collect()}
    assert got[2017] is None and got[2021] is None
    assert got[2018] == pytest.approx(120.0)
    assert got[2019] == pytest.approx(132.0)
    assert got[2020] == pytest.approx(145.2)


def test_extrapolation_uses_average_price_growth(spark):
    panel = spark.createDataFrame(
        [("AAA", 2000, None, "WEO"), ("AAA", 2001, 1 / 1.2, "WEO"), ("AAA", 2002, 1.0, "WEO"),
         ("AAA", 2003, 1.2, "WEO"), ("AAA", 2004, None, "WEO"), ("BBB", 2000, None, "WEO")],
        "iso string, year int, gdp_defl double, source string")
    # Current GDP grows 1.2x a year in two years, constant GDP is flat: r = 1.2.
    gdp = spark.createDataFrame([("AAA", 2000, 100.0, 50.0), ("AAA", 2002, 144.0, 50.0)],
                                "iso string, year int, gdp_cur double, gdp_con double")
    got = {(r.iso, r.year): r for r in pr.extrapolate_deflators(panel, gdp).collect()}
    assert got[("AAA", 2000)].gdp_defl == pytest.approx(0.694444, rel=1e-5)
    assert got[("AAA", 2004)].gdp_defl == pytest.approx(1.44)
    assert got[("AAA", 2004)].source == "WEO_est"
    assert got[("AAA", 2002)].source == "WEO"
    assert got[("BBB", 2000)].gdp_defl is None


def test_vintage_target_months():
    assert pr.vintage_target(dt.date(2024, 6, 15)) == dt.date(2024, 4, 1)
    assert pr.vintage_target(dt.date(2024, 11, 2)) == dt.date(2024, 10, 1)
    assert pr.vintage_target(dt.date(2024, 2, 2)) == dt.date(2023, 10, 1)


def test_select_vintage_falls_back_to_the_previous_release(spark):
    macro = spark.createDataFrame(
        [(dt.date(2023, 10, 10), "A"), (dt.date(2023, 10, 10), "B"), (dt.date(2024, 10, 8), "A")],
        "release_date date, iso string")
    got = pr.select_vintage(macro, dt.date(2024, 6, 15)).collect()
    assert [(r.release_date, r.rows) for r in got] == [(dt.date(2023, 10, 10), 2)]
    assert pr.select_vintage(macro, dt.date(2020, 1, 1)).count() == 0


def test_observed_base_year_deflator_is_one(spark):
    root = __import__("tests.conftest", fromlist=["data_dir"]).data_dir()
    from aidledger import jobs
    panel = jobs.build_deflators(spark, f"{root}/sf0.01")
    base = panel.filter("year = 2021 and source in ('WEO', 'OECD') and gdp_defl is not null").collect()
    assert base and all(r.gdp_defl == pytest.approx(1.0) for r in base)


def test_one_official_deflator_per_donor_and_year(spark):
    rows = [("DEFLATORS", "D", 2021, 100.0, 2021), ("DEFLATORS", "D", 2021, 100.0, 2021), ("DEFLATORS", "D", 2020, 90.0, 2021)]
    cube = spark.createDataFrame(rows, "cube string, donor string, year int, value double, price_base_year int")
    release = spark.createDataFrame([("DDD", "D")], "iso string, country string")
    got = pr.official_deflators(cube, release, 2021).collect()
    assert sorted((r.year, r.iso, r.gdp_defl) for r in got) == [(2020, "DDD", 0.9), (2021, "DDD", 1.0)]
