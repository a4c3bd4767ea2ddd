"""The command line writes each government report with its own columns."""

from __future__ import annotations

from aidledger.__main__ import write_result
from tests.conftest import data_dir


def test_government_reports(spark, scratch):
    write_result(spark, "government_assistance", f"{data_dir()}/sf0.001", f"{scratch}/out")
    read = {name: spark.read.csv(f"{scratch}/out/{name}", header=True) for name in ("detailed", "short", "annual")}
    assert {"total_bilat", "total_imha", "eu_imha", "prelim_source"} <= set(read["detailed"].columns)
    assert read["short"].columns == ["donor", "year", "total_donor_ha", "iso3"]
    assert read["annual"].columns == ["year", "total_public_iha"] and read["annual"].count() > 0
