"""Hand-worked cases of the reports that set tables side by side, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from aidledger import jobs
from tests.test_flows import raw_rows


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landed_listings_come_back_exactly(spark, scratch):
    # Made-up text with everything that a CSV file could garble.
    odd = 'a,"b"\\ \r\n c\r d\n"'
    when = dt.datetime(2022, 3, 4, 5, 6, 7, 89)
    raw_rows(spark, [
        dict(id=1, query_year=2020, row_ordinal=1, description=odd, source_org_name="  é ", status="NULL",
             amount_usd=0.1 + 0.2, updated_at=when, report_details=[("A", None, "NULL", "Email"), None, ("B", "x", "", None)]),
        dict(id=2, query_year=2021, row_ordinal=2, description=None, source_org_name="\\", new_money=True,
             flow_date=dt.date(2021, 5, 6), report_details=[(None, None, "NULL", None)]),
        dict(id=None, query_year=None, row_ordinal=3, description='"'),
    ]).write.parquet(f"{scratch}/flow_records.parquet")
    landed = jobs.land_flow_listings(spark, scratch)
    assert "report_details" not in landed.columns
    first, second, third = sorted(landed.collect(), key=lambda r: r.row_ordinal)
    assert (first.description, first.source_org_name, first.status, first.amount_usd, first.updated_at, first.query_year) == (
        odd, "  é ", "", 0.1 + 0.2, when, 2020)
    assert (first.details_organization, first.details_reporter_type, first.details_source_type, first.details_channel) == (
        "A; ; B", "; ; x", "NULL; ; ", "Email; ; ")
    assert (second.description, second.source_org_name, second.new_money, second.flow_date, second.amount_usd) == (
        "", "\\", True, dt.date(2021, 5, 6), None)
    assert second.details_source_type == "" and second.details_channel == ""
    assert (third.id, third.query_year, third.description) == (None, None, '"')
