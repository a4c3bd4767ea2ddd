"""Round trips of the document scans and yearly stores through fresh folders."""

from __future__ import annotations

import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from aidledger.operators import flows as fl
from aidledger.sources.sinks import read_year_partitions, refresh_partitions, write_year_partitions
from aidledger.sources.tables import read_landed_csv
from aidledger.streaming.ledger import start_ledger_stream, upsert_batch
from tests.test_flows import RAW, raw_rows

ORG = "org_id bigint, org_name string, categories array<struct<name:string>>, " \
      "locations array<struct<id:bigint,name:string>>"


def _tiny_workbook(rows_first, rows_second) -> bytes:
    def sheet(rows):
        out = []
        for r, row in enumerate(rows, start=1):
            cells = "".join(
                f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str)
                else f'<c r="{chr(65 + c)}{r}"><v>{v}</v></c>'
                for c, v in enumerate(row) if v is not None)
            out.append(f'<row r="{r}">{cells}</row>')
        return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                + "".join(out) + "</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="Notes" sheetId="2" r:id="rId2"/><sheet name="Data" sheetId="1" r:id="rId1"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/></Relationships>')
        z.writestr("xl/worksheets/sheet2.xml", sheet(rows_first))
        z.writestr("xl/worksheets/sheet1.xml", sheet(rows_second))
    return buf.getvalue()


def _listing(root):
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            p = os.path.join(d, f)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, root)] = fh.read()
    return out


def test_refresh_writes_only_absent_or_forced_years(spark, scratch):
    store = f"{scratch}/store"
    first = spark.createDataFrame([(2019, 1), (2020, 2), (2020, 3)], "year int, v int")
    refresh_partitions(first, store, [2019, 2020]).collect()
    before = _listing(f"{store}/year=2019")
    second = spark.createDataFrame([(2019, 9), (2020, 4), (2021, 5)], "year int, v int")
    report = {r.year: (r.written, r.rows) for r in refresh_partitions(second, store, [2019, 2020, 2021],
                                                                      update_years=[2020]).collect()}
    assert report == {2019: (False, 1), 2020: (True, 1), 2021: (True, 1)}
    assert _listing(f"{store}/year=2019") == before
    again = {r.year: (r.written, r.rows) for r in refresh_partitions(second, store, [2019, 2020, 2021],
                                                                     update_years=[]).collect()}
    assert again == {2019: (False, 1), 2020: (False, 1), 2021: (False, 1)}


def test_read_aligns_drifting_columns(spark, scratch):
    store = f"{scratch}/store"
    write_year_partitions(spark.createDataFrame([(2019, 1, True)], "year int, v int, covid boolean"), store)
    write_year_partitions(spark.createDataFrame([(2020, 2)], "year int, v int"), store)
    write_year_partitions(spark.createDataFrame([(2021, 3, "x")], "year int, v int, other string"), store)
    out = read_year_partitions(spark, store, [2019, 2020])
    assert set(out.columns) == {"year", "v", "covid"}
    assert sorted((r.year, r.v, r.covid) for r in out.collect()) == [(2019, 1, True), (2020, 2, None)]


def test_stream_equals_batch_after_late_rows(spark, scratch):
    source = f"{scratch}/incoming"
    os.makedirs(source)
    rows = [
        dict(id=1, query_year=2020, row_ordinal=1, boundary="internal", on_boundary="shared",
             dest_usage_year="2020", amount_usd=10.0, status="paid"),
        dict(id=2, query_year=2020, row_ordinal=2, boundary="incoming", on_boundary="single",
             dest_usage_year="2020; 2021", amount_usd=4.0, status="paid"),
        # A late correction of flow 1, listed under a later year with another usage year.
        dict(id=1, query_year=2022, row_ordinal=3, boundary="incoming", on_boundary="shared",
             dest_usage_year="2022", amount_usd=12.0, status="paid"),
        dict(id=3, query_year=2021, row_ordinal=4, boundary="outgoing", on_boundary="single",
             dest_usage_year="2021", amount_usd=1.0, status="paid"),
    ]
    df = raw_rows(spark, rows)

    def curate(raw):
        return fl.split_multi_year(fl.dedupe_boundary_flows(raw)).select("id", "row_ordinal", "year", "amount_usd")

    query = start_ledger_stream(spark, source, RAW, f"{scratch}/choices", f"{scratch}/ledger", f"{scratch}/ckpt",
                                curate)
    for i, part in enumerate([[0, 1], [3], [2]]):
        df.filter(F.col("row_ordinal").isin([rows[j]["row_ordinal"] for j in part])).coalesce(1) \
            .write.mode("overwrite").parquet(f"{scratch}/stage{i}")
        for f in os.listdir(f"{scratch}/stage{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{scratch}/stage{i}/{f}", f"{source}/batch{i}.parquet")
        query.awaitTermination()
        query = start_ledger_stream(spark, source, RAW, f"{scratch}/choices", f"{scratch}/ledger",
                                    f"{scratch}/ckpt", curate)
    query.awaitTermination()
    stream_rows = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/ledger")
                         .select("id", "row_ordinal", "year", "amount_usd").collect())
    batch_rows = sorted(tuple(r) for r in curate(df).select("id", "row_ordinal", "year", "amount_usd").collect())
    assert stream_rows == batch_rows
    assert (1, 1, 2020, 10.0) not in stream_rows


def test_a_later_batch_rewrites_only_what_it_replaces(spark, scratch):
    """Partitions without replaced rows keep their files, and a batch that runs twice changes nothing."""
    def row(flow, ordinal, boundary, on_boundary, usage):
        return dict(id=flow, query_year=2020, row_ordinal=ordinal, boundary=boundary, on_boundary=on_boundary,
                    dest_usage_year=usage, amount_usd=1.0, status="paid")

    def curate(raw):
        return fl.split_multi_year(fl.dedupe_boundary_flows(raw)).select("id", "row_ordinal", "year", "amount_usd")

    def files():
        return {os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/ledger") for f in fs if f.endswith(".parquet")}

    def add(number, rows):
        upsert_batch(spark, raw_rows(spark, rows), number, f"{scratch}/choices", f"{scratch}/ledger", curate)
        return sorted((r.id, r.row_ordinal, r.year) for r in spark.read.parquet(f"{scratch}/ledger").collect())

    first = [row(1, 5, "internal", "shared", "2020"), row(2, 6, "incoming", "shared", "2021"),
             row(1, 7, "incoming", "single", "2020"), row(3, 8, "internal", "shared", "")]
    assert add(0, first) == [(1, 5, 2020), (1, 7, 2020), (2, 6, 2021), (3, 8, None)]
    before = files()
    # Flow 1 gets a better row, flow 2 a worse one, flow 3 one with a year.
    second = [row(1, 9, "incoming", "shared", "2022; 2023"), row(2, 10, "internal", "shared", "2021"),
              row(3, 2, "internal", "shared", "2022")]
    wanted = [(1, 7, 2020), (1, 9, 2022), (1, 9, 2023), (2, 6, 2021), (3, 2, 2022)]
    assert add(1, second) == wanted
    untouched = {f for f in before if "boundary_kind=single" in f or "year=2021" in f}
    assert len(untouched) == 2 and untouched <= files()
    assert add(1, second) == wanted
    assert add(2, [row(1, 1, "incoming", "shared", "2020")]) == [(1, 1, 2020), (1, 7, 2020), (2, 6, 2021), (3, 2, 2022)]


def test_flatten_details_and_tokens(spark):
    from aidledger.functions.columns import flatten_details, nullify_tokens
    df = spark.createDataFrame(
        [(1, [("A", "Donor"), ("B", None)], "n/a"), (2, [], "x"), (3, None, "--")],
        "id long, report_details array<struct<organization:string,reporter_type:string>>, note string")
    out = {r.id: r for r in nullify_tokens(flatten_details(df)).collect()}
    assert out[1].report_details_organization == "A; B" and out[1].report_details_reporter_type == "Donor"
    assert out[2].report_details_organization == "" and out[3].report_details_organization is None
    assert out[1].note is None and out[2].note == "x"


def test_landed_csv_keeps_blank_text_and_nulls_tokens(spark, scratch):
    # Made-up landed rows for the test.
    with open(f"{scratch}/flows.csv", "w", encoding="utf-8") as fh:
        fh.write("id;iso2;source_org_id;amount\n1;NA;;1,5\n2;--;12; 4\n")
    df = read_landed_csv(spark, f"{scratch}/flows.csv", "id long, iso2 string, source_org_id string, amount string",
                         sep=";", blank_text=("source_org_id",))
    got = {r.id: r for r in df.collect()}
    assert got[1].iso2 == "NA" and got[1].source_org_id == "" and got[2].iso2 is None


def test_pivot_years_fills_absent_cells(spark):
    from aidledger.operators.relational import pivot_years
    df = spark.createDataFrame([("a", 2000, 1.0), ("a", 2001, 2.0), ("b", 2001, 3.0)],
                               "series string, year int, value double")
    got = {r.series: (r["2000"], r["2001"]) for r in pivot_years(df, ["series"], [2000, 2001]).collect()}
    assert got == {"a": (1.0, 2.0), "b": (0.0, 3.0)}


def test_read_of_absent_years_is_empty(spark, scratch):
    store = f"{scratch}/store"
    assert read_year_partitions(spark, store, [2019]).count() == 0
    write_year_partitions(spark.createDataFrame([(2019, 1)], "year int, v int"), store)
    empty = read_year_partitions(spark, store, [2030])
    assert empty.count() == 0 and "v" in empty.columns
    assert read_year_partitions(spark, store, []).count() == 0


def test_forced_year_without_rows_ends_up_empty(spark, scratch):
    store = f"{scratch}/store"
    refresh_partitions(spark.createDataFrame([(2019, 1), (2020, 2)], "year int, v int"), store, [2019, 2020]).collect()
    report = refresh_partitions(spark.createDataFrame([(2019, 5)], "year int, v int"), store, [2019, 2020], [2020]).collect()
    assert {r.year: (r.written, r.rows) for r in report} == {2019: (False, 1), 2020: (True, 0)}


def test_unreadable_store_stops_a_refresh(spark, scratch):
    os.makedirs(f"{scratch}/store/year=2019")
    with open(f"{scratch}/store/year=2019/part-0.parquet", "w") as out:
        out.write("deliberately not a Parquet file")
    with pytest.raises(Exception, match="parquet"):
        refresh_partitions(spark.createDataFrame([(2019, 1)], "year int, v int"), f"{scratch}/store", [2019]).collect()
