"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("flow_records", "organisations", "org_coding", "countries", "code_lists", "macro_releases",
          "oecd_cube", "exchange_rates", "pooled_fund", "plan_documents", "population_areas", "risk_scores",
          "pages", "activity_records")


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if pd.isna(v) if not isinstance(v, (list, dict, tuple)) else False:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> None:
    columns = list(duck_pdf.columns)
    missing = [c for c in columns if c not in spark_pdf.columns]
    assert not missing, f"columns missing from the job: {missing}"
    left, right = rows_of(spark_pdf, columns), rows_of(duck_pdf, columns)
    assert len(left) == len(right), f"row counts differ: job {len(left)}, statement {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert all(close(x, y) for x, y in zip(a, b)), f"row {i} differs: job {a} statement {b}"
