"""Run a report in Spark and its reference SQL in DuckDB over the same Parquet files, and compare."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "order_headers", "order_line_items", "companies", "products", "routes", "route_orders",
    "order_deliveries", "line_purchase_costs", "loading_sheets",
]


def duckdb_result(sql: str, source: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        v = v.date()
    elif isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_rows: list[tuple], ref_rows: list[tuple], ordered: bool = False) -> list[str]:
    """Differences between two row lists (sorted unless ``ordered``), as readable lines."""
    problems = []
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row count {len(spark_rows)} != {len(ref_rows)}")
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = ref_rows if ordered else sorted(ref_rows, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb) or not all(same_value(x, y) for x, y in zip(ra, rb)):
            problems.append(f"row {i}: {ra} != {rb}")
            if len(problems) > 5:
                break
    return problems
