"""Every report against its reference SQL in DuckDB over the same Parquet files."""

import os

import pytest

from ledgerlens.operators.sql import available, reference_sql
from ledgerlens.plans import jobs
from tests.compare import diff, duckdb_result, rows_of

FOLDERS = ["sf0.01", "odd"]

# Jobs whose result is stated by SQL of another name: curated copies and streamed reports.
SHARED = {
    "orders_upsert_merge": "distinct_orders",
    "orders_stream_upsert": "distinct_orders",
    "line_items_upsert_merge": "distinct_line_items",
    "order_health_daily_stream": "order_health_daily",
    "fill_rate_weekly_stream": "fill_rate_weekly",
    "impact_monthly_stream": "impact_monthly",
}
PAIRS = [(n, n) for n in available() if hasattr(jobs, n)] + sorted(SHARED.items())


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", PAIRS)
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    ours = getattr(jobs, name)(spark, source).toPandas()
    ref = duckdb_result(reference_sql(sql), source)
    assert list(ours.columns) == list(ref.columns)
    problems = diff(rows_of(ours), rows_of(ref))
    assert not problems, "\n".join(problems)


def test_reports_are_not_empty(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    for name, _ in PAIRS:
        assert getattr(jobs, name)(spark, source).limit(1).count() == 1, name
