"""Approximate statistics against exact answers, within their stated error bounds."""

import os

import pandas as pd
import pytest

from ledgerlens.plans import jobs
from tests.compare import duckdb_result

LIVE = "WITH o AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL) "


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values: pd.Series, v, q, tol=0.01 + 1e-9) -> bool:
    return abs((values <= v).mean() - q) <= tol


def test_dso_percentiles_within_rank_error(spark, source):
    row = jobs.dso_percentiles_approx(spark, source).first()
    days = duckdb_result(
        LIVE + "SELECT CAST(CAST(invoice_paid_at AS DATE) - invoice_issue_date AS BIGINT) AS d FROM o "
        "WHERE order_date >= TIMESTAMP '2024-10-21' AND order_date <= TIMESTAMP '2025-10-21' "
        "AND invoice_issue_date IS NOT NULL AND invoice_paid_at IS NOT NULL",
        source,
    )["d"]
    assert row.paid_orders == len(days)
    for v, q in [(row.p50_days, 0.5), (row.p75_days, 0.75), (row.p90_days, 0.9)]:
        assert v in set(days) and _rank_ok(days, v, q)


def test_monthly_amount_quantiles_within_rank_error(spark, source):
    amounts = duckdb_result(
        LIVE + "SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS m, "
        "CAST(total_amount AS DOUBLE) AS a FROM o WHERE total_amount IS NOT NULL",
        source,
    )
    amounts["m"] = pd.to_datetime(amounts["m"]).dt.date
    for r in jobs.order_amount_quantiles_approx(spark, source).collect():
        month = amounts[amounts.m == r.month]["a"]
        assert r.orders == len(month)
        for v, q in [(r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)]:
            assert _rank_ok(month, v, q)


def test_active_companies_within_five_percent(spark, source):
    exact = duckdb_result(
        LIVE + "SELECT CAST(date_trunc('week', CAST(order_date AS DATE)) AS DATE) AS w, count(*) AS n, "
        "count(DISTINCT company_id) AS c FROM o WHERE company_id IS NOT NULL GROUP BY 1",
        source,
    )
    exact["w"] = pd.to_datetime(exact["w"]).dt.date
    truth = {r.w: (r.n, r.c) for r in exact.itertuples()}
    got = jobs.active_companies_approx(spark, source).collect()
    assert len(got) == len(truth)
    for r in got:
        n, c = truth[r.week_start]
        assert r.orders == n and abs(r.active_companies - c) <= 0.05 * c


def test_heavy_hitters_bounds(spark, source):
    exact = duckdb_result(
        "WITH l AS (SELECT DISTINCT * FROM order_line_items WHERE deleted_at IS NULL) "
        "SELECT product_unit_variant_id AS p, count(*) AS n, count(*) / sum(count(*)) OVER () AS s FROM l GROUP BY 1",
        source,
    )
    share = dict(zip(exact.p, exact.s))
    total = exact.n.sum()
    got = {r.product_unit_variant_id: r for r in jobs.product_heavy_hitters_approx(spark, source).collect()}
    for p, s in share.items():
        if s >= 0.01:
            assert p in got
        if s < 0.005:
            assert p not in got
    for p, r in got.items():
        assert abs(r.lines - share[p] * total) <= 0.001 * total
