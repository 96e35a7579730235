"""Relations that must hold between reports, and under changes that must not alter results."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import delivery, orders, pricing, receivables
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import live_orders, load_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01"))


def test_daily_orders_sum_to_window_orders(tables):
    total = orders.order_health_daily(tables.orders).agg(F.sum("orders")).first()[0]
    expected = live_orders(tables.orders, "2025-07-23", "2025-10-21").count()
    assert total == expected


def test_invoice_and_coupon_reports_cover_the_same_orders(tables):
    a = receivables.invoice_aging(tables.orders).agg(F.sum("orders")).first()[0]
    b = pricing.coupon_performance(tables.orders).agg(F.sum("orders")).first()[0]
    assert a == b


def test_exposure_without_limit_matches_overdue_state(tables):
    known = tables.orders.join(
        tables.companies.select(F.col("id").alias("company_id")), "company_id", "left_semi"
    )
    exposure = receivables.overdue_exposure(tables.orders, tables.companies, limit=10**6)
    n = exposure.agg(F.sum("overdue_orders")).first()[0]
    state = {r.invoice_state: r.orders for r in receivables.invoice_aging(known, start=None, end=None).collect()}
    assert n == state["OVERDUE"]


def test_percentiles_ordered_and_rates_bounded(tables):
    row = receivables.dso_distribution(tables.orders).first()
    assert row.p50_days <= row.p75_days <= row.p90_days
    for df, cols in [
        (orders.order_health_daily(tables.orders), ["cancel_rate", "on_time_rate"]),
        (delivery.late_delivery_patterns(tables.orders, tables.route_orders, tables.routes), ["late_rate"]),
    ]:
        for c in cols:
            lo, hi = df.agg(F.min(c), F.max(c)).first()
            assert 0 <= lo <= hi <= 1


def test_losses_are_negative(tables):
    df = pricing.negative_margin_sales(tables.orders, tables.lines, tables.products)
    assert df.where(F.col("gross_margin_value") >= 0).count() == 0


def test_slot_and_weekday_totals_agree(tables):
    df = delivery.late_rate_by_dimension(tables.orders, min_orders=0)
    totals = {r.grouping: r.t for r in df.groupBy("grouping").agg(F.sum("total_orders").alias("t")).collect()}
    assert totals["slot"] == totals["dow"] == totals["slot_dow"]


def test_soft_deleted_rows_and_repartitioning_change_nothing(spark, tables):
    base = sorted(orders.order_health_daily(tables.orders).collect())
    extra = tables.orders.limit(50).withColumn("id", F.concat(F.col("id"), F.lit("-del"))).withColumn(
        "deleted_at", F.col("order_date")
    )
    padded = tables.orders.unionByName(extra).repartition(13)
    assert sorted(orders.order_health_daily(padded).collect()) == base


def test_session_time_zone_changes_nothing(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    before = sorted(jobs.late_delivery_patterns(spark, source).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Nairobi")
        after = sorted(jobs.late_delivery_patterns(spark, source).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
