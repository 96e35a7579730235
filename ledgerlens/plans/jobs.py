"""One job per report: load the tables under ``source`` and return the report's lazy DataFrame.

Each job takes ``(spark, source)``, where ``source`` is a folder holding ``<table>.parquet`` for the
six operational tables. Parameters are the reports' defaults (as of 2025-10-21).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.metrics import AS_OF
from ledgerlens.operators import (
    approximate,
    certainty,
    credit,
    customers,
    delivery,
    demand,
    orders,
    payments,
    predictions,
    pricing,
    products,
    quality,
    receivables,
    review,
    route_links,
    service,
    statements,
)
from ledgerlens.session import work_table
from ledgerlens.sources.schemas import LINE_PURCHASE_COSTS, LOADING_SHEETS, ORDER_DELIVERIES
from ledgerlens.sources.tables import load_table, load_tables, table_path


def _t(spark: SparkSession, source: str):
    return load_tables(spark, source)


def _one(spark: SparkSession, source: str, name: str) -> DataFrame:
    return load_table(spark, name, table_path(source, name))


# --- the ten weekly reports -----------------------------------------------------------------


def order_health_daily(spark: SparkSession, source: str) -> DataFrame:
    return orders.order_health_daily(_one(spark, source, "order_headers"))


def fill_rate_weekly(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return orders.fill_rate_weekly(t.orders, t.lines)


def invoice_aging(spark: SparkSession, source: str) -> DataFrame:
    return receivables.invoice_aging(_one(spark, source, "order_headers"))


def dso_distribution(spark: SparkSession, source: str) -> DataFrame:
    return receivables.dso_distribution(_one(spark, source, "order_headers"))


def overdue_exposure(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return receivables.overdue_exposure(t.orders, t.companies)


def below_cost_sales(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.below_cost_sales(t.orders, t.lines, t.products)


def coupon_performance(spark: SparkSession, source: str) -> DataFrame:
    return pricing.coupon_performance(_one(spark, source, "order_headers"))


def impact_monthly(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return products.impact_monthly(t.orders, t.lines)


def product_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return products.product_leaderboard(t.orders, t.lines, t.products)


def late_delivery_patterns(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return delivery.late_delivery_patterns(t.orders, t.route_orders, t.routes)


# --- follow-up analyses ---------------------------------------------------------------------


def negative_margin_sales(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.negative_margin_sales(t.orders, t.lines, t.products)


def loss_by_product(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.loss_by_product(t.orders, t.lines, t.products)


def overdue_concentration(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return receivables.overdue_concentration(t.orders, t.companies)


def collections_escalation(spark: SparkSession, source: str) -> DataFrame:
    return receivables.collections_escalation(_one(spark, source, "order_headers"))


def coupon_uplift(spark: SparkSession, source: str) -> DataFrame:
    return pricing.coupon_uplift(_one(spark, source, "order_headers"))


def impact_growth(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return products.impact_growth(t.orders, t.lines)


def late_rate_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    return delivery.late_rate_by_dimension(_one(spark, source, "order_headers"))


def ar_aging_buckets(spark: SparkSession, source: str) -> DataFrame:
    return receivables.ar_aging_buckets(_one(spark, source, "order_headers"))


def ar_history_daily(spark: SparkSession, source: str) -> DataFrame:
    return receivables.ar_history_daily(_one(spark, source, "order_headers"))


def dso_by_terms(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return receivables.dso_by_terms(t.orders, t.companies)


def company_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return receivables.company_scorecard(t.orders, t.companies)


def daily_kpi_board(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return orders.daily_kpi_board(t.orders, t.lines)


def product_monthly_performance(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return products.product_monthly_performance(t.orders, t.lines, t.products)


def driver_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return delivery.driver_scorecard(t.orders, t.lines, t.route_orders, t.routes)


def order_health_rolling_7d(spark: SparkSession, source: str) -> DataFrame:
    return orders.order_health_rolling_7d(_one(spark, source, "order_headers"))


def company_order_cadence(spark: SparkSession, source: str) -> DataFrame:
    return customers.company_order_cadence(_one(spark, source, "order_headers"))


def company_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return customers.company_cohorts(_one(spark, source, "order_headers"))


def basket_pairs(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return products.basket_pairs(t.orders, t.lines)


def gross_margin_monthly(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return products.gross_margin_monthly(t.orders, t.lines)


# --- approximate statistics -------------------------------------------------------------------


def dso_percentiles_approx(spark: SparkSession, source: str) -> DataFrame:
    return approximate.dso_percentiles_approx(_one(spark, source, "order_headers"))


def order_amount_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    return approximate.order_amount_quantiles_approx(_one(spark, source, "order_headers"))


def active_companies_approx(spark: SparkSession, source: str) -> DataFrame:
    return approximate.active_companies_approx(_one(spark, source, "order_headers"))


def product_heavy_hitters_approx(spark: SparkSession, source: str) -> DataFrame:
    return approximate.product_heavy_hitters_approx(_one(spark, source, "order_line_items"))


# --- data-quality checks ----------------------------------------------------------------------


def order_date_bounds(spark: SparkSession, source: str) -> DataFrame:
    return quality.order_date_bounds(_one(spark, source, "order_headers"))


def cancellation_signals(spark: SparkSession, source: str) -> DataFrame:
    return quality.cancellation_signals(_one(spark, source, "order_headers"))


def status_variants(spark: SparkSession, source: str) -> DataFrame:
    return quality.status_variants(_one(spark, source, "order_headers"))


def null_share(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.fact_null_share(t.orders, t.lines)


def amount_outliers(spark: SparkSession, source: str) -> DataFrame:
    return quality.amount_outliers(_one(spark, source, "order_headers"))


def route_coverage(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.route_coverage(t.orders, t.route_orders)


def impact_coverage(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.impact_coverage(t.orders, t.lines)


def impact_coverage_monthly(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.impact_coverage_monthly(t.orders, t.lines)


def unmatched_products(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.unmatched_products(t.lines, t.products)


def unmatched_orders(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.unmatched_orders(t.orders, t.lines)


def unknown_companies(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.unknown_companies(t.orders, t.companies)


def zero_quantity_losses(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.zero_quantity_losses(t.orders, t.lines)


def over_delivery(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.over_delivery(t.orders, t.lines)


def payment_signals(spark: SparkSession, source: str) -> DataFrame:
    return quality.payment_signals(_one(spark, source, "order_headers"))


def cogs_basis_check(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.cogs_basis_check(t.orders, t.lines)


def invoice_date_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return quality.invoice_date_anomalies(_one(spark, source, "order_headers"))


def route_link_orphans(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.route_link_orphans(t.route_orders, t.routes, t.orders)


def duplicate_rows_report(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return quality.duplicate_rows_report(
        {
            "order_headers": t.order_headers,
            "order_line_items": t.order_line_items,
            "companies": t.companies,
            "products": t.products,
            "routes": t.routes,
            "route_orders": t.route_orders,
        }
    )


# --- jobs that write ------------------------------------------------------------------------


def health_pack_run(spark: SparkSession, source: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The weekly pack for one date, written under the session's shared folder.

    Takes up the last run for the same source and date if that was stopped.
    """
    from ledgerlens.plans.pack import health_pack

    return health_pack(spark, _t(spark, source), _target(spark, "health_pack", source), as_of)


# --- streams ---------------------------------------------------------------------------------


def order_health_daily_stream(spark: SparkSession, source: str) -> DataFrame:
    from ledgerlens.streaming import incremental as s

    path = table_path(source, "order_headers")
    sink, checkpoint = s.stream_folders(spark, "order_health_daily", path)
    return s.order_health_daily_stream(spark, path, sink, checkpoint)


def fill_rate_weekly_stream(spark: SparkSession, source: str) -> DataFrame:
    from ledgerlens.streaming import incremental as s

    path = table_path(source, "order_line_items")
    sink, checkpoint = s.stream_folders(spark, "fill_rate_weekly", path)
    return s.fill_rate_weekly_stream(
        spark, path, _one(spark, source, "order_headers"), sink, checkpoint
    )


def impact_monthly_stream(spark: SparkSession, source: str) -> DataFrame:
    from ledgerlens.streaming import incremental as s

    path = table_path(source, "order_line_items")
    sink, checkpoint = s.stream_folders(spark, "impact_monthly", path)
    return s.impact_monthly_stream(
        spark, path, _one(spark, source, "order_headers"), sink, checkpoint
    )


def late_delivery_stream(spark: SparkSession, source: str) -> DataFrame:
    from ledgerlens.streaming import incremental as s

    t = _t(spark, source)
    path = table_path(source, "order_headers")
    sink, checkpoint = s.stream_folders(spark, "late_delivery_patterns", path)
    return s.late_delivery_stream(spark, path, t.route_orders, t.routes, sink, checkpoint)


# --- curated tables --------------------------------------------------------------------------


def _target(spark: SparkSession, job: str, source: str) -> str:
    import hashlib

    from ledgerlens.session import shared_dir

    return shared_dir(spark, job, hashlib.sha1(source.encode()).hexdigest()[:12])


def snapshot_load(spark: SparkSession, source: str) -> DataFrame:
    from ledgerlens.plans import merge

    return merge.snapshot_load(spark, source, _target(spark, "snapshot_load", source))


def orders_upsert_merge(spark: SparkSession, source: str) -> DataFrame:
    from ledgerlens.plans import merge

    path = table_path(source, "order_headers")
    return merge.orders_upsert_merge(spark, path, _target(spark, "orders_upsert_merge", path))


def line_items_upsert_merge(spark: SparkSession, source: str) -> DataFrame:
    from ledgerlens.plans import merge

    path = table_path(source, "order_line_items")
    return merge.line_items_upsert_merge(
        spark, path, _target(spark, "line_items_upsert_merge", path)
    )


def orders_stream_upsert(spark: SparkSession, source: str) -> DataFrame:
    import os

    from ledgerlens.plans import merge

    path = table_path(source, "order_headers")
    base = _target(spark, "orders_stream_upsert", path)
    return merge.orders_stream_upsert(
        spark, path, os.path.join(base, "table"), os.path.join(base, "checkpoint")
    )


def credit_terms_breaches(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return receivables.credit_terms_breaches(t.orders, t.companies)


def price_consistency(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.price_consistency(t.orders, t.lines, t.products)


def route_day_load(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return delivery.route_day_load(t.orders, t.lines, t.route_orders, t.routes)


def _purchase_costs(spark: SparkSession, source: str) -> DataFrame:
    path = table_path(source, "line_purchase_costs")
    return load_table(spark, "line_purchase_costs", path, schema=LINE_PURCHASE_COSTS)


def price_guardrail_breaches(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.price_guardrail_breaches(t.orders, t.lines, _purchase_costs(spark, source))


def cogs_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.cogs_reconciliation(t.orders, t.lines, _purchase_costs(spark, source))


def delivery_delay_hours(spark: SparkSession, source: str) -> DataFrame:
    path = table_path(source, "order_deliveries")
    deliveries = load_table(spark, "order_deliveries", path, schema=ORDER_DELIVERIES)
    return delivery.delivery_delay_hours(_one(spark, source, "order_headers"), deliveries)


def duplicate_company_accounts(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return customers.duplicate_company_accounts(t.companies, t.orders)


def payment_survival_curve(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return payments.payment_survival_curve(t.orders, t.companies)


def collections_forecast_weekly(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return payments.collections_forecast_weekly(t.orders, t.companies)


def weekly_review_history(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return review.weekly_review_history(t.orders, t.lines)


def orders_despite_credit_hold(spark: SparkSession, source: str) -> DataFrame:
    return credit.orders_despite_credit_hold(_one(spark, source, "order_headers"))


def route_links_from_sheets(spark: SparkSession, source: str) -> DataFrame:
    """What each loading sheet entry matches; the links found are written as a new version of a table."""
    from ledgerlens.plans.versions import new_version

    orders_ = _one(spark, source, "order_headers")
    sheets = load_table(spark, "loading_sheets", table_path(source, "loading_sheets"), schema=LOADING_SHEETS)
    matches = work_table(route_links.match_sheets(sheets, orders_), "sheet-matches")
    route_links.sheet_links(matches, orders_).write.parquet(new_version(_target(spark, "route_links", source)))
    return matches


def gap_confidence(spark: SparkSession, source: str) -> DataFrame:
    return certainty.gap_confidence(_one(spark, source, "order_headers"))


def service_change_points(spark: SparkSession, source: str) -> DataFrame:
    return service.service_change_points(_one(spark, source, "order_headers"))


def rolling_windows_approx(spark: SparkSession, source: str) -> DataFrame:
    """Active companies and order values of recent spans of days, from daily summaries brought up to date."""
    from ledgerlens.plans.summaries import DailySummaries, recent_windows

    summaries = DailySummaries(spark, _target(spark, "daily_summaries", source))
    summaries.update(_one(spark, source, "order_headers"))
    return summaries.windows(recent_windows(spark))


def customer_statements_monthly(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return statements.customer_statements_monthly(t.orders, t.companies)


def anonymised_extract(spark: SparkSession, source: str) -> DataFrame:
    """A shared copy under the secret in the setting ``ledgerlens.extract.secret``; without it, under one that is forgotten."""
    import secrets

    from ledgerlens.plans import extract

    secret = spark.conf.get("ledgerlens.extract.secret", None) or secrets.token_hex(32)
    return extract.anonymised_extract(spark, _t(spark, source), _target(spark, "anonymised_extract", source), secret)


# --- predictions ------------------------------------------------------------------------------


def demand_forecast_weekly(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return demand.demand_forecast_weekly(t.orders, t.lines, t.products)


def late_delivery_model(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return predictions.late_delivery_model(t.orders, t.route_orders, t.routes)


def cancel_risk_model(spark: SparkSession, source: str) -> DataFrame:
    return predictions.cancel_risk_model(_t(spark, source).orders)


def payment_delay_model(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return predictions.payment_delay_model(t.orders, t.companies)


def payment_behaviour_clusters(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return predictions.payment_behaviour_clusters(t.orders, t.companies)
