"""Hand-worked cases for the reports, on tiny tables built in the test (all rows are made up)."""

import datetime as dt

import pytest

from ledgerlens.operators import delivery, orders as order_reports, pricing, products, receivables
from tests import builders as b
from tests.builders import d, ts


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


# --- daily order health ------------------------------------------------------------------------


def test_end_bound_keeps_only_midnight(spark):
    o = b.orders(
        spark,
        {"order_date": ts("2025-10-21 00:00:00"), "total_amount": 1},
        {"order_date": ts("2025-10-21 00:00:01"), "total_amount": 1},
    )
    row = one(order_reports.order_health_daily(o))
    assert row.order_day == d("2025-10-21") and row.orders == 1


def test_amounts_skip_nulls(spark):
    o = b.orders(
        spark, {"total_amount": 100}, {"total_amount": 200}, {"total_amount": None}
    )
    row = one(order_reports.order_health_daily(o))
    assert (row.orders, row.total_amount, row.avg_order_value) == (3, 300.0, 150.0)


def test_cancel_rate_uses_both_signals(spark):
    o = b.orders(
        spark,
        {"cancelled_at": ts("2025-10-01 10:00:00"), "status": "delivered"},
        {"status": "Cancelled"},
        {"cancelled_at": ts("2025-10-01 10:00:00"), "status": "cancel"},
        {"status": None},
    )
    assert one(order_reports.order_health_daily(o)).cancel_rate == 0.75


def test_exact_tie_rounds_away_from_zero(spark):
    rows = [{"status": "cancelled"} for _ in range(57)] + [{} for _ in range(800 - 57)]
    o = b.orders(spark, *rows)
    assert one(order_reports.order_health_daily(o)).cancel_rate == 0.0713


def test_on_time_rate_ignores_null_flags(spark):
    o = b.orders(
        spark,
        {"on_time_delivery": True},
        {"on_time_delivery": True},
        {"on_time_delivery": False},
        {"on_time_delivery": None},
        {"order_date": ts("2025-10-02 09:00:00"), "on_time_delivery": None},
    )
    rows = {r.order_day: r.on_time_rate for r in order_reports.order_health_daily(o).collect()}
    assert rows == {d("2025-10-01"): 0.6667, d("2025-10-02"): None}


def test_repeated_and_deleted_orders(spark):
    o = b.orders(
        spark,
        {"id": "a", "total_amount": 10},
        {"id": "a", "total_amount": 10},
        {"id": "b", "total_amount": 5, "deleted_at": ts("2025-10-05 00:00:00")},
    )
    row = one(order_reports.order_health_daily(o))
    assert (row.orders, row.total_amount) == (1, 10.0)


# --- weekly fill rate ---------------------------------------------------------------------------


def test_weeks_start_on_monday(spark):
    o = b.orders(
        spark,
        {"id": "sun", "order_date": ts("2025-10-19 09:00:00")},
        {"id": "mon", "order_date": ts("2025-10-20 09:00:00")},
    )
    li = b.lines(
        spark,
        {"order_id": "sun", "order_quantity": 1, "quantity_received": 1},
        {"order_id": "mon", "order_quantity": 1, "quantity_received": 1},
    )
    weeks = [r.week_start for r in order_reports.fill_rate_weekly(o, li).collect()]
    assert weeks == [d("2025-10-20"), d("2025-10-13")]


def test_fill_rate_nulls_are_zero_independently(spark):
    o = b.orders(spark, {"id": "o1"})
    li = b.lines(
        spark,
        {"order_id": "o1", "order_quantity": 10, "quantity_received": 8},
        {"order_id": "o1", "order_quantity": 10, "quantity_received": None},
        {"order_id": "o1", "order_quantity": None, "quantity_received": 4},
    )
    row = one(order_reports.fill_rate_weekly(o, li))
    assert (row.ordered_qty, row.received_qty, row.fill_rate) == (20.0, 12.0, 0.6)


def test_fill_rate_null_without_orders_and_not_capped(spark):
    o = b.orders(
        spark,
        {"id": "w1", "order_date": ts("2025-10-01 09:00:00")},
        {"id": "w2", "order_date": ts("2025-10-08 09:00:00")},
    )
    li = b.lines(
        spark,
        {"order_id": "w1", "order_quantity": 0, "quantity_received": 5},
        {"order_id": "w2", "order_quantity": 10, "quantity_received": 12},
    )
    rates = {r.week_start: r.fill_rate for r in order_reports.fill_rate_weekly(o, li).collect()}
    assert rates == {d("2025-09-29"): None, d("2025-10-06"): 1.2}


def test_fill_rate_drops_deleted_orders_keeps_cancelled(spark):
    o = b.orders(
        spark,
        {"id": "gone", "deleted_at": ts("2025-10-02 00:00:00")},
        {"id": "cancelled", "cancelled_at": ts("2025-10-01 10:00:00")},
    )
    li = b.lines(
        spark,
        {"order_id": "gone", "order_quantity": 5, "quantity_received": 5},
        {"order_id": "cancelled", "order_quantity": 2, "quantity_received": 1},
    )
    row = one(order_reports.fill_rate_weekly(o, li))
    assert (row.ordered_qty, row.fill_rate) == (2.0, 0.5)


# --- receivables --------------------------------------------------------------------------------


def test_invoice_states(spark):
    o = b.orders(
        spark,
        {"invoice_paid_at": ts("2025-09-01 10:00:00")},
        {"invoice_issue_date": d("2025-08-01"), "invoice_due_date": d("2025-09-01"),
         "invoice_paid_at": ts("2025-11-01 10:00:00")},
        {"invoice_issue_date": d("2025-09-20"), "invoice_due_date": d("2025-10-20")},
        {"invoice_issue_date": d("2025-09-21"), "invoice_due_date": d("2025-10-21")},
        {"invoice_issue_date": d("2025-09-22"), "invoice_due_date": None},
    )
    states = {r.invoice_state: r.orders for r in receivables.invoice_aging(o).collect()}
    assert states == {"NOT_ISSUED": 1, "PAID": 1, "OVERDUE": 1, "ISSUED_NOT_DUE": 2}


def test_dso_percentiles_interpolate(spark):
    rows = []
    for days in [1, 10, 20, 49]:
        issue = dt.date(2025, 5, 1)
        rows.append({"invoice_issue_date": issue,
                     "invoice_paid_at": dt.datetime.combine(issue + dt.timedelta(days=days), dt.time(15))})
    row = one(receivables.dso_distribution(b.orders(spark, *rows)))
    assert (row.paid_orders, row.avg_days_to_pay) == (4, 20.0)
    assert (row.p50_days, row.p75_days) == (15.0, 27.25)
    assert row.p90_days == pytest.approx(40.3)


def test_dso_empty_gives_one_row(spark):
    row = one(receivables.dso_distribution(b.orders(spark, {})))
    assert tuple(row) == (0, None, None, None, None)


def test_dso_keeps_negative_days(spark):
    o = b.orders(spark, {"invoice_issue_date": d("2025-09-02"),
                         "invoice_paid_at": ts("2025-09-01 23:00:00")})
    assert one(receivables.dso_distribution(o)).avg_days_to_pay == -1.0


def test_overdue_exposure_rules(spark):
    overdue = {"invoice_issue_date": d("2020-01-01"), "invoice_due_date": d("2020-01-15")}
    o = b.orders(
        spark,
        {**overdue, "company_id": "old", "order_date": ts("2020-01-01 09:00:00"),
         "cancelled_at": ts("2020-01-02 00:00:00"), "total_amount": 5},
        {**overdue, "company_id": "nulls", "total_amount": None},
        {**overdue, "company_id": "ghost", "total_amount": 10**6},
        {**overdue, "company_id": "tie_b", "total_amount": 7},
        {**overdue, "company_id": "tie_a", "total_amount": 7},
    )
    c = b.companies(spark, *[{"id": i} for i in ["old", "nulls", "tie_a", "tie_b"]])
    ids = [r.id for r in receivables.overdue_exposure(o, c).collect()]
    assert ids == ["nulls", "tie_a", "tie_b", "old"]
    assert [r.id for r in receivables.overdue_exposure(o, c, limit=2).collect()] == ["nulls", "tie_a"]


# --- pricing ------------------------------------------------------------------------------------


@pytest.fixture()
def golden_line(spark):
    o = b.orders(spark, {"id": "o1", "company_id": "c1"})
    p = b.products(spark, ("p1", "Tomatoes - Grade 1 - crate"))
    li = b.lines(spark, {"order_id": "o1", "product_unit_variant_id": "p1", "order_quantity": 5,
                         "quantity_received": None, "selling_price": 100, "cogs": 400})
    return o, li, p


def test_golden_margin_in_below_cost_report(golden_line):
    o, li, p = golden_line
    row = one(pricing.below_cost_sales(o, li, p))
    assert (row.qty, row.gross_margin_value) == (5.0, 100.0)


def test_golden_line_is_not_a_loss(golden_line):
    o, li, p = golden_line
    assert pricing.negative_margin_sales(o, li, p).count() == 0


def test_golden_line_in_leaderboard_has_no_fallback(golden_line):
    o, li, p = golden_line
    row = one(products.product_leaderboard(o, li, p))
    assert (row.revenue, row.gross_margin) == (0.0, -400.0)


def test_sub_unit_loss_missed_by_old_filter(spark):
    o = b.orders(spark, {"id": "o1"})
    p = b.products(spark, ("p1", "Kale - Grade 2 - bunch"))
    li = b.lines(spark, {"order_id": "o1", "quantity_received": 0.5, "selling_price": 100,
                         "cogs": 60})
    assert pricing.below_cost_sales(o, li, p).count() == 0
    assert one(pricing.negative_margin_sales(o, li, p)).gross_margin_value == -10.0


def test_products_that_lose_money_with_several_companies(spark):
    o = b.orders(spark, {"id": "o1", "company_id": "c1"}, {"id": "o2", "company_id": "c2"}, {"id": "o3", "company_id": "c2"}, {"id": "old", "company_id": "c3", "order_date": ts("2024-10-01 09:00:00")})
    p = b.products(spark, ("p1", "Kale"), ("p2", "Beans"))
    loss = {"quantity_received": 2, "selling_price": 10, "cogs": 50}
    li = b.lines(
        spark,
        {"id": "a", "order_id": "o1"} | loss, {"id": "a", "order_id": "o1"} | loss,  # exported twice
        {"id": "b", "order_id": "o2"} | loss, {"order_id": "o3", "quantity_received": None, "order_quantity": 1, "selling_price": None, "cogs": 5},
        {"order_id": "o3", "quantity_received": 1, "selling_price": 9, "cogs": 5},  # no loss
        {"order_id": "old"} | loss, {"order_id": "gone"} | loss,  # outside the window, unknown order
        *[{"order_id": k, "product_unit_variant_id": "unknown"} | loss for k in ("o1", "o2")],
        *[{"order_id": k, "product_unit_variant_id": "p2"} | loss for k in ("o2", "o3")],  # one company only
    )
    assert [tuple(r) for r in pricing.loss_by_product(o, li, p).collect()] == [("p1", "Kale", 2, 3, -65.0)]


def test_pricing_has_no_end_date(spark):
    o = b.orders(spark, {"id": "late", "order_date": ts("2025-11-01 09:00:00")})
    p = b.products(spark, ("p1", "Onions"))
    li = b.lines(spark, {"order_id": "late", "quantity_received": 1, "selling_price": 1, "cogs": 50})
    assert pricing.below_cost_sales(o, li, p).count() == 1


def test_coupon_buckets_and_cancel_signal(spark):
    o = b.orders(
        spark,
        {"coupon_id": "K1"},
        {"coupon_discount_amount": 5},
        {"coupon_discount_amount": 0, "status": "cancelled"},
        {},
    )
    rows = {r.bucket: (r.orders, r.cancel_rate) for r in pricing.coupon_performance(o).collect()}
    assert rows == {"COUPON": (2, 0.0), "NO_COUPON": (2, 0.0)}


def test_coupon_ties_at_limit_keep_lower_ids(spark):
    o = b.orders(spark, {"id": "o1", "company_id": "c2"}, {"id": "o2", "company_id": "c1"})
    p = b.products(spark, ("p1", "Beans"))
    li = b.lines(
        spark,
        {"order_id": "o1", "quantity_received": 1, "selling_price": 1, "cogs": 11},
        {"order_id": "o2", "quantity_received": 1, "selling_price": 1, "cogs": 11},
    )
    rows = pricing.negative_margin_sales(o, li, p, limit=1).collect()
    assert [r.company_id for r in rows] == ["c1"]


# --- impact and products ------------------------------------------------------------------------


def test_all_null_month_gives_zero(spark):
    o = b.orders(spark, {"id": "o1"})
    li = b.lines(spark, {"order_id": "o1"})
    row = one(products.impact_monthly(o, li))
    assert (row.month, row.kgs_rescued, row.co2_tonnes) == (d("2025-10-01"), 0.0, 0.0)


def test_leaderboard_drops_unknown_products(spark):
    o = b.orders(spark, {"id": "o1"})
    p = b.products(spark, ("p1", "Beans"))
    li = b.lines(
        spark,
        {"order_id": "o1", "product_unit_variant_id": "p1", "quantity_received": 1, "selling_price": 1},
        {"order_id": "o1", "product_unit_variant_id": "nope", "quantity_received": 9, "selling_price": 9},
    )
    assert [r.product_id for r in products.product_leaderboard(o, li, p).collect()] == ["p1"]


def test_impact_growth_null_after_gap(spark):
    o = b.orders(
        spark,
        {"id": "a", "order_date": ts("2025-01-05 09:00:00")},
        {"id": "b", "order_date": ts("2025-02-05 09:00:00")},
        {"id": "c", "order_date": ts("2025-04-05 09:00:00")},
    )
    li = b.lines(spark, *[{"order_id": i, "kgs_rescued": k} for i, k in [("a", 1), ("b", 3), ("c", 4)]])
    rows = {r.month: r.kgs_change for r in products.impact_growth(o, li).collect()}
    assert rows == {d("2025-01-01"): None, d("2025-02-01"): 2.0, d("2025-04-01"): None}


# --- late delivery ------------------------------------------------------------------------------


def test_late_patterns_threshold_and_sunday_zero(spark):
    sunday = ts("2025-10-19 09:00:00")
    rows = [{"order_date": sunday, "on_time_delivery": i >= 10} for i in range(30)]
    rows += [{"order_date": sunday, "delivery_slot": "10:00-13:00", "on_time_delivery": True}
             for _ in range(29)]
    o = b.orders(spark, *rows)
    r = b.routes(spark, ("r1", 7))
    ro = b.route_orders(spark, ("r1", "ORD-none"))
    row = one(delivery.late_delivery_patterns(o, ro, r))
    assert (row.dow, row.route_id, row.total_orders, row.late_orders, row.late_rate) == (
        0, None, 30, 10, 0.3333)


def test_order_on_two_routes_counts_in_both(spark):
    rows = [{"id": f"o{i}", "order_number": f"N{i}", "on_time_delivery": False} for i in range(30)]
    o = b.orders(spark, *rows)
    r = b.routes(spark, ("r1", 1), ("r2", 2))
    links = [("r1", f"N{i}") for i in range(30)] + [("r2", f"N{i}") for i in range(30)]
    ro = b.route_orders(spark, *links)
    got = sorted((x.route_id, x.total_orders) for x in delivery.late_delivery_patterns(o, ro, r).collect())
    assert got == [("r1", 30), ("r2", 30)]


def test_late_rate_grouping_tells_null_slot_from_subtotal(spark):
    rows = [{"delivery_slot": None, "on_time_delivery": False} for _ in range(2)]
    o = b.orders(spark, *rows)
    got = {(x.grouping, x.dow, x.delivery_slot): x.total_orders
           for x in delivery.late_rate_by_dimension(o, min_orders=0).collect()}
    assert got == {("slot", None, None): 2, ("dow", 3, None): 2, ("slot_dow", 3, None): 2}


# --- price consistency and route load ------------------------------------------------------------


def test_price_consistency_spread_across_companies(spark):
    week = ts("2025-10-06 09:00:00")
    o = b.orders(
        spark,
        {"id": "a", "company_id": "c1", "order_date": week},
        {"id": "a", "company_id": "c1", "order_date": week},  # exact copy of order a
        {"id": "b", "company_id": "c2", "order_date": ts("2025-10-12 18:00:00")},
        {"id": "n", "company_id": None, "order_date": week},
        {"id": "gone", "company_id": "c3", "order_date": week, "deleted_at": week},
    )
    ln = b.lines(
        spark,
        {"id": "l1", "order_id": "a", "selling_price": 100},
        {"id": "l1", "order_id": "a", "selling_price": 100},  # exact copy of line l1
        {"id": "l2", "order_id": "b", "selling_price": 125},
        {"id": "l3", "order_id": "b", "selling_price": None},
        {"id": "l4", "order_id": "n", "selling_price": 1},
        {"id": "l5", "order_id": "gone", "selling_price": 1},
        {"id": "l6", "order_id": "b", "product_unit_variant_id": "unknown", "selling_price": 1},
        {"id": "l7", "order_id": "a", "product_unit_variant_id": "p2", "selling_price": 9},
    )
    p = b.products(spark, ("p1", "Kale - Grade 1 - 1kg"), ("p2", "Leeks - Grade 1 - 1kg"))
    row = one(pricing.price_consistency(o, ln, p))
    assert (row.product_unit_variant_id, row.week_start, row.companies, row.lines) == (
        "p1", d("2025-10-06"), 2, 2)
    assert (row.min_price, row.max_price, row.avg_price, row.price_spread, row.spread_ratio) == (
        100.0, 125.0, 112.5, 25.0, 0.25)


def test_price_consistency_zero_floor_has_no_ratio(spark):
    o = b.orders(spark, {"id": "a", "company_id": "c1"}, {"id": "b", "company_id": "c2"})
    ln = b.lines(
        spark,
        {"order_id": "a", "selling_price": 0},
        {"order_id": "b", "selling_price": 3},
        {"order_id": "b", "selling_price": 4},
    )
    p = b.products(spark, ("p1", "Kale"))
    row = one(pricing.price_consistency(o, ln, p))
    assert (row.companies, row.lines, row.avg_price, row.spread_ratio) == (2, 3, 2.33, None)


def test_route_day_load_counts_pairs_once(spark):
    day = ts("2025-10-01 09:00:00")
    o = b.orders(
        spark,
        {"id": "o1", "order_number": "N1", "order_date": day, "on_time_delivery": False},
        {"id": "o2", "order_number": "N2", "order_date": day, "on_time_delivery": True},
        {"id": "o3", "order_number": "N3", "order_date": day, "on_time_delivery": False,
         "cancelled_at": day},
    )
    ln = b.lines(
        spark,
        {"order_id": "o1", "order_quantity": 10, "quantity_received": 8},
        {"order_id": "o3", "order_quantity": 5, "quantity_received": None},
    )
    r = b.routes(spark, ("r1", 7), ("r2", None))
    ro = b.route_orders(
        spark, ("r1", "N1"), ("r1", "N1"), ("r1", "N2"), ("r1", "N3"), ("r2", "N1"),
        ("nowhere", "N2"),
    )
    got = {x.route_id: x for x in delivery.route_day_load(o, ln, ro, r).collect()}
    assert set(got) == {"r1", "r2"}
    r1 = got["r1"]
    assert (r1.driver_id, r1.order_day, r1.orders, r1.rated_orders, r1.late_orders) == (
        7, d("2025-10-01"), 3, 2, 1)
    assert (r1.late_rate, r1.ordered_qty, r1.received_qty, r1.fill_rate) == (0.5, 15.0, 8.0, 0.5333)
    r2 = got["r2"]
    assert (r2.driver_id, r2.orders, r2.late_rate, r2.fill_rate) == (None, 1, 1.0, 0.8)


def test_route_day_load_order_without_lines(spark):
    o = b.orders(spark, {"id": "o1", "order_number": "N1", "on_time_delivery": None})
    ln = b.lines(spark, {"order_id": "elsewhere", "order_quantity": 1})
    r = b.routes(spark, ("r1", 1))
    ro = b.route_orders(spark, ("r1", "N1"))
    row = one(delivery.route_day_load(o, ln, ro, r))
    assert (row.orders, row.rated_orders, row.late_rate, row.ordered_qty, row.fill_rate) == (
        1, 0, None, 0.0, None)
