"""Hand-worked results of the data-quality checks and follow-up reports (all rows are made up)."""

import datetime as dt

import pytest

from ledgerlens.operators import pricing, products, quality, receivables
from ledgerlens.sources.schemas import LINE_PURCHASE_COSTS
from ledgerlens.sources.tables import load_table
from tests import builders as b
from tests.builders import d, ts

NOON = ts("2025-10-01 12:00:00")


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def sold(spark):
    """One order with four lines of three products, and a line of an order that does not exist."""
    return b.orders(spark, {"id": "o1"}), b.lines(
        spark,
        {"id": "l1", "order_id": "o1", "order_quantity": 5, "quantity_received": 7, "selling_price": 100, "cogs": 400, "kgs_rescued": 1},
        {"id": "l2", "order_id": "o1", "quantity_received": 0, "order_quantity": 3, "cogs": 5},
        {"id": "l3", "order_id": "o1", "product_unit_variant_id": "p2", "cogs": 6},
        {"id": "l4", "order_id": "o1", "product_unit_variant_id": "p3", "order_quantity": 1, "quantity_received": 2},
        {"id": "l5", "order_id": "nowhere", "product_unit_variant_id": "p3", "cogs": 9},
    )


def test_order_date_bounds(spark):
    o = b.orders(spark, {"id": "a", "order_date": NOON}, {"id": "a", "order_date": NOON}, {"order_date": ts("2025-10-03 00:00:00")})
    assert rows(quality.order_date_bounds(o)) == [(2, NOON, ts("2025-10-03 00:00:00"), 2)]


def test_cancellation_signals(spark):
    o = b.orders(spark, {"cancelled_at": NOON, "status": " Cancelled "}, {"cancelled_at": NOON}, {"status": "cancel"}, {"status": None})
    assert rows(quality.cancellation_signals(o)) == [("both", 1, 0.25), ("timestamp_only", 1, 0.25), ("status_only", 1, 0.25), ("neither", 1, 0.25)]


def test_status_variants_keep_their_text_and_order(spark):
    o = b.orders(spark, {"status": "CANCEL "}, {"status": "done"}, {"status": "done"}, {"status": "Done"})
    assert rows(quality.status_variants(o)) == [("done", 2, False), ("CANCEL ", 1, True), ("Done", 1, False)]


def test_null_share(spark, sold):
    shares = {(r.table_name, r.column_name): (r.rows, r.null_count, r.null_share) for r in quality.fact_null_share(*sold).collect()}
    assert shares["order_line_items", "order_quantity"] == (5, 2, 0.4)
    assert shares["order_headers", "total_amount"] == (1, 1, 1.0)


def test_amount_outliers_exceed_five_means(spark):
    o = b.orders(spark, *[{"total_amount": 10}] * 9, {"id": "big", "total_amount": 110}, {"total_amount": None})
    assert [(r.id, r.ratio_to_mean) for r in quality.amount_outliers(o).collect()] == [("big", 5.5)]
    o = b.orders(spark, *[{"total_amount": 10}] * 9, {"total_amount": 90})
    assert rows(quality.amount_outliers(o)) == []  # exactly five times the mean


def test_route_coverage_takes_order_numbers_as_written(spark):
    o = b.orders(spark, {"order_number": "ORD-1"}, {"order_number": "ORD-2"}, {"order_number": "ORD-3"})
    links = b.route_orders(spark, ("r1", "ORD-1"), ("r2", "ORD-1"), ("r1", "ord-2"))
    assert rows(quality.route_coverage(o, links)) == [(3, 1, 0.3333)]


def test_impact_coverage(sold):
    assert rows(quality.impact_coverage(*sold)) == [("p1", 2, 0.5, 0.0), ("p2", 1, 0.0, 0.0), ("p3", 1, 0.0, 0.0)]


def test_unmatched_products(spark, sold):
    assert rows(quality.unmatched_products(sold[1], b.products(spark, ("p1", "Kale")))) == [("p3", 2), ("p2", 1)]


def test_unknown_companies(spark):
    o = b.orders(spark, {"company_id": None, "total_amount": 1}, {"company_id": "x", "total_amount": 2}, {"company_id": "x"}, {"company_id": "c1"})
    assert rows(quality.unknown_companies(o, b.companies(spark, {"id": "c1"}))) == [("x", 2, 2.0), (None, 1, 1.0)]


def test_zero_quantity_losses_do_not_fall_back_from_zero(sold):
    assert sorted(rows(quality.zero_quantity_losses(*sold))) == [("l2", "o1", "p1", 5.0), ("l3", "o1", "p2", 6.0)]


def test_over_delivery_sums_per_product(sold):
    assert rows(quality.over_delivery(*sold)) == [("p3", 1.0, 2.0, 1.0)]


def test_payment_signals(spark):
    o = b.orders(spark, {"payment_status": "paid", "invoice_paid_at": NOON}, {"payment_status": "paid"}, {"invoice_paid_at": NOON})
    assert rows(quality.payment_signals(o)) == [(None, True, 1), ("paid", False, 1), ("paid", True, 1)]


def test_cogs_basis(sold):
    assert rows(quality.cogs_basis_check(*sold)) == [(4, 700.0, 289.0, -2100.0)]


def test_collection_stages_begin_on_their_day(spark):
    as_of = dt.date(2025, 10, 21)
    late = [0, 1, 6, 7, 13, 14, 20, 21, 29, 30]
    o = b.orders(spark, *[{"invoice_issue_date": d("2025-08-01"), "invoice_due_date": as_of - dt.timedelta(days=n)} for n in late])
    stages = {r.days_overdue: r.stage for r in receivables.collections_escalation(o, as_of).collect()}
    assert stages == {
        1: "NONE", 6: "NONE", 7: "REMINDER_1", 13: "REMINDER_1", 14: "REMINDER_2", 20: "REMINDER_2",
        21: "REMINDER_3", 29: "REMINDER_3", 30: "CREDIT_HOLD",
    }


def test_overdue_history_runs_from_the_day_after_due_to_the_payment(spark):
    o = b.orders(
        spark,
        {"invoice_issue_date": d("2025-10-01"), "invoice_due_date": d("2025-10-10"), "invoice_paid_at": ts("2025-10-12 08:00:00"), "total_amount": 50},
        {"invoice_issue_date": d("2025-10-01"), "invoice_due_date": d("2025-10-11"), "total_amount": None},
    )
    assert rows(receivables.ar_history_daily(o, d("2025-10-10"), d("2025-10-14"))) == [
        (d("2025-10-10"), 0, 0.0), (d("2025-10-11"), 1, 50.0), (d("2025-10-12"), 2, 50.0), (d("2025-10-13"), 1, 0.0), (d("2025-10-14"), 1, 0.0)
    ]


def test_company_scorecard(spark):
    issued = {"invoice_issue_date": d("2025-10-01"), "invoice_due_date": d("2025-10-15")}
    o = b.orders(
        spark,
        {"total_amount": 100, "status": "Cancelled"},
        {"total_amount": 300, "invoice_paid_at": ts("2025-10-11 09:00:00"), **issued},
        {"total_amount": 40, "order_date": ts("2024-09-01 09:00:00"), **issued},  # before the window, still owed
        {"company_id": "unknown", "total_amount": 7},
    )
    c = b.companies(spark, {"id": "c1", "invoice_due_days": 14}, {"id": "idle"})
    assert rows(receivables.company_scorecard(o, c)) == [("c1", 14, 2, 400.0, 0.5, 40.0, 10.0)]


@pytest.mark.parametrize("n,pairs", [(15, []), (19, []), (20, [("p1", "p2", 20, 21, 20, 1.0)])])
def test_basket_pairs_need_twenty_orders(spark, n, pairs):
    o = b.orders(spark, *[{"id": f"o{i}"} for i in range(n + 1)])
    bought = [{"order_id": f"o{i}", "product_unit_variant_id": p} for i in range(n) for p in ("p2", "p1", "p1")]
    found = products.basket_pairs(o, b.lines(spark, *bought, {"order_id": f"o{n}"}))
    assert rows(found) == pairs


def test_price_consistency_ends_with_its_window(spark):
    o = b.orders(
        spark, {"id": "a"}, {"id": "b", "company_id": "c2"},
        {"id": "late", "company_id": "c2", "order_date": ts("2025-10-22 09:00:00")}, {"id": "late2", "order_date": ts("2025-10-22 09:00:00")},
    )
    li = b.lines(spark, *[{"order_id": i, "selling_price": p} for i, p in [("a", 10), ("b", 15), ("late", 99), ("late2", 1)]])
    found = pricing.price_consistency(o, li, b.products(spark, ("p1", "Kale")))
    assert [(r.week_start, r.min_price, r.max_price) for r in found.collect()] == [(d("2025-09-29"), 10.0, 15.0)]


def test_price_guardrail(spark):
    o = b.orders(spark, {"id": "o1"}, {"id": "gone", "deleted_at": NOON})
    li = b.lines(
        spark,
        *[{"id": i, "order_id": "o1", "selling_price": 8, "order_quantity": 2.5} for i in ("asked", "silent", "silent", "agreed", "equal", "unknown", "no cost")],
        {"id": "no quantity", "order_id": "o1", "selling_price": 8},
        {"id": "deleted", "order_id": "gone", "selling_price": 8},
    )
    prices = [("asked", 10, False), ("silent", 9, None), ("silent", 9, None), ("agreed", 10, True), ("equal", 8, None), ("unknown", None, None), ("no quantity", 9, None), ("deleted", 9, None)]
    costs = spark.createDataFrame([(i, b.dec(p), a) for i, p, a in prices], LINE_PURCHASE_COSTS)
    found = {r.line_id: (r.company_id, r.buying_price, r.override_refused, r.loss) for r in pricing.price_guardrail_breaches(o, li, costs).collect()}
    assert found == {"asked": ("c1", 10.0, True, 5.0), "silent": ("c1", 9.0, False, 2.5), "no quantity": ("c1", 9.0, False, None)}


def test_tables_load_with_declared_types_from_csv_and_from_integral_ids(spark, scratch):
    o = b.orders(spark, {"id": "1", "total_amount": 12.5, "on_time_delivery": True, "status": 'a "b", c'}, {"id": "2", "invoice_due_date": d("2025-10-11")})
    o.write.option("header", "true").option("escape", '"').csv(f"{scratch}/order_headers.csv")
    loaded = load_table(spark, "order_headers", f"{scratch}/order_headers.csv", "csv")
    assert loaded.dtypes == o.dtypes and sorted(rows(loaded)) == sorted(rows(o))
    spark.createDataFrame([(7, 3, "more")], "id long, driver_id long, note string").write.parquet(f"{scratch}/routes.parquet")
    assert rows(load_table(spark, "routes", f"{scratch}/routes.parquet")) == [("7", 3)]
