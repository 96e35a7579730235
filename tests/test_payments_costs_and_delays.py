"""Hand-worked cases of the reports on payments, booked costs, delays, shared names and past reviews."""

import pytest

from ledgerlens.operators import customers, delivery, payments, pricing, review
from ledgerlens.sources.schemas import LINE_PURCHASE_COSTS, ORDER_DELIVERIES
from tests import builders as b
from tests.builders import d, ts


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def invoices(spark):
    """Of three invoices one is paid after 2 days, one after 4, and one is open for 3."""
    issued = {"invoice_issue_date": d("2025-10-01")}
    return b.orders(
        spark,
        {"id": "a", **issued, "invoice_paid_at": ts("2025-10-03 10:00:00")},
        {"id": "b", **issued, "invoice_paid_at": ts("2025-10-05 10:00:00")},
        {"id": "c", "invoice_issue_date": d("2025-10-18"), "invoice_paid_at": ts("2025-10-22 08:00:00"), "total_amount": 30},
        {"id": "other", "company_id": None, "invoice_issue_date": d("2025-10-05"), "invoice_paid_at": ts("2025-10-04 08:00:00")},
        {"id": "not issued yet", "invoice_issue_date": d("2025-10-22")},
    )


def test_open_invoices_count_until_their_age(spark, invoices):
    c = b.companies(spark, {"id": "c1", "invoice_due_days": 7})
    assert rows(payments.payment_survival_curve(invoices, c)) == [
        (None, 0, 1, 1, 0.0), (7, 2, 3, 1, pytest.approx(2 / 3)), (7, 4, 1, 1, 0.0)
    ]


def test_cash_is_expected_as_others_on_the_same_terms_paid(spark, invoices):
    c = b.companies(spark, {"id": "c1", "invoice_due_days": 7})
    expected = rows(payments.collections_forecast_weekly(invoices, c))
    assert [r[0] for r in expected] == list(range(1, 13))
    assert expected[0] == (1, d("2025-10-28"), pytest.approx(1), pytest.approx(30))
    assert all(r[2:] == (0, 0) for r in expected[1:])
    nothing = rows(payments.collections_forecast_weekly(invoices.where("false"), c))
    assert len(nothing) == 12 and all(r[2:] == (0, 0) for r in nothing)


def test_cost_basis_of_lines(spark):
    line = {"order_id": "o", "order_quantity": 5, "quantity_received": 4}
    li = b.lines(
        spark,
        {"id": "ordered", **line, "cogs": 50}, {"id": "ordered", **line, "cogs": 50},
        {"id": "received, 1% off", **line, "cogs": 40.4}, {"id": "more than 1% off", **line, "cogs": 40.41},
        {"id": "unit", "order_id": "o", "cogs": 10}, {"id": "no cost", **line}, {"id": "no order", **line, "order_id": "x", "cogs": 50},
    )
    costs = spark.createDataFrame([(r.id, b.dec(10), None) for r in li.collect()], LINE_PURCHASE_COSTS)
    assert set(rows(pricing.cogs_reconciliation(b.orders(spark, {"id": "o"}), li, costs))) == {
        (True, False, False, 1, 50.0, 0.0), (False, True, False, 1, 40.4, -9.6), (False, False, False, 1, 40.41, -9.59), (False, False, True, 1, 10.0, 0.0)
    }


def test_delay_is_counted_from_the_end_of_the_slot(spark):
    o = b.orders(
        spark,
        {"id": "late", "delivery_slot": "13:00 - 16:00", "on_time_delivery": True},
        {"id": "early", "delivery_slot": "13:00-16:00"},
        {"id": "on the dot", "delivery_slot": "10:00-13:00", "on_time_delivery": True},
        {"id": "no slot", "delivery_slot": "morning"}, {"id": "cancelled", "cancelled_at": ts("2025-10-01 08:00:00")}, {"id": "on its way"},
    )
    drops = [("late", "15:00"), ("late", "16:30"), ("early", "15:30"), ("on the dot", "13:00"), ("no slot", "13:00"), ("cancelled", "13:00")]
    monday = d("2025-10-20")
    deliveries = spark.createDataFrame(
        [(i, monday, ts(f"2025-10-20 {t}:00")) for i, t in drops] + [("on its way", monday, None)], ORDER_DELIVERIES
    )
    assert rows(delivery.delivery_delay_hours(o, deliveries)) == [
        (1, "10:00-13:00", 1, 0, 0.0, 0.0, 0.0, 0),
        (1, "13:00-16:00", 2, 1, 0.5, 0.0, pytest.approx(0.4), 1),
    ]


def test_accounts_that_share_a_name(spark):
    names = {"1": " JUA CAFÉ Limited ", "2": "Jua  Cafe, Ltd", "3": "Jua Cafe", "4": "...", "5": "!", "6": "Unlimited", "7": "Unltd"}
    c = b.companies(spark, *[{"id": i, "name": n} for i, n in names.items()])
    due = {"invoice_issue_date": d("2025-09-01"), "invoice_due_date": d("2025-10-20")}
    o = b.orders(spark, {"company_id": "2", "total_amount": 5, **due}, {"company_id": "2", **due}, {"company_id": "3", "total_amount": 9, **due})
    assert sorted(rows(customers.duplicate_company_accounts(c, o))) == [("1", "1", 2, 0.0, 5.0), ("2", "1", 2, 5.0, 5.0)]


def test_each_review_knows_only_its_past(spark):
    o = b.orders(
        spark,
        {"id": "midnight", "order_date": ts("2025-10-14 00:00:00"), "on_time_delivery": True},
        {"id": "morning", "order_date": ts("2025-10-14 09:00:00"), "status": "Cancelled", "on_time_delivery": False},
        {"id": "90 days", "order_date": ts("2025-07-16 00:00:00"), "invoice_issue_date": d("2025-09-01"),
         "invoice_due_date": d("2025-10-13"), "invoice_paid_at": ts("2025-10-14 10:00:00"), "total_amount": 8},
    )
    li = b.lines(spark, {"order_id": "morning", "order_quantity": 4, "quantity_received": 3})
    found = rows(review.weekly_review_history(o, li))
    assert len(found) == 52 and found[-1] == (d("2024-10-29"), 0, None, None, None, 0.0, None)
    assert found[:3] == [
        (d("2025-10-21"), 2, 0.5, 0.5, 0.75, 0.0, 43.0),
        (d("2025-10-14"), 2, 0.0, 1.0, None, 8.0, None),
        (d("2025-10-07"), 1, 0.0, None, None, 0.0, None),
    ]
