"""Orders taken despite a credit hold, and orders matched to hand-typed numbers, worked by hand."""

import datetime as dt

import pytest

from ledgerlens.operators.credit import orders_despite_credit_hold
from ledgerlens.operators.route_links import match_sheets, nearest_orders, number_code, sheet_links
from ledgerlens.sources.schemas import LOADING_SHEETS
from tests import builders as b


def owed(key, due, paid=None, issued="2025-01-01", **more):
    """An old order whose invoice may be in arrears."""
    return {"id": key, "order_date": b.ts("2025-01-01 08:00:00"), "total_amount": 100, "invoice_issue_date": b.d(issued),
            "invoice_due_date": b.d(due), "invoice_paid_at": paid and b.ts(paid)} | more


def placed(key, moment, **more):
    return {"id": key, "order_date": b.ts(moment), "total_amount": 7} | more


def found(spark, *rows):
    return {r.id: (r.arrears_invoices, r.arrears_amount, r.oldest_days) for r in orders_despite_credit_hold(b.orders(spark, *rows)).collect()}


def test_the_thirtieth_day_and_the_moment_of_payment(spark):
    got = found(
        spark, owed("bill", "2025-02-01", "2025-03-10 12:00:00"),
        placed("day 29", "2025-03-02 23:59:59"), placed("day 30", "2025-03-03 00:00:00"), placed("before", "2025-03-10 11:59:59"),
        placed("at payment", "2025-03-10 12:00:00"), placed("after", "2025-03-11 09:00:00"),
    )
    assert got == {"day 30": (1, 100.0, 30), "before": (1, 100.0, 37)}


def test_only_invoices_issued_unpaid_and_of_the_company_count(spark):
    got = found(
        spark, owed("old", "2025-02-01", total_amount=None), owed("twice", "2025-02-03"), owed("twice", "2025-02-03"),
        owed("late issue", "2025-01-20", issued="2025-04-01"), owed("other", "2025-01-15", company_id="c2"),
        owed("deleted", "2025-01-02", deleted_at=b.ts("2025-01-03 00:00:00")), owed("nobody's", "2025-01-02", company_id=None),
        owed("paid that day", "2025-01-31", "2025-03-31 10:00:00"), owed("paid early", "2025-01-10", "2024-12-01 10:00:00"),
        placed("march", "2025-03-31 09:00:00"), placed("march, later", "2025-03-31 10:00:01", status="cancelled"), placed("april", "2025-04-01 00:00:00"),
        placed("no company", "2025-04-01 00:00:00", company_id=None), placed("far", "2029-01-01 00:00:00"),
    )
    assert got == {"march": (3, 200.0, 59), "march, later": (2, 100.0, 58), "april": (3, 200.0, 71), "far": (3, 200.0, 1442)}


def test_numbers_are_compared_without_their_dress(spark):
    typed = ["ORD-10002389", "ord 10002389", " Ord–10002389", "10002389", "ORD", None, "-"]
    rows = spark.createDataFrame([(t,) for t in typed], "t string").select(number_code("t")).collect()
    assert [r[0] for r in rows] == ["10002389"] * 4 + ["", None, ""]


@pytest.mark.parametrize("typed,outcome,edits,order", [
    ("ORD-10002389", "MATCHED", 0, "a"), ("ord1002389", "MATCHED", 1, "a"), ("ORD-1000238O", "AMBIGUOUS", 1, None), ("10002839", "MATCHED", 2, "a"),
    ("ORD-100023811", "AMBIGUOUS", 2, None), ("77777777", "NONE", None, None), (None, "NONE", None, None), ("ORD", "NONE", None, None), ("1" * 300, "NONE", None, None),
])
def test_planted_typing_errors(spark, typed, outcome, edits, order):
    orders = b.orders(
        spark, *[{"id": k, "order_number": f"ORD-{n}", "order_date": b.ts(f"2025-06-0{day} 10:00:00"), "company_id": c} for k, n, day, c in [
            ("a", 10002389, 2, "c1"), ("b", 10002385, 1, "c1"), ("too old", 10002380, 1, "c2"), ("next day", 77777777, 6, "c1"), ("elsewhere", 77777777, 4, "c2"),
        ]],
    )
    rows = [("s", "r1", "c1", dt.date(2025, 6, 4), typed)] * 2
    got = match_sheets(spark.createDataFrame(rows, LOADING_SHEETS), orders)
    assert [tuple(r) for r in got.collect()] == [("s", "r1", outcome, edits, order)]
    assert [tuple(r) for r in sheet_links(got, orders).collect()] == ([("r1", "ORD-10002389")] if order else [])


def test_only_orders_that_an_entry_may_mean_are_compared_by_similar_texts(spark):
    entries = spark.createDataFrame([], "entry_id string, company_id string, load_date date, code string")
    orders = spark.createDataFrame([], "place bigint, company_id string, day date, code string")
    plan = nearest_orders(entries, orders, 2)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "SortAggregate" not in plan
