"""Predictions on weeks and orders that the models have not seen."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import demand, predictions
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import day_start, load_tables
from tests import builders as b


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.1")


def test_forecasts_beat_last_weeks_value(tables):
    """The four weeks before the last ones, forecast from what came before them."""
    then = dt.date(2025, 9, 22)
    rows = demand.demand_forecast_weekly(tables.orders, tables.lines, tables.products, then).collect()
    later = demand.lines_with_orders(tables.lines, tables.orders, ["order_date"], line_columns=["product_unit_variant_id", "order_quantity"])
    week = F.date_trunc("week", "order_date").cast("date")
    sold = {(r[0], r[1]): float(r[2] or 0) for r in later.groupBy("product_unit_variant_id", week).agg(F.sum("order_quantity")).collect()}
    ours = sum(abs(r.forecast_qty - sold.get((r.product_id, r.week_start), 0)) for r in rows)
    naive = sum(abs(sold.get((r.product_id, then - dt.timedelta(weeks=1)), 0) - sold.get((r.product_id, r.week_start), 0)) for r in rows)
    assert len({r.week_start for r in rows}) == 4 and ours < 0.9 * naive


def test_seasons_are_found():
    weeks = np.arange(60)
    sales = 100 * np.where(weeks % 4 == 0, 2.0, 0.7)
    assert np.abs(demand.forecast(sales, 4) - [200, 70, 70, 70]).max() < 12
    assert demand.forecast(np.array([3.0, 5.0]), 2).tolist() == [4.0, 4.0]
    assert demand.forecast(np.zeros(30), 1).tolist() == [0.0]


def test_late_chances_are_calibrated_on_later_orders(tables):
    known = predictions.delivery_features(tables.orders, tables.route_orders, tables.routes).where("late is not null").cache()
    split = day_start(dt.date(2025, 7, 1))
    model = predictions.fit_late_model(known.where(F.col("order_date") < split))
    rows = np.array(predictions.late_chances(model, known.where(F.col("order_date") >= split)).select("late_chance", "late").collect())
    assert abs(rows[:, 0].mean() - rows[:, 1].mean()) < 0.02
    low, high = np.array_split(rows[rows[:, 0].argsort()], 5)[:: 4]
    assert high[:, 1].mean() > low[:, 1].mean() + 0.04 and abs(high[:, 0].mean() - high[:, 1].mean()) < 0.05


def test_later_ratings_change_nothing(spark):
    past = [{"id": f"p{i}", "order_date": b.ts("2025-09-01 09:00:00"), "on_time_delivery": i % 3 > 0, "delivery_slot": "07:00-10:00" if i % 2 else None} for i in range(60)]
    open_ = [{"id": "open", "order_date": b.ts("2025-10-20 09:00:00")}]
    later = [{"id": f"l{i}", "order_date": b.ts("2025-10-19 09:00:00"), "on_time_delivery": False} for i in range(60)]
    links, routes = b.route_orders(spark, ("r1", "ORD-open"), ("r2", "ORD-open")), b.routes(spark, ("r1", 1))
    chances = [predictions.late_delivery_model(b.orders(spark, *past, *open_, *more), links, routes).collect() for more in ([], later)]
    assert chances[0] == chances[1] and [r.id for r in chances[0]] == ["open"] and 0.1 < chances[0][0].late_chance < 0.6
    assert predictions.late_delivery_model(b.orders(spark, *open_), links, routes).first().late_chance is None


def test_cancel_chances_hold_for_later_orders(tables):
    known = predictions.cancel_features(tables.orders).cache()
    split = day_start(dt.date(2025, 7, 1))
    model = predictions.fit_cancel_model(known.where(F.col("order_date") < split))
    rows = np.array(predictions.cancel_chances(model, known.where(F.col("order_date") >= split)).select("cancel_chance", "cancelled").collect())
    assert len(rows) > 1000 and abs(rows[:, 0].mean() - rows[:, 1].mean()) < 0.02


def test_companies_that_cancel_often_are_a_risk(spark):
    """Company a cancels every other order and b none; what happens within the last week is not known yet."""
    rows = [
        {"id": f"{c}{i}", "company_id": c, "order_date": b.ts(f"2025-0{1 + i // 28}-{1 + i % 28:02} 09:00:00"), "status": "cancelled" if c == "a" and i % 2 else "delivered"}
        for c in "ab" for i in range(140)
    ]
    new = [{"id": f"new {c}", "company_id": c, "order_date": b.ts("2025-10-20 09:00:00")} for c in ("a", "b", None)]
    late = [{"id": f"late{i}", "company_id": "b", "order_date": b.ts("2025-10-19 09:00:00"), "cancelled_at": b.ts("2025-10-19 10:00:00")} for i in range(50)]
    found = [{r.id: r.cancel_chance for r in predictions.cancel_risk_model(b.orders(spark, *rows, *new, *more)).collect()} for more in ([], late)]
    assert len(found[0]) == 283 and found[0]["new a"] > 0.35 and found[0]["new b"] < 0.1 and found[0]["new b"] < found[0]["new None"] < found[0]["new a"]
    assert all(abs(found[1][i] - x) < 1e-6 for i, x in found[0].items())
    assert {r.cancel_chance for r in predictions.cancel_risk_model(b.orders(spark, *new)).collect()} == {None}
    assert predictions.cancel_risk_model(b.orders(spark)).collect() == []


def invoices(spark, unpaid):
    days = [10, 12, 14, 16, 18, 20, 22, 25] * 4
    paid = [{"id": f"p{i}", "invoice_issue_date": b.d("2025-08-01"), "invoice_paid_at": b.ts("2025-08-01 12:00:00") + dt.timedelta(days=n)} for i, n in enumerate(days)]
    return b.orders(spark, *paid, *[{"id": f"u{i}", "invoice_issue_date": b.d("2025-08-01")} for i in range(unpaid)], {"id": "new", "invoice_issue_date": b.d("2025-10-20")})


def test_open_invoices_make_payment_later(spark):
    companies = b.companies(spark, {"id": "c1", "invoice_due_days": 14})
    few, many = ({r.id: r for r in predictions.payment_delay_model(invoices(spark, n), companies).collect()} for n in (0, 20))
    assert 12 < few["new"].days_to_pay < 22 and many["new"].days_to_pay > few["new"].days_to_pay + 5
    assert many["u1"].days_to_pay > many["u1"].days_open == 81
    assert predictions.payment_delay_model(b.orders(spark, {"invoice_issue_date": b.d("2025-10-01")}), companies).first().days_to_pay is None


def test_days_to_pay_on_invoices_paid_later(tables):
    then = dt.date(2025, 6, 1)
    guess = predictions.payment_delay_model(tables.orders, tables.companies, then).where("days_open <= 3")
    paid = tables.orders.where("invoice_paid_at is not null").select("id", F.date_diff("invoice_paid_at", "invoice_issue_date").alias("took")).distinct()
    before = np.array([(r.took, r.days_to_pay) for r in guess.join(paid, "id").collect()])
    assert len(before) > 100 and 0.35 < (before[:, 0] < before[:, 1]).mean() < 0.7


def test_clusters_are_the_same_however_rows_are_stored(spark, tables):
    first = {r.company_id: r for r in predictions.payment_behaviour_clusters(tables.orders, tables.companies).collect()}
    again = {r.company_id: r.cluster for r in predictions.payment_behaviour_clusters(tables.orders.repartition(13), tables.companies.repartition(3)).collect()}
    assert {k: r.cluster for k, r in first.items()} == again and len(set(again.values())) == predictions.CLUSTERS
    days = [np.mean([r.days_to_pay for r in first.values() if r.cluster == c]) for c in (0, predictions.CLUSTERS - 1)]
    assert days[0] < days[1]
    assert predictions.payment_behaviour_clusters(b.orders(spark), b.companies(spark)).count() == 0


def test_jobs_return_rows(spark, data_root):
    for name in ("demand_forecast_weekly", "late_delivery_model", "payment_delay_model", "payment_behaviour_clusters"):
        assert getattr(jobs, name)(spark, f"{data_root}/sf0.01").count() > 0
