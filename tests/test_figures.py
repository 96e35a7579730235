"""Daily figures kept from changes equal those counted afresh from each export."""

import datetime as dt

import pytest

from ledgerlens.plans import figures
from ledgerlens.plans.figures import LINE_PARTS, PARTS, DailyFigures, line_shares, order_shares
from pyspark.sql import functions as F
from tests import builders as b


def afresh(orders, lines):
    sums = line_shares(lines).groupBy(F.col("order_id").alias("id")).agg(*[F.sum(c).alias(c) for c in LINE_PARTS])
    rows = order_shares(orders).join(sums, "id", "left").groupBy("order_day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in PARTS])
    return sorted(map(tuple, rows.collect()))


def kept(table, day):
    return sorted(tuple(r)[1:] for r in table.figures().where(F.col("export_date") == F.lit(day)).collect())


DAYS = [dt.date(2025, 10, day) for day in (7, 14, 21)]
MONDAY, TUESDAY = b.ts("2025-10-06 09:00:00"), b.ts("2025-10-07 09:00:00")
PAID = b.ts("2025-10-10 09:00:00")


def exports(spark):
    """Three exports: orders are paid, moved, cancelled, deleted, come back and vanish; lines change, move and go."""
    first = [{"id": "a", "order_date": MONDAY, "total_amount": 10}, {"id": "b", "order_date": MONDAY, "total_amount": 5, "invoice_paid_at": PAID}, {"id": "gone", "order_date": TUESDAY}]
    a, old, _ = first
    lines = [{"id": "x", "order_id": "a", "order_quantity": 3, "quantity_received": 2, "kgs_rescued": 1}, {"id": "y", "order_id": "b", "order_quantity": 4}, {"id": "z", "order_id": "late", "order_quantity": 8}]
    x, y, z = lines
    yield b.orders(spark, *first, a), b.lines(spark, *lines, x)
    yield (
        b.orders(spark, a | {"order_date": TUESDAY, "invoice_paid_at": PAID}, old | {"deleted_at": PAID}, {"id": "late", "order_date": TUESDAY, "total_amount": 1}),
        b.lines(spark, x | {"quantity_received": 3}, y | {"order_id": "a"}, z),
    )
    yield b.orders(spark, a | {"status": "Cancelled"}, old, {"id": "late", "order_date": TUESDAY, "total_amount": None}), b.lines(spark, x | {"deleted_at": PAID}, y)


def test_figures_follow_changes(spark, scratch):
    table = DailyFigures(spark, f"{scratch}/figures")
    for day, (orders, lines) in zip(DAYS, exports(spark), strict=True):
        table.take(orders, lines, day)
        expected = afresh(orders, lines)
        assert kept(table, day) == expected and expected
        before = table.exports()
        table.take(orders.limit(0), lines, day)
        assert table.exports() == before and kept(table, day) == expected
    changed = spark.read.parquet(f"{table.exports()[DAYS[2]]}/lines")
    assert {r.id for r in changed.collect()} == {"x", "z", "y"}
    with pytest.raises(ValueError):
        table.take(orders, lines, DAYS[0] - dt.timedelta(days=1))


def test_stopped_export_is_taken_again(spark, scratch, monkeypatch):
    table = DailyFigures(spark, f"{scratch}/figures")
    (orders, lines), (next_orders, next_lines), _ = exports(spark)
    table.take(orders, lines, DAYS[0])

    def stopped(*_):
        raise OSError("stopped by the test")

    monkeypatch.setattr(figures, "write_marker", stopped)
    with pytest.raises(OSError):
        table.take(next_orders, next_lines, DAYS[1])
    monkeypatch.undo()
    assert list(table.exports()) == DAYS[:1]
    table.take(next_orders, next_lines, DAYS[1])
    assert kept(table, DAYS[1]) == afresh(next_orders, next_lines)


def test_no_orders(spark, scratch):
    table = DailyFigures(spark, f"{scratch}/figures")
    assert table.figures().count() == 0
    table.take(b.orders(spark), b.lines(spark), DAYS[0])
    assert table.figures().count() == 0


def test_lines_are_shuffled_once_for_their_changes(spark, scratch):
    table = DailyFigures(spark, f"{scratch}/figures")
    (orders, lines), (_, next_lines), _ = exports(spark)
    table.take(orders, lines, DAYS[0])
    changes = table._changed_lines(next_lines)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.id, r.old and r.old.order_id, r.new and r.new.order_id) for r in changes.collect()} == {
        ("x", "a", None), ("x", None, "a"), ("y", "b", None), ("y", None, "a"),
    }
