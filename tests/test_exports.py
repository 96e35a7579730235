"""Taking in exports: versions of changed rows, and CSV files with declared types."""

import datetime as dt
import os

import pytest
from ledgerlens.plans.history import RowHistory
from ledgerlens.sources.schemas import ORDER_HEADERS
from tests import builders as b

FIRST, SECOND, THIRD = dt.date(2025, 10, 7), dt.date(2025, 10, 14), dt.date(2025, 10, 21)


def seen(history):
    return sorted(((r.id, r.status, r.valid_from, r.valid_to) for r in history.versions().collect()), key=str)


def test_changed_orders_get_a_new_version(spark, scratch):
    history = RowHistory(spark, f"file://{scratch}/orders", ORDER_HEADERS)
    assert seen(history) == []
    first = b.orders(spark, {"id": "1", "status": None}, {"id": "1", "status": None}, {"id": "2", "status": "open"})
    second = b.orders(spark, {"id": "1", "status": "paid"}, {"id": "2", "status": "open"}, {"id": "3", "status": "open"})
    history.take(first, FIRST)
    history.take(second, SECOND)
    history.take(first, THIRD)  # order 1 changes back, and 3 is missing
    expected = sorted([
        ("1", None, FIRST, SECOND), ("1", None, THIRD, None), ("1", "paid", SECOND, THIRD),
        ("2", "open", FIRST, None), ("3", "open", SECOND, None),
    ], key=str)
    assert seen(history) == expected
    for export, day in ((first, FIRST), (second, SECOND), (first, THIRD)):
        history.take(export, day)
    assert seen(history) == expected
    with pytest.raises(ValueError, match="2025-10-07"):
        history.take(second, FIRST)


def test_an_export_that_was_stopped_is_taken_again(spark, scratch):
    history = RowHistory(spark, f"{scratch}/orders", ORDER_HEADERS)
    history.take(b.orders(spark, {"id": "1", "status": "open"}), FIRST)
    changed = b.orders(spark, {"id": "1", "status": "paid"})
    history.take(changed, SECOND)
    (version,) = os.listdir(f"{scratch}/orders/{SECOND}")
    os.remove(f"{scratch}/orders/{SECOND}/{version}/_SUCCESS")  # as if the job had ended before its last step
    assert seen(history) == [("1", "open", FIRST, None)]
    history.take(changed, SECOND)
    assert seen(history) == [("1", "open", FIRST, SECOND), ("1", "paid", SECOND, None)]


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as out:
        out.write(text)
