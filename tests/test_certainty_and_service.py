"""Bootstrap intervals, change points and daily summaries against plain versions of the same."""

import datetime as dt
import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.operators import certainty, service
from ledgerlens.plans import jobs
from ledgerlens.plans.summaries import DailySummaries, recent_windows
from tests import builders as b
from tests.compare import duckdb_result


def test_interval_covers_the_true_gap(spark, monkeypatch):
    """Late orders with a known chance, drawn again and again; about 95% of intervals hold the true gap."""
    monkeypatch.setattr(certainty, "REDRAWS", 1000)
    rng, covered = np.random.default_rng(5), 0
    for _ in range(400):
        late, other = int(rng.binomial(80, 0.3)), int(rng.binomial(300, 0.2))
        rows = [("AFTERNOON_LATE", *row) for row in ((True, 1.0, late), (True, 0.0, 80 - late), (False, 1.0, other), (False, 0.0, 300 - other))]
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["comparison", "grouped", "value", "n"])
        sides = {r["grouped"][0].as_py(): r["total"].to_numpy() / r["number"].to_numpy() for r in certainty.redrawn_sums([batch])}
        gaps = np.sort(sides[True] - sides[False])
        covered += gaps[25] <= 0.1 <= gaps[975]
    assert 0.91 <= covered / 400 <= 0.985


def test_gaps_by_hand(spark):
    friday, monday = b.ts("2025-10-03 09:00:00"), b.ts("2025-10-06 09:00:00")
    orders = b.orders(
        spark, {"coupon_id": "K", "total_amount": 30, "order_date": monday}, {"total_amount": 20, "order_date": monday}, {"total_amount": 10, "order_date": monday},
        {"delivery_slot": "13:00 - 16:00", "on_time_delivery": False, "order_date": friday}, {"delivery_slot": "13:00-16:00", "on_time_delivery": True, "order_date": monday},
        {"delivery_slot": None, "on_time_delivery": True, "order_date": friday}, {"on_time_delivery": False, "cancelled_at": friday, "order_date": friday},
    )
    got = {r.comparison: r for r in certainty.gap_confidence(orders).collect()}
    assert {k: (r.group_orders, r.other_orders, r.gap) for k, r in got.items()} == {
        "COUPON_VALUE": (1, 2, 1.0), "AFTERNOON_LATE": (2, 1, 0.5), "FRIDAY_AFTERNOON_LATE": (1, 2, 1.0),
    }
    assert (got["COUPON_VALUE"].low, got["COUPON_VALUE"].high, got["AFTERNOON_LATE"].low, got["AFTERNOON_LATE"].high) == (0.5, 2.0, 0.0, 1.0)
    assert [tuple(r)[1:] for r in certainty.gap_confidence(orders.limit(0)).collect()] == [(0, 0, None, None, None)] * 3


def cost(n, k, weeks):
    k, n = sum(k), sum(n)
    return 3 * math.log(weeks) - 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)


@pytest.mark.parametrize("seed", range(6))
def test_cheapest_cut_of_all(seed):
    rng = np.random.default_rng(seed)
    weeks = 13 + seed
    n = rng.integers(1, 40, weeks)
    k = rng.binomial(n, np.where(np.arange(weeks) < 6, 0.1, 0.5 if seed % 2 else 0.1))
    cuts = [c for m in range(weeks // 4) for c in itertools.combinations(range(4, weeks - 3), m) if all(y - x >= 4 for x, y in zip((0, *c), (*c, weeks)))]
    total = {c: sum(cost(n[x:y], k[x:y], weeks) for x, y in zip((0, *c), (*c, weeks))) for c in cuts}
    found = service.stretches(n, k)
    assert math.isclose(total[tuple(a for a, _ in found[1:])], min(total.values())) and (len(found) > 1) == bool(seed % 2)


def test_planted_shift_and_short_series(spark):
    weeks = [b.ts("2025-01-06 09:00:00") + dt.timedelta(weeks=i) for i in range(16)]
    rows = [{"order_date": w, "company_id": "c1", "status": "Cancelled" if i >= 9 and j < 6 else "ok"} for i, w in enumerate(weeks) for j in range(8)]
    rows += [{"order_date": w, "company_id": None, "on_time_delivery": False} for w in weeks[:3]]
    got = {tuple(r) for r in service.service_change_points(b.orders(spark, *rows)).collect()}
    day = [w.date() for w in weeks]
    assert got == {
        ("CANCELLED", "c1", day[0], day[8], 72, 0.0), ("CANCELLED", "c1", day[9], day[15], 56, 0.75), ("LATE", None, day[0], day[2], 3, 1.0),
        ("CANCELLED", None, day[0], day[8], 75, 0.0), ("CANCELLED", None, day[9], day[15], 56, 0.75),
    }


def test_windows_are_near_the_exact_figures(spark, data_root):
    source = f"{data_root}/sf0.01"
    exact = duckdb_result("""
        WITH live AS (SELECT DISTINCT id, order_date::DATE AS day, company_id, total_amount::DOUBLE AS a FROM order_headers WHERE deleted_at IS NULL)
        SELECT e::DATE AS end_day, d AS days, count(id) AS n, count(DISTINCT company_id) AS c, list(a) FILTER (a IS NOT NULL) AS amounts
        FROM range(DATE '2025-07-23', DATE '2025-10-22', INTERVAL 1 DAY) AS t(e), (VALUES (7), (30), (90), (180), (365)) AS s(d)
        LEFT JOIN live ON day <= e::DATE AND day > e::DATE - d::INTEGER GROUP BY ALL""", source)
    expected = {(r.end_day.date() if hasattr(r.end_day, "date") else r.end_day, r.days): r for r in exact.itertuples()}
    got = jobs.rolling_windows_approx(spark, source).collect()
    assert len(got) == len(expected) == 455
    for r in got:
        e = expected[r.end_day, r.days]
        assert r.orders == e.n and abs(r.active_companies - e.c) <= 0.05 * e.c
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount)):
            amounts = np.array(e.amounts)
            assert v in amounts and (amounts < v).mean() <= q + 0.01 and (amounts <= v).mean() >= q - 0.01


def test_late_orders_change_only_their_day(spark, scratch):
    table = DailySummaries(spark, f"{scratch}/days")
    rows = [{"id": "a", "total_amount": 5}, {"id": "b", "order_date": b.ts("2025-10-02 09:00:00")}]
    table.update(b.orders(spark, *rows))
    table.update(b.orders(spark, *rows, {"id": "late", "total_amount": 7}, {"id": "late", "total_amount": 7}))
    assert {(r.day.day, r.orders, r.version) for r in spark.read.parquet(f"{scratch}/days/*").collect()} == {(1, 1, 0), (2, 1, 0), (1, 2, 1)}
    table.update(b.orders(spark, rows[0]))
    asked = recent_windows(spark, dt.date(2025, 10, 3), back=0, lengths=(2, 3))
    assert sorted(tuple(r)[1:] for r in table.windows(asked).collect()) == [(2, 0, 0.0, None, None), (3, 1, 1.0, 5.0, 5.0)]
