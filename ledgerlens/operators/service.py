"""Weeks from which cancellations or late deliveries changed for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import is_cancelled, week_start
from ledgerlens.sources.tables import live_orders

LEAST_WEEKS = 4
PENALTY = 3.0


def stretches(n: np.ndarray, k: np.ndarray) -> list[tuple[int, int]]:
    """The cheapest cut of a series of weeks, ``k`` of ``n`` orders in each, as first and end weeks.

    A stretch costs ``PENALTY * ln(weeks of the series)`` and twice the surprise at its orders given its own
    share. The best cut up to a week builds on the best cuts up to all earlier ones.
    """
    weeks = len(n)
    if weeks < 2 * LEAST_WEEKS:
        return [(0, weeks)]
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (n, k))

    def surprise(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return -part * np.log(np.where(part > 0, part, whole) / whole)

    best, start = np.full(weeks + 1, np.inf), np.zeros(weeks + 1, int)
    best[0] = 0
    for end in range(LEAST_WEEKS, weeks + 1):
        from_ = np.arange(end - LEAST_WEEKS + 1)
        whole, part = n[end] - n[from_], k[end] - k[from_]
        cost = best[from_] + 2 * (surprise(part, whole) + surprise(whole - part, whole))
        start[end] = cost.argmin()
        best[end] = cost.min() + PENALTY * np.log(weeks)
    out, end = [], weeks
    while end:
        out.append((int(start[end]), end))
        end = int(start[end])
    return out[::-1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["measure", "company_id", "first_week", "last_week", "orders", "share"]
    types = [pa.string(), pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64()]
    for batch in batches:
        rows = []
        for measure, company, weeks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            n, k = np.array([w["n"] for w in weeks]), np.array([w["k"] for w in weeks])
            for a, b in stretches(n, k):
                total = int(n[a:b].sum())
                rows.append((measure, company, weeks[a]["week"], weeks[b - 1]["week"], total, int(k[a:b].sum()) / total))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def service_change_points(orders: DataFrame) -> DataFrame:
    """Stretches of weeks with a steady share of cancelled (``CANCELLED``) or late (``LATE``) orders.

    One series for all orders (``company_id`` NULL) and one per company, over the Monday weeks in which it has
    orders; stretches have four such weeks at least. Late orders are counted among those not cancelled whose
    delivery was rated. Orders without a company count in the series of all.
    """
    live = live_orders(orders, columns=["company_id", "order_date", "status", "cancelled_at", "on_time_delivery"])
    rated = F.col("cancelled_at").isNull() & F.col("on_time_delivery").isNotNull()
    one = F.lit(1)
    measures = F.array(
        F.struct(F.lit("CANCELLED").alias("measure"), one.alias("n"), F.when(is_cancelled(), 1).otherwise(0).alias("k")),
        F.struct(F.lit("LATE").alias("measure"), F.when(rated, 1).otherwise(0).alias("n"), F.when(rated & ~F.col("on_time_delivery"), 1).otherwise(0).alias("k")),
    )
    weekly = (
        live.select("company_id", week_start().alias("week"), F.inline(measures)).where("n > 0")
        .groupBy("measure", "company_id", "week").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    )
    overall = weekly.groupBy("measure", "week").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).withColumn("company_id", F.lit(None).cast("string"))
    series = weekly.where("company_id is not null").unionByName(overall).groupBy("measure", "company_id").agg(
        F.array_sort(F.collect_list(F.struct("week", "n", "k"))).alias("weeks")
    )
    return series.mapInArrow(_cut, "measure string, company_id string, first_week date, last_week date, orders long, share double")
