"""Headline figures of the weekly review, week by week, each as it stood on its own date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import (
    AS_OF,
    LONG_DAYS,
    SHORT_DAYS,
    as_double,
    count_ratio,
    days_before,
    days_to_pay,
    is_cancelled,
    order_day,
    ratio,
    zero_if_null,
)
from ledgerlens.operators.orders import HEALTH_COLUMNS, order_line_totals
from ledgerlens.sources.tables import live_orders


def _counted(rows: DataFrame, first: Column, last: Column, as_of: dt.date, weeks: int) -> DataFrame:
    """Rows that some review counts, with ``lo`` and ``hi``: the reviews dated from ``first`` to ``last``.

    Reviews are numbered back from the latest one, 0. ``last`` is NULL for rows that count ever since.
    """
    lo = F.greatest(F.lit(0), F.ceil(F.datediff(F.lit(as_of), last) / 7)).cast("int")
    hi = F.least(F.lit(weeks - 1), F.floor(F.datediff(F.lit(as_of), first) / 7)).cast("int")
    return rows.withColumns({"lo": lo, "hi": hi}).where("lo <= hi")


def _per_review(sums: DataFrame) -> DataFrame:
    """From sums per span of reviews to one row per span and review."""
    return sums.select("*", F.explode(F.sequence("lo", "hi")).alias("back")).drop("lo", "hi")


def weekly_review_history(
    orders: DataFrame, lines: DataFrame, as_of: dt.date = AS_OF, weeks: int = 52
) -> DataFrame:
    """Orders, service rates, overdue value and days to pay as of each of the last ``weeks`` weeks.

    A review covers orders from 90 days before its date (365 for days to pay) up to its midnight, and
    knows only the payments made before its date. Rows are never repeated per review: each falls into
    a span of reviews, sums are taken per span, and only these, a few thousand at most, are spread.
    """
    oldest = days_before(as_of, 7 * (weeks - 1))
    midnight = F.col("order_date") == order_day().cast(T.TimestampNTZType())
    first_review = F.when(midnight, order_day()).otherwise(F.date_add(order_day(), 1))

    recent = _counted(
        live_orders(orders, days_before(oldest, SHORT_DAYS), as_of, HEALTH_COLUMNS),
        first_review, F.date_add(order_day(), SHORT_DAYS), as_of, weeks,
    )
    service = _per_review(
        recent.groupBy("lo", "hi").agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.count_if("on_time_delivery").alias("on_time"),
            F.count("on_time_delivery").alias("flags"),
        )
    ).groupBy("back").agg(*[F.sum(c).alias(c) for c in ("orders", "cancelled", "on_time", "flags")])

    spans = recent.select("id", "lo", "hi")
    totals = order_line_totals(lines, spans, "order_quantity", "quantity_received")
    filled = _per_review(
        totals.join(spans, totals["order_id"] == spans["id"])
        .groupBy("lo", "hi")
        .agg(F.sum("order_quantity").alias("ordered"), F.sum("quantity_received").alias("received"))
    ).groupBy("back").agg(F.sum("ordered").alias("ordered"), F.sum("received").alias("received"))

    invoices = live_orders(
        orders, None, None, ["order_date", "total_amount", "invoice_issue_date", "invoice_due_date", "invoice_paid_at"]
    ).where(F.col("invoice_issue_date").isNotNull())
    paid_day = F.to_date("invoice_paid_at")
    overdue = _per_review(
        _counted(
            invoices.where(F.col("invoice_due_date").isNotNull()),
            F.greatest("invoice_issue_date", F.date_add("invoice_due_date", 1)), paid_day, as_of, weeks,
        )
        .groupBy("lo", "hi")
        .agg(F.sum(zero_if_null("total_amount")).alias("overdue"))
    ).groupBy("back").agg(F.sum("overdue").alias("overdue"))
    paid = _per_review(
        _counted(
            invoices.where(F.col("invoice_paid_at").isNotNull() & F.col("order_date").isNotNull()),
            F.greatest(first_review, F.date_add(paid_day, 1)), F.date_add(order_day(), LONG_DAYS), as_of, weeks,
        )
        .groupBy("lo", "hi", days_to_pay().alias("days"))
        .agg(F.count(F.lit(1)).alias("n"))
    ).groupBy("back").agg(F.percentile("days", 0.5, F.col("n")).alias("median_days_to_pay"))

    reviews = orders.sparkSession.range(weeks).select(F.col("id").cast("int").alias("back"))
    for part in (service, filled, overdue, paid):
        reviews = reviews.join(part, "back", "left")
    return reviews.select(
        F.date_sub(F.lit(as_of), 7 * F.col("back")).alias("as_of"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        count_ratio(F.col("cancelled"), F.col("orders")).alias("cancel_rate"),
        count_ratio(F.col("on_time"), F.col("flags")).alias("on_time_rate"),
        ratio(F.col("received"), F.col("ordered")).alias("fill_rate"),
        as_double(F.coalesce("overdue", F.lit(0))).alias("overdue_amount"),
        "median_days_to_pay",
    ).orderBy(F.desc("as_of"))
