"""Order health and fulfilment: daily health, weekly fill rate, the daily KPI board and 7-day rolls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import (
    AS_OF,
    SHORT_DAYS,
    as_double,
    count_ratio,
    days_before,
    delivered_quantity,
    is_cancelled,
    mean,
    order_day,
    ordered_quantity,
    ratio,
    week_start,
    zero_if_null,
)
from ledgerlens.sources.tables import (
    day_start,
    distinct_by_id,
    live_lines,
    live_orders,
    live_rows,
    order_window,
)


def _health_aggregates():
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("_total"),
        F.count("total_amount").alias("_amounts"),
        F.count_if(is_cancelled()).alias("_cancelled"),
        F.count_if(F.col("on_time_delivery")).alias("_on_time"),
        F.count("on_time_delivery").alias("_flags"),
    ]


HEALTH_COLUMNS = ["order_date", "total_amount", "status", "cancelled_at", "on_time_delivery"]


def daily_health_counts(live: DataFrame) -> DataFrame:
    """Additive per-day counts and sums behind :func:`order_health_daily`."""
    return live.groupBy(order_day().alias("order_day")).agg(*_health_aggregates())


def finish_daily_health(counts: DataFrame) -> DataFrame:
    """Rates and means from :func:`daily_health_counts`, newest day first."""
    return counts.select(
        "order_day",
        "orders",
        as_double("_total").alias("total_amount"),
        mean(F.col("_total"), F.col("_amounts")).alias("avg_order_value"),
        count_ratio(F.col("_cancelled"), F.col("orders")).alias("cancel_rate"),
        count_ratio(F.col("_on_time"), F.col("_flags")).alias("on_time_rate"),
    ).orderBy(F.desc("order_day"))


def order_health_daily(
    orders: DataFrame,
    start: dt.date | None = days_before(AS_OF, SHORT_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Daily order count, value, cancel rate and on-time rate, newest day first.

    Cancelled means a cancellation time or a status containing 'cancel' in any case. The on-time
    rate is true flags over non-NULL flags and is NULL on a day without flags. Days without orders
    have no row. ``end`` is compared as midnight, so only orders placed at 00:00 on it count.
    """
    return finish_daily_health(daily_health_counts(live_orders(orders, start, end, HEALTH_COLUMNS)))


def order_line_totals(lines: DataFrame, orders: DataFrame, *measures: str) -> DataFrame:
    """Per ``id`` of ``orders``: live line count and the sums of ``measures`` with NULL as 0.

    Lines of other orders drop first, before any other shuffle. What is left lies together by order,
    and so do its distinct lines, its sums and a join with the orders.
    """
    lines = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    aggs = [F.count(F.lit(1)).alias("lines")]
    for m in measures:
        aggs.append(F.sum(zero_if_null(m)).alias(m))
    return live_lines(lines, ["order_id", *measures]).groupBy("order_id").agg(*aggs)


def weekly_fill_counts(lines_with_week: DataFrame) -> DataFrame:
    """Ordered and received sums (NULL as 0) per ``week_start`` of line rows that carry it."""
    return lines_with_week.groupBy("week_start").agg(
        F.sum(ordered_quantity()).alias("_ordered"),
        F.sum(delivered_quantity()).alias("_received"),
    )


def finish_weekly_fill(counts: DataFrame) -> DataFrame:
    return counts.select(
        "week_start",
        as_double("_ordered").alias("ordered_qty"),
        as_double("_received").alias("received_qty"),
        ratio(F.col("_received"), F.col("_ordered")).alias("fill_rate"),
    ).orderBy(F.desc("week_start"))


def window_weeks(orders: DataFrame, start, end) -> DataFrame:
    """Live window orders as (id, week_start)."""
    return live_orders(orders, start, end, ["order_date"]).select(
        "id", week_start().alias("week_start")
    )


def fill_rate_weekly(
    orders: DataFrame,
    lines: DataFrame,
    start: dt.date | None = days_before(AS_OF, SHORT_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Ordered and received quantity per Monday week of the order date, with the fill rate.

    Live lines of live orders in the window; cancelled orders count. Each NULL quantity is 0 on its
    own. The fill rate is received over ordered, NULL when nothing was ordered and never capped.
    Lines are summed per order first, so the join moves one row per order.
    """
    o = window_weeks(orders, start, end)
    per_order = order_line_totals(lines, o, "order_quantity", "quantity_received")
    joined = per_order.join(o, per_order["order_id"] == o["id"], "inner")
    return finish_weekly_fill(weekly_fill_counts(joined))


def daily_kpi_board(
    orders: DataFrame,
    lines: DataFrame,
    start: dt.date | None = days_before(AS_OF, SHORT_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """One row per order day: order count, cancel and on-time rates, fill rate and rescued kg.

    Order measures follow :func:`order_health_daily`; line measures come from the live lines of that
    day's orders. A day whose orders have no lines has a NULL fill rate and 0 kg.
    """
    o = live_orders(orders, start, end, HEALTH_COLUMNS).select(
        "id", "status", "cancelled_at", "on_time_delivery", order_day().alias("order_day")
    )
    per_order = order_line_totals(lines, o, "order_quantity", "quantity_received", "kgs_rescued")
    return (
        o.join(per_order, o["id"] == per_order["order_id"], "left")
        .groupBy("order_day")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(is_cancelled()).alias("_cancelled"),
            F.count_if(F.col("on_time_delivery")).alias("_on_time"),
            F.count("on_time_delivery").alias("_flags"),
            F.sum("order_quantity").alias("_ordered"),
            F.sum("quantity_received").alias("_received"),
            F.sum("kgs_rescued").alias("_kgs"),
        )
        .select(
            "order_day",
            "orders",
            count_ratio(F.col("_cancelled"), F.col("orders")).alias("cancel_rate"),
            count_ratio(F.col("_on_time"), F.col("_flags")).alias("on_time_rate"),
            ratio(F.col("_received"), F.col("_ordered")).alias("fill_rate"),
            as_double(F.coalesce(F.col("_kgs"), F.lit(0))).alias("kgs_rescued"),
        )
        .orderBy(F.desc("order_day"))
    )


def calendar(spark_df: DataFrame, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """Every calendar day from ``start`` to ``end`` inclusive, one row each."""
    return spark_df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name)
    )


def order_health_rolling_7d(
    orders: DataFrame,
    start: dt.date = days_before(AS_OF, SHORT_DAYS),
    end: dt.date = AS_OF,
    days: int = 7,
) -> DataFrame:
    """Rolling seven-day order count, cancel rate and on-time rate for every day of the window.

    The rolling set of day d is the live orders placed on the calendar days d-6 to d, so days before
    the window feed its first week. Orders are first reduced to one row per day; each daily row is
    then credited to the seven days it rolls into and summed, which keeps the work distributed.
    Every day of the window has a row, with rates NULL when nothing falls in its set.
    """
    lookback = days_before(start, days - 1)
    daily = (
        distinct_by_id(
            live_rows(orders).where(
                (F.col("order_date") >= day_start(lookback))
                & (F.col("order_date") < day_start(end + dt.timedelta(days=1)))
            ),
            HEALTH_COLUMNS,
        )
        .groupBy(order_day().alias("d"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_cancelled()).alias("c"),
            F.count_if(F.col("on_time_delivery")).alias("t"),
            F.count("on_time_delivery").alias("f"),
        )
    )
    rolled = (
        daily.select(
            F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("day"),
            "n",
            "c",
            "t",
            "f",
        )
        .groupBy("day")
        .agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("t").alias("t"), F.sum("f").alias("f"))
    )
    spine = calendar(orders, start, end)
    return (
        spine.join(rolled, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("n"), F.lit(0)).cast(T.LongType()).alias("orders"),
            count_ratio(F.col("c"), F.col("n")).alias("cancel_rate"),
            count_ratio(F.col("t"), F.col("f")).alias("on_time_rate"),
        )
        .orderBy("day")
    )


__all__ = [
    "order_health_daily",
    "fill_rate_weekly",
    "daily_kpi_board",
    "order_health_rolling_7d",
    "order_line_totals",
    "calendar",
    "live_rows",
    "order_window",
]
