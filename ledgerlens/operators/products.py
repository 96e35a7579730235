"""Products and environmental impact: monthly impact, leaderboards, margins and baskets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import (
    AS_OF,
    LONG_DAYS,
    MEDIUM_DAYS,
    as_double,
    days_before,
    month_start,
    ratio,
    zero_if_null,
)
from ledgerlens.operators.orders import order_line_totals
from ledgerlens.session import work_table
from ledgerlens.sources.tables import lines_with_orders, live_lines, live_orders


def monthly_impact_counts(lines_with_month: DataFrame) -> DataFrame:
    """Rescued kg and CO2 sums (NULL as 0) per ``month`` of line rows that carry it."""
    return lines_with_month.groupBy("month").agg(
        F.sum(zero_if_null("kgs_rescued")).alias("_kgs"),
        F.sum(zero_if_null("co2_tonnes")).alias("_co2"),
    )


def finish_monthly_impact(counts: DataFrame) -> DataFrame:
    return counts.select(
        "month",
        as_double("_kgs").alias("kgs_rescued"),
        as_double("_co2").alias("co2_tonnes"),
    ).orderBy(F.desc("month"))


def window_months(orders: DataFrame, start, end) -> DataFrame:
    """Live window orders as (id, month)."""
    return live_orders(orders, start, end, ["order_date"]).select(
        "id", month_start().alias("month")
    )


def impact_monthly(
    orders: DataFrame,
    lines: DataFrame,
    start: dt.date | None = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = None,
) -> DataFrame:
    """Kilograms rescued and tonnes of CO2 avoided per month of the order date, newest first.

    Unrounded sums with NULL as 0, so a month whose values are all NULL shows 0. Lines are summed
    per order before the join with the orders of the window.
    """
    o = window_months(orders, start, end)
    per_order = order_line_totals(lines, o, "kgs_rescued", "co2_tonnes")
    joined = per_order.join(o, per_order["order_id"] == o["id"], "inner")
    return finish_monthly_impact(monthly_impact_counts(joined))


def impact_growth(
    orders: DataFrame,
    lines: DataFrame,
    start: dt.date | None = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = None,
) -> DataFrame:
    """Monthly impact with the change from the previous calendar month.

    The change is NULL when the previous calendar month has no row (the first month or after a gap),
    so the monthly rows are matched to the month before by a join on the date, not by position.
    """
    monthly = impact_monthly(orders, lines, start, end)
    prev = monthly.select(
        F.add_months(F.col("month"), 1).alias("month"),
        F.col("kgs_rescued").alias("_kgs_prev"),
        F.col("co2_tonnes").alias("_co2_prev"),
    )
    return (
        monthly.join(prev, "month", "left")
        .select(
            "month",
            "kgs_rescued",
            "co2_tonnes",
            (F.col("kgs_rescued") - F.col("_kgs_prev")).alias("kgs_change"),
            (F.col("co2_tonnes") - F.col("_co2_prev")).alias("co2_change"),
        )
        .orderBy(F.desc("month"))
    )


MEASURES = ["order_quantity", "quantity_received", "selling_price", "cogs", "kgs_rescued", "co2_tonnes"]


def _delivered_measures():
    received = zero_if_null("quantity_received")
    price = zero_if_null("selling_price")
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum(received * price).alias("_revenue"),
        F.sum(zero_if_null("cogs")).alias("_cogs"),
        F.sum(zero_if_null("order_quantity")).alias("_ordered"),
        F.sum(received).alias("_received"),
        F.sum(zero_if_null("kgs_rescued")).alias("_kgs"),
        F.sum(zero_if_null("co2_tonnes")).alias("_co2"),
    ]


def product_leaderboard(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = AS_OF,
    limit: int = 50,
) -> DataFrame:
    """The ``limit`` known products with the most delivered revenue, with margin, fill rate, impact.

    Received quantity does not fall back to ordered here. Products are aggregated first, then named
    by an inner join that drops unknown products, then ranked (ties to the lower id).
    """
    per_product = (
        lines_with_orders(lines, orders, [], start, end, ["product_unit_variant_id", *MEASURES])
        .groupBy("product_unit_variant_id")
        .agg(*_delivered_measures())
    )
    names = products.select(
        F.col("id").alias("product_unit_variant_id"), F.col("name").alias("product_name")
    )
    return (
        per_product.join(names, "product_unit_variant_id", "inner")
        .orderBy(F.desc_nulls_first("_revenue"), F.asc("product_unit_variant_id"))
        .limit(limit)
        .select(
            F.col("product_unit_variant_id").alias("product_id"),
            "product_name",
            as_double("_revenue").alias("revenue"),
            as_double(F.col("_revenue") - F.col("_cogs")).alias("gross_margin"),
            ratio(F.col("_received"), F.col("_ordered")).alias("fill_rate"),
            as_double("_kgs").alias("total_kgs_rescued"),
            as_double("_co2").alias("total_co2_tonnes"),
        )
    )


def product_monthly_performance(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Revenue, margin and fill rate per known product and month, without a top-k cut."""
    known = products.select(F.col("id").alias("product_id"))
    return (
        lines_with_orders(
            lines, orders, ["order_date"], start, end, ["product_unit_variant_id", *MEASURES]
        )
        .groupBy(month_start().alias("month"), F.col("product_unit_variant_id").alias("product_id"))
        .agg(*_delivered_measures())
        .join(known, "product_id", "left_semi")
        .select(
            "month",
            "product_id",
            "lines",
            as_double("_revenue").alias("revenue"),
            as_double(F.col("_revenue") - F.col("_cogs")).alias("gross_margin"),
            ratio(F.col("_received"), F.col("_ordered")).alias("fill_rate"),
        )
        .orderBy("month", "product_id")
    )


def gross_margin_monthly(
    orders: DataFrame,
    lines: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Monthly delivered revenue, cost and gross margin across all products, unknown ones included.

    Revenue and cost are summed per order first, so the join with the orders moves one row per order.
    """
    received = zero_if_null("quantity_received")
    per_order = (
        live_lines(lines, ["order_id", "quantity_received", "selling_price", "cogs"])
        .groupBy("order_id")
        .agg(
            F.sum(received * zero_if_null("selling_price")).alias("_revenue"),
            F.sum(zero_if_null("cogs")).alias("_cogs"),
        )
    )
    o = live_orders(orders, start, end, ["order_date"]).select("id", month_start().alias("month"))
    return (
        per_order.join(o, per_order["order_id"] == o["id"], "inner")
        .groupBy("month")
        .agg(F.sum("_revenue").alias("_revenue"), F.sum("_cogs").alias("_cogs"))
        .select(
            "month",
            as_double("_revenue").alias("revenue"),
            as_double("_cogs").alias("cogs"),
            as_double(F.col("_revenue") - F.col("_cogs")).alias("gross_margin"),
            ratio(F.col("_revenue") - F.col("_cogs"), F.col("_revenue")).alias("margin_share"),
        )
        .orderBy(F.desc("month"))
    )


def basket_pairs(
    orders: DataFrame,
    lines: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = AS_OF,
    min_orders: int = 20,
) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` window orders, with their lift.

    Baskets are the distinct products of each order and are built once. Only products that are in
    enough orders themselves can be in such a pair, so the others drop first; the pairs of what is
    left of each basket are added up before they are shuffled, which spreads a staple product's.
    lift = together * all_orders / (orders_a * orders_b), where all_orders counts window orders with
    at least one live line.
    """
    bought = work_table(
        lines_with_orders(lines, orders, [], start, end, ["product_unit_variant_id"])
        .select("order_id", F.col("product_unit_variant_id").alias("product")).distinct(),
        "baskets",
    )
    all_orders = bought.agg(F.count_distinct("order_id").cast("double").alias("all_orders"))
    common = bought.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    baskets = (
        bought.join(common, "product", "left_semi")
        .groupBy("order_id").agg(F.array_sort(F.collect_set("product")).alias("basket"))
    )
    pairs = (
        baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
        .select("product_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    a = common.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a"))
    b = common.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b"))
    expected = F.col("orders_a").cast("double") * F.col("orders_b").cast("double")
    return (
        pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(all_orders))  # one row
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("all_orders") / expected).alias("lift"),
        )
        .orderBy(F.desc("orders_together"), "product_a", "product_b")
    )
