"""Pricing audits and coupon performance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import (
    AS_OF,
    MEDIUM_DAYS,
    as_double,
    audit_quantity,
    count_ratio,
    days_before,
    has_coupon,
    is_cancelled_by_time,
    mean,
    ratio,
    week_start,
    zero_if_null,
)
from ledgerlens.sources.tables import lines_with_orders, live_lines, live_orders


def _audit_lines(orders: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Live lines of live orders in the window with the audit measures.

    qty is received, else ordered, else 0; price and cost are 0 when NULL. Lines of unknown products are
    still there: they drop when names are attached after aggregation, to one row per group.
    """
    line_columns = ["product_unit_variant_id", "order_quantity", "quantity_received"]
    line_columns += ["selling_price", "cogs"]
    joined = lines_with_orders(lines, orders, ["company_id"], start, end, line_columns)
    qty = audit_quantity()
    price = zero_if_null("selling_price")
    cogs = zero_if_null("cogs")
    return joined.select(
        "id",
        "company_id",
        "product_unit_variant_id",
        qty.alias("qty"),
        price.alias("price"),
        cogs.alias("cogs"),
        (qty * price - cogs).alias("margin"),
    )


def _margin_ranking(audit: DataFrame, keep: Column, products: DataFrame, limit: int) -> DataFrame:
    grouped = (
        audit.where(keep)
        .groupBy("company_id", "product_unit_variant_id")
        .agg(F.sum("qty").alias("_qty"), F.sum("margin").alias("_margin"))
    )
    names = products.select(
        F.col("id").alias("product_unit_variant_id"), F.col("name").alias("product_name")
    )
    return (
        grouped.join(names, "product_unit_variant_id", "inner")
        .orderBy(
            F.asc_nulls_last("_margin"),
            F.asc_nulls_last("company_id"),
            F.asc("product_unit_variant_id"),
        )
        .limit(limit)
        .select(
            "company_id",
            "product_unit_variant_id",
            "product_name",
            as_double("_qty").alias("qty"),
            as_double("_margin").alias("gross_margin_value"),
        )
    )


def below_cost_sales(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = None,
    limit: int = 100,
) -> DataFrame:
    """The ``limit`` company and product pairs with the lowest margin among "below cost" lines.

    Kept for continuity with the long-standing report: a line qualifies when its **unit** price is
    below its **whole-line** cost, so profitable multi-unit lines pass (5 x 100 against a cost of 400
    shows +100) and small losses can be missed. :func:`negative_margin_sales` is the correct audit.
    """
    audit = _audit_lines(orders, lines, start, end)
    return _margin_ranking(audit, F.col("price") < F.col("cogs"), products, limit)


def negative_margin_sales(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = None,
    limit: int = 100,
) -> DataFrame:
    """The ``limit`` company and product pairs with the largest losses from lines sold below cost.

    A line is a loss when qty x price is below the line's cost; margins are therefore negative.
    """
    audit = _audit_lines(orders, lines, start, end)
    return _margin_ranking(audit, F.col("margin") < 0, products, limit)


def loss_by_product(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = None,
    min_companies: int = 2,
) -> DataFrame:
    """Products sold below cost to at least ``min_companies`` companies, with their total loss."""
    audit = _audit_lines(orders, lines, start, end).where(F.col("margin") < 0)
    names = products.select(
        F.col("id").alias("product_unit_variant_id"), F.col("name").alias("product_name")
    )
    return (
        audit.groupBy("product_unit_variant_id")
        .agg(
            F.count_distinct("company_id").alias("companies"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("margin").alias("_loss"),
        )
        .where(F.col("companies") >= min_companies)
        .join(names, "product_unit_variant_id", "inner")
        .select(
            "product_unit_variant_id",
            "product_name",
            "companies",
            "lines",
            as_double("_loss").alias("loss"),
        )
        .orderBy("loss", "product_unit_variant_id")
    )


COUPON_COLUMNS = ["total_amount", "coupon_id", "coupon_discount_amount", "cancelled_at"]


def coupon_performance(
    orders: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Orders, mean value and cancel rate with and without a coupon.

    The cancel rate here uses only the cancellation time; the status text is ignored.
    """
    bucket = F.when(has_coupon(), F.lit("COUPON")).otherwise(F.lit("NO_COUPON"))
    return (
        live_orders(orders, start, end, COUPON_COLUMNS)
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("_total"),
            F.count("total_amount").alias("_amounts"),
            F.count_if(is_cancelled_by_time()).alias("_cancelled"),
        )
        .select(
            "bucket",
            "orders",
            mean(F.col("_total"), F.col("_amounts")).alias("avg_order_value"),
            count_ratio(F.col("_cancelled"), F.col("orders")).alias("cancel_rate"),
        )
    )


def coupon_uplift(
    orders: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Coupon share of orders and the relative gap in mean order value; exactly one row.

    The gap (avg_coupon - avg_other) / avg_other is computed from the exact sums and counts as
    (s_c * n_o - s_o * n_c) / (n_c * s_o), so only the final value is rounded.
    """
    c = has_coupon()
    amount = F.col("total_amount")
    agg = live_orders(orders, start, end, COUPON_COLUMNS).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(c).alias("coupon_orders"),
        F.sum(F.when(c, amount)).alias("_sc"),
        F.count(F.when(c, amount)).alias("_nc"),
        F.sum(F.when(~c, amount)).alias("_so"),
        F.count(F.when(~c, amount)).alias("_no"),
    )
    nc = F.col("_nc").cast(T.DecimalType(20, 0))
    no = F.col("_no").cast(T.DecimalType(20, 0))
    gap = F.when(
        (F.col("_nc") > 0) & (F.col("_no") > 0),
        ratio(F.col("_sc") * no - F.col("_so") * nc, nc * F.col("_so")),
    )
    return agg.select(
        "orders",
        "coupon_orders",
        count_ratio(F.col("coupon_orders"), F.col("orders")).alias("coupon_share"),
        ratio(F.col("_sc"), nc, None).alias("avg_coupon"),
        ratio(F.col("_so"), no, None).alias("avg_other"),
        gap.alias("value_gap"),
    )


def price_guardrail_breaches(orders: DataFrame, lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Every live line sold below its purchase price without an approved override.

    ``costs`` has the purchase price of a line per unit and what became of a request to sell below it:
    approved, refused or, if NULL, never made. Lines without both prices cannot be judged and drop.
    ``loss`` is for the quantity ordered. Only the breaches go on to meet their orders.
    """
    open_costs = (
        costs.where(F.col("buying_price").isNotNull() & ~F.coalesce("override_approved", F.lit(False)))
        .select(F.col("line_id").alias("id"), "buying_price", F.col("override_approved").isNotNull().alias("override_refused"))
        .distinct()
    )
    breaches = (
        live_lines(lines, ["order_id", "product_unit_variant_id", "selling_price", "order_quantity"])
        .join(open_costs, "id")
        .where(F.col("selling_price") < F.col("buying_price"))
    )
    buyers = live_orders(orders, columns=["company_id"]).select(F.col("id").alias("order_id"), "company_id")
    return breaches.join(buyers, "order_id").select(
        F.col("id").alias("line_id"),
        "order_id",
        "company_id",
        "product_unit_variant_id",
        as_double("selling_price").alias("selling_price"),
        as_double("buying_price").alias("buying_price"),
        "override_refused",
        as_double((F.col("buying_price") - F.col("selling_price")) * F.col("order_quantity")).alias("loss"),
    )


def cogs_reconciliation(orders: DataFrame, lines: DataFrame, costs: DataFrame) -> DataFrame:
    """On which quantity the cost of order lines was booked, judged by their purchase price.

    A line fits the ordered quantity, the received quantity or a single unit if its cost is within 1%
    of the purchase price of that; it may fit several or none. ``cost_gap`` is by how much the booked
    costs exceed those of the ordered quantities. Lines without a cost or a purchase price drop.
    """
    prices = (
        costs.where(F.col("buying_price").isNotNull())
        .select(F.col("line_id").alias("id"), "buying_price")
        .distinct()
    )
    booked = (
        live_lines(lines.where(F.col("cogs").isNotNull()), ["order_id", "order_quantity", "quantity_received", "cogs"])
        .join(prices, "id")
        .join(live_orders(orders, columns=[]).select(F.col("id").alias("order_id")), "order_id", "left_semi")
    )
    price = F.col("buying_price")

    def fits(cost: Column) -> Column:
        return F.coalesce(F.abs(F.col("cogs") - cost) * 100 <= F.abs(cost), F.lit(False))

    ordered = price * F.col("order_quantity")
    return (
        booked.groupBy(
            fits(ordered).alias("fits_ordered"),
            fits(price * F.col("quantity_received")).alias("fits_received"),
            fits(price).alias("fits_unit"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            as_double(F.sum("cogs")).alias("cogs"),
            as_double(F.coalesce(F.sum(F.col("cogs") - ordered), F.lit(0))).alias("cost_gap"),
        )
        .orderBy(F.desc("lines"), "fits_ordered", "fits_received", "fits_unit")
    )


def price_consistency(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = AS_OF,
    min_companies: int = 2,
) -> DataFrame:
    """Per product and Monday week: how far the unit selling price varies across buying companies.

    Lines of live orders in the window with a known product, a company id and a unit price
    count. Prices are first reduced per (product, week, company) to their lowest, highest, sum and
    count, then per (product, week); the two-level aggregation replaces a distinct count, and the
    map-side partial aggregate keeps a product with a large share of lines from landing on one task.
    ``spread_ratio`` is (highest - lowest) / lowest, NULL when the lowest price is 0. Product weeks
    sold to fewer than ``min_companies`` companies drop; the widest spreads come first.
    """
    priced = (
        lines_with_orders(
            lines, orders, ["order_date", "company_id"], start, end,
            ["product_unit_variant_id", "selling_price"],
        )
        .where(F.col("company_id").isNotNull() & F.col("selling_price").isNotNull())
        .select(
            "product_unit_variant_id", "company_id", "selling_price",
            week_start().alias("week_start"),
        )
    )
    per_company = priced.groupBy("product_unit_variant_id", "week_start", "company_id").agg(
        F.min("selling_price").alias("_lo"),
        F.max("selling_price").alias("_hi"),
        F.sum("selling_price").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    per_week = (
        per_company.groupBy("product_unit_variant_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.sum("_n").alias("lines"),
            F.min("_lo").alias("_lo"),
            F.max("_hi").alias("_hi"),
            F.sum("_sum").alias("_sum"),
        )
        .where(F.col("companies") >= min_companies)
    )
    names = products.select(
        F.col("id").alias("product_unit_variant_id"), F.col("name").alias("product_name")
    )
    spread = F.col("_hi") - F.col("_lo")
    return (
        per_week.join(names, "product_unit_variant_id", "inner")
        .select(
            "product_unit_variant_id",
            "product_name",
            "week_start",
            "companies",
            "lines",
            as_double("_lo").alias("min_price"),
            as_double("_hi").alias("max_price"),
            mean(F.col("_sum"), F.col("lines")).alias("avg_price"),
            as_double(spread).alias("price_spread"),
            ratio(spread, F.col("_lo")).alias("spread_ratio"),
        )
        .orderBy(
            F.desc_nulls_last("spread_ratio"),
            F.desc("week_start"),
            "product_unit_variant_id",
        )
    )
