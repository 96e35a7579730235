"""Data-quality checks: how far the reports' figures can be trusted, and the size of each defect.

Each check is one or two aggregations over the raw tables. Checks with a fixed set of outcomes
(signals, anomalies, link kinds) compute every count in a single aggregate and unpivot it, so each
outcome always has a row, even at zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import (
    as_double,
    audit_quantity,
    count_ratio,
    month_start,
    order_day,
    status_reads_cancelled,
    zero_if_null,
)
from ledgerlens.sources.schemas import ORDER_HEADERS, ORDER_LINE_ITEMS
from ledgerlens.sources.tables import live_lines, live_orders, live_rows


def lines_of_live_orders(
    lines: DataFrame, orders: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Distinct live lines whose order exists and is live (a semi join carries no order columns).

    Existence needs no de-duplication of the orders, so only the lines are made distinct.
    """
    live_ids = live_rows(orders).select(F.col("id").alias("order_id"))
    keep = None if columns is None else ["order_id", *columns]
    return live_lines(lines, keep).join(live_ids, "order_id", "left_semi")


def order_date_bounds(orders: DataFrame) -> DataFrame:
    """Live order count, first and last order time and the number of days with orders."""
    return live_orders(orders, columns=["order_date"]).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct(order_day()).alias("order_days"),
    )


SIGNALS = ["both", "timestamp_only", "status_only", "neither"]


def cancellation_signals(orders: DataFrame) -> DataFrame:
    """Live orders by which cancellation signals they carry: time, status text, both or neither."""
    ts = F.col("cancelled_at").isNotNull()
    st = status_reads_cancelled()
    counts = live_orders(orders, columns=["cancelled_at", "status"]).agg(
        F.count_if(ts & st).alias("both"),
        F.count_if(ts & ~st).alias("timestamp_only"),
        F.count_if(~ts & st).alias("status_only"),
        F.count_if(~ts & ~st).alias("neither"),
        F.count(F.lit(1)).alias("_all"),
    )
    rows = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("orders")) for s in SIGNALS])
        ).alias("s"),
        "_all",
    )
    return rows.select(
        "s.signal", "s.orders", count_ratio(F.col("s.orders"), F.col("_all")).alias("share")
    )


def status_variants(orders: DataFrame) -> DataFrame:
    """Live orders per raw status text, and whether the text reads as cancelled."""
    return (
        live_orders(orders, columns=["status"])
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("status", "orders", status_reads_cancelled().alias("reads_cancelled"))
        .orderBy(F.desc("orders"), "status")
    )


def null_share(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """NULL count and share per column of a table, in one aggregate over its rows."""
    cols = columns if columns is not None else df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])
        ).alias("c"),
        "_rows",
    ).select(
        "table_name",
        "c.column_name",
        F.col("_rows").alias("rows"),
        F.col("c.n").alias("null_count"),
        count_ratio(F.col("c.n"), F.col("_rows")).alias("null_share"),
    )


def fact_null_share(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`null_share` for every column of both fact tables, on distinct live rows."""
    return null_share(
        live_orders(orders, columns=ORDER_HEADERS.fieldNames()),
        "order_headers",
        ORDER_HEADERS.fieldNames(),
    ).unionByName(
        null_share(
            live_lines(lines, ORDER_LINE_ITEMS.fieldNames()),
            "order_line_items",
            ORDER_LINE_ITEMS.fieldNames(),
        )
    )


def amount_outliers(orders: DataFrame, factor: int = 5) -> DataFrame:
    """Live orders whose amount exceeds ``factor`` times the mean amount of all live orders.

    The sum and count are scalar subqueries, evaluated once and used as constants in the filter, so
    the orders are read without a join. The filter compares amount x count with factor x sum in exact
    decimals; the ratio is amount x count / sum in double precision.
    """
    live = live_orders(orders, columns=["order_date", "total_amount"])
    totals = live.agg(F.sum("total_amount").alias("s"), F.count("total_amount").alias("n"))
    s = totals.select("s").scalar()
    n = totals.select(F.col("n").cast(T.DecimalType(20, 0))).scalar()
    amount = F.col("total_amount")
    return live.where(amount * n > s * factor).select(
        "id",
        "order_date",
        as_double("total_amount").alias("total_amount"),
        (as_double(amount * n) / as_double(s)).alias("ratio_to_mean"),
    )


def route_coverage(orders: DataFrame, route_orders: DataFrame) -> DataFrame:
    """Live orders with at least one route link (exact order number text), and their share."""
    linked = route_orders.select("order_number").distinct().withColumn("_linked", F.lit(True))
    return (
        live_orders(orders, columns=["order_number"])
        .select("order_number")
        .join(linked, "order_number", "left")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_linked").isNotNull()).alias("linked_orders"),
        )
        .select(
            "orders",
            "linked_orders",
            count_ratio(F.col("linked_orders"), F.col("orders")).alias("link_share"),
        )
    )


def _coverage(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    return (
        df.groupBy(key.alias(key_name))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("kgs_rescued").alias("_kgs"),
            F.count("co2_tonnes").alias("_co2"),
        )
        .select(
            key_name,
            "lines",
            count_ratio(F.col("_kgs"), F.col("lines")).alias("kgs_share"),
            count_ratio(F.col("_co2"), F.col("lines")).alias("co2_share"),
        )
    )


def impact_coverage(orders: DataFrame, lines: DataFrame, by: str = "product") -> DataFrame:
    """Share of live lines of live orders that carry impact values, per product id or per month.

    ``by`` is ``"product"`` (the default) or ``"month"`` (see :func:`impact_coverage_monthly`).
    """
    if by == "month":
        return impact_coverage_monthly(orders, lines)
    if by != "product":
        raise ValueError(f"impact coverage is by 'product' or 'month', not {by!r}")
    return _coverage(
        lines_of_live_orders(lines, orders, ["product_unit_variant_id", "kgs_rescued", "co2_tonnes"]),
        F.col("product_unit_variant_id"),
        "product_unit_variant_id",
    ).orderBy("product_unit_variant_id")


def impact_coverage_monthly(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of live lines of live orders that carry impact values, per month of the order date."""
    o = live_orders(orders, columns=["order_date"]).select(
        F.col("id").alias("_oid"), month_start().alias("month")
    )
    lv = live_lines(lines, ["order_id", "kgs_rescued", "co2_tonnes"])
    joined = lv.join(o, lv["order_id"] == o["_oid"], "inner")
    return _coverage(joined, F.col("month"), "month").orderBy("month")


def unmatched_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids on live lines with no catalogue entry, and their live line counts."""
    known = products.select(F.col("id").alias("product_unit_variant_id"))
    return (
        live_lines(lines, ["product_unit_variant_id"])
        .join(known, "product_unit_variant_id", "left_anti")
        .groupBy("product_unit_variant_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), "product_unit_variant_id")
    )


def unmatched_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order ids on live lines that match no order row at all (deleted orders count as existing)."""
    known = orders.select(F.col("id").alias("order_id"))
    return (
        live_lines(lines, ["order_id"])
        .join(known, "order_id", "left_anti")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), "order_id")
    )


def unknown_companies(orders: DataFrame, companies: DataFrame) -> DataFrame:
    """Live orders whose company id is NULL or not in the customer table, per company id."""
    known = companies.select(F.col("id").alias("company_id"))
    return (
        live_orders(orders, columns=["company_id", "total_amount"])
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_total"))
        .join(known, "company_id", "left_anti")
        .select("company_id", "orders", as_double("_total").alias("total_amount"))
        .orderBy(F.desc("orders"), "company_id")
    )


def zero_quantity_losses(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Live lines of live orders with no quantity (received, else ordered, else 0) but a positive cost."""
    return (
        lines_of_live_orders(
            lines,
            orders,
            ["product_unit_variant_id", "quantity_received", "order_quantity", "cogs"],
        )
        .where((audit_quantity() == 0) & (F.col("cogs") > 0))
        .select(
            "id", "order_id", "product_unit_variant_id", as_double("cogs").alias("cogs")
        )
    )


def over_delivery(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Products whose total received quantity exceeds the total ordered (NULLs as 0)."""
    return (
        lines_of_live_orders(
            lines, orders, ["product_unit_variant_id", "order_quantity", "quantity_received"]
        )
        .groupBy("product_unit_variant_id")
        .agg(
            F.sum(zero_if_null("order_quantity")).alias("_ordered"),
            F.sum(zero_if_null("quantity_received")).alias("_received"),
        )
        .where(F.col("_received") > F.col("_ordered"))
        .select(
            "product_unit_variant_id",
            as_double("_ordered").alias("ordered_qty"),
            as_double("_received").alias("received_qty"),
            as_double(F.col("_received") - F.col("_ordered")).alias("excess_qty"),
        )
        .orderBy(F.desc("excess_qty"), "product_unit_variant_id")
    )


def payment_signals(orders: DataFrame) -> DataFrame:
    """Live orders by payment status text (as stored) and by whether a paid time is present."""
    return (
        live_orders(orders, columns=["payment_status", "invoice_paid_at"])
        .groupBy("payment_status", F.col("invoice_paid_at").isNotNull().alias("has_paid_at"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("payment_status", "has_paid_at")
    )


def cogs_basis_check(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Total margin with cost read as a line total and as a unit cost; exactly one row.

    If ``cogs`` were per unit, the per-line reading would show margins far above revenue; if it is
    per line, the per-unit reading shows implausibly large losses.
    """
    received = zero_if_null("quantity_received")
    price = zero_if_null("selling_price")
    cogs = zero_if_null("cogs")
    return lines_of_live_orders(
        lines, orders, ["quantity_received", "selling_price", "cogs"]
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        as_double(F.sum(received * price)).alias("revenue"),
        as_double(F.sum(received * price - cogs)).alias("margin_line_cost"),
        as_double(F.sum(received * (price - cogs))).alias("margin_unit_cost"),
    )


ANOMALIES = [
    "paid_not_issued",
    "paid_before_issue",
    "issued_without_due",
    "due_before_issue",
    "status_paid_no_time",
    "time_without_paid_status",
]


def invoice_date_anomalies(orders: DataFrame) -> DataFrame:
    """Live orders with inconsistent invoice and payment fields, one row per kind of anomaly."""
    issued = F.col("invoice_issue_date")
    due = F.col("invoice_due_date")
    paid = F.col("invoice_paid_at")
    says_paid = F.coalesce(F.lower(F.trim(F.col("payment_status"))) == "paid", F.lit(False))
    conditions = {
        "paid_not_issued": paid.isNotNull() & issued.isNull(),
        "paid_before_issue": F.to_date(paid) < issued,
        "issued_without_due": issued.isNotNull() & due.isNull(),
        "due_before_issue": due < issued,
        "status_paid_no_time": says_paid & paid.isNull(),
        "time_without_paid_status": paid.isNotNull() & ~says_paid,
    }
    payment_columns = ["invoice_issue_date", "invoice_due_date", "invoice_paid_at", "payment_status"]
    counts = live_orders(orders, columns=payment_columns).agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in conditions.items()]
    )
    return _explode_counts(counts, ANOMALIES, "anomaly", "orders")


def _explode_counts(row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias(label), F.col(n).alias(value)) for n in names])
        ).alias("_x")
    ).select(f"_x.{label}", f"_x.{value}")


LINK_KINDS = ["unknown_route", "unknown_order", "repeated_link", "total"]


def route_link_orphans(
    route_orders: DataFrame, routes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Route links that point to no route or to no order, repeated links and the total.

    All link rows count, repeats included; every order row counts as existing, deleted or not.
    Identical links are first collapsed with their multiplicity, so the lookups run once per
    distinct link.
    """
    links = route_orders.groupBy("route_id", "order_number").agg(F.count(F.lit(1)).alias("n"))
    known_routes = routes.select(F.col("id").alias("route_id")).distinct().withColumn(
        "_route", F.lit(True)
    )
    known_orders = orders.select("order_number").distinct().withColumn("_order", F.lit(True))
    flagged = links.join(known_routes, "route_id", "left").join(
        known_orders, "order_number", "left"
    )
    zero = F.lit(0).cast(T.LongType())
    counts = flagged.agg(
        F.coalesce(F.sum(F.when(F.col("_route").isNull(), F.col("n"))), zero).alias(
            "unknown_route"
        ),
        F.coalesce(F.sum(F.when(F.col("_order").isNull(), F.col("n"))), zero).alias(
            "unknown_order"
        ),
        F.coalesce(F.sum(F.col("n") - 1), zero).alias("repeated_link"),
        F.coalesce(F.sum("n"), zero).alias("total"),
    )
    return _explode_counts(counts, LINK_KINDS, "kind", "links")


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, extra copies and first-column values shared by several distinct rows.

    Counts every row, deleted or not. NULLs compare equal when rows are de-duplicated.
    """
    key = df.columns[0]
    distinct = df.distinct()
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    keys = per_key.agg(
        F.sum("_n").alias("distinct_rows"), F.count_if(F.col("_n") > 1).alias("repeated_keys")
    )
    return (
        rows.select(F.lit(table_name).alias("table_name"), "rows")
        .join(keys.withColumn("table_name", F.lit(table_name)), "table_name")
        .select(
            "table_name",
            "rows",
            F.coalesce(F.col("distinct_rows"), F.lit(0)).cast(T.LongType()).alias("distinct_rows"),
            (F.col("rows") - F.coalesce(F.col("distinct_rows"), F.lit(0)))
            .cast(T.LongType())
            .alias("extra_copies"),
            F.col("repeated_keys").cast(T.LongType()).alias("repeated_keys"),
        )
    )


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_rows` for each named table, one row per table."""
    result = None
    for name, df in tables.items():
        part = duplicate_rows(df, name)
        result = part if result is None else result.unionByName(part)
    return result

