"""Small hand-built tables for unit tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import (
    COMPANIES,
    ORDER_HEADERS,
    ORDER_LINE_ITEMS,
    PRODUCTS,
    ROUTE_ORDERS,
    ROUTES,
)

_ids = itertools.count(1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


_ORDER_DEFAULTS = {
    "company_id": "c1",
    "order_date": ts("2025-10-01 09:00:00"),
    "total_amount": None,
    "status": "delivered",
    "cancelled_at": None,
    "on_time_delivery": None,
    "delivery_slot": "07:00-10:00",
    "invoice_issue_date": None,
    "invoice_due_date": None,
    "invoice_paid_at": None,
    "payment_status": None,
    "coupon_id": None,
    "coupon_discount_amount": None,
    "order_number": None,
    "deleted_at": None,
}

_LINE_DEFAULTS = {
    "order_id": None,
    "product_unit_variant_id": "p1",
    "order_quantity": None,
    "quantity_received": None,
    "selling_price": None,
    "cogs": None,
    "kgs_rescued": None,
    "co2_tonnes": None,
    "deleted_at": None,
}

_DECIMAL_FIELDS = {
    "total_amount",
    "coupon_discount_amount",
    "order_quantity",
    "quantity_received",
    "selling_price",
    "cogs",
    "kgs_rescued",
    "co2_tonnes",
    "qb_balance",
}


def _row(defaults: dict, schema, values: dict) -> tuple:
    merged = dict(defaults)
    merged.update(values)
    if merged.get("id") is None:
        merged["id"] = f"x{next(_ids)}"
    if "order_number" in merged and merged["order_number"] is None:
        merged["order_number"] = f"ORD-{merged['id']}"
    for k in _DECIMAL_FIELDS & merged.keys():
        merged[k] = dec(merged[k])
    return tuple(merged.get(f.name) for f in schema.fields)


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        [_row(_ORDER_DEFAULTS, ORDER_HEADERS, r) for r in rows], ORDER_HEADERS
    )


def lines(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        [_row(_LINE_DEFAULTS, ORDER_LINE_ITEMS, r) for r in rows], ORDER_LINE_ITEMS
    )


def companies(spark: SparkSession, *rows: dict) -> DataFrame:
    data = [
        (r["id"], r.get("name", "Shop"), r.get("invoice_due_days"), dec(r.get("qb_balance")))
        for r in rows
    ]
    return spark.createDataFrame(data, COMPANIES)


def products(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), PRODUCTS)


def routes(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), ROUTES)


def route_orders(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), ROUTE_ORDERS)
