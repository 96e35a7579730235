"""Declared schemas of the six operational tables.

Money is decimal(18,2), quantities and kilograms decimal(14,3), CO2 decimal(18,6). Ids are text.
Timestamps carry no time zone, so reports never depend on the session time zone.
"""

from pyspark.sql import types as T

ORDER_HEADERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("cancelled_at", T.TimestampNTZType()),
        T.StructField("on_time_delivery", T.BooleanType()),
        T.StructField("delivery_slot", T.StringType()),
        T.StructField("invoice_issue_date", T.DateType()),
        T.StructField("invoice_due_date", T.DateType()),
        T.StructField("invoice_paid_at", T.TimestampNTZType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("coupon_id", T.StringType()),
        T.StructField("coupon_discount_amount", T.DecimalType(18, 2)),
        T.StructField("order_number", T.StringType()),
        T.StructField("deleted_at", T.TimestampNTZType()),
    ]
)

ORDER_LINE_ITEMS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_unit_variant_id", T.StringType()),
        T.StructField("order_quantity", T.DecimalType(14, 3)),
        T.StructField("quantity_received", T.DecimalType(14, 3)),
        T.StructField("selling_price", T.DecimalType(18, 2)),
        T.StructField("cogs", T.DecimalType(18, 2)),
        T.StructField("kgs_rescued", T.DecimalType(14, 3)),
        T.StructField("co2_tonnes", T.DecimalType(18, 6)),
        T.StructField("deleted_at", T.TimestampNTZType()),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("invoice_due_days", T.IntegerType()),
        T.StructField("qb_balance", T.DecimalType(18, 2)),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("driver_id", T.IntegerType()),
    ]
)

ROUTE_ORDERS = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("order_number", T.StringType()),
    ]
)

SCHEMAS = {
    "order_headers": ORDER_HEADERS,
    "order_line_items": ORDER_LINE_ITEMS,
    "companies": COMPANIES,
    "products": PRODUCTS,
    "routes": ROUTES,
    "route_orders": ROUTE_ORDERS,
}

TABLE_NAMES = tuple(SCHEMAS)

#: Drops at the customer. Kept beside the six tables, and read by the report on delays alone.
ORDER_DELIVERIES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("promised_date", T.DateType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)

#: What each order line was bought for. Kept beside the six tables, and read by the pricing checks alone.
LINE_PURCHASE_COSTS = T.StructType(
    [
        T.StructField("line_id", T.StringType()),
        T.StructField("buying_price", T.DecimalType(18, 2)),
        T.StructField("override_approved", T.BooleanType()),
    ]
)

#: Orders loaded on vans, with order numbers typed by hand. Kept beside the six tables, for linking orders to routes.
LOADING_SHEETS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("order_number_typed", T.StringType()),
    ]
)
