"""Delivery performance: late deliveries by weekday, slot, route and driver, and how late they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import as_double, count_ratio, order_day, ratio, weekday_sunday_zero
from ledgerlens.operators.orders import order_line_totals
from ledgerlens.session import work_table
from ledgerlens.sources.tables import live_orders


RATED_COLUMNS = ["order_number", "order_date", "delivery_slot", "cancelled_at", "on_time_delivery"]


def rated_orders(orders: DataFrame) -> DataFrame:
    """Live orders that were not cancelled by time and carry an on-time flag (status is ignored)."""
    return live_orders(orders, columns=RATED_COLUMNS).where(
        F.col("cancelled_at").isNull() & F.col("on_time_delivery").isNotNull()
    )


def route_links(route_orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct links with their multiplicity ``_links`` and the route's driver.

    Identical link rows are collapsed first (each still counts through ``_links``), so a link
    repeated many times cannot pile up on one task of the join. The bridge meets the route table
    before it meets the orders: joining it first avoids shuffling the orders on a route key that is
    NULL for almost every order. Links to unknown routes keep a NULL driver.
    """
    links = route_orders.groupBy("order_number", "route_id").agg(
        F.count(F.lit(1)).alias("_links")
    )
    r = routes.select(F.col("id").alias("_rid"), "driver_id")
    return links.join(r, links["route_id"] == r["_rid"], "left").select(
        "order_number", "route_id", "driver_id", "_links"
    )


def rated_with_links(rated: DataFrame, links: DataFrame) -> DataFrame:
    """Rated orders as (dow, slot, on-time flag) with every matching link row's route and driver."""
    base = rated.select(
        "order_number",
        weekday_sunday_zero().alias("dow"),
        "delivery_slot",
        F.col("on_time_delivery").alias("_on_time"),
    )
    return base.join(links, "order_number", "left")


def late_counts(joined: DataFrame) -> DataFrame:
    """Rows and late rows per group; a linked order counts once per link row."""
    weight = F.coalesce(F.col("_links"), F.lit(1)).cast(T.LongType())
    return joined.groupBy("dow", "delivery_slot", "route_id", "driver_id").agg(
        F.sum(weight).alias("total_orders"),
        F.sum(F.when(~F.col("_on_time"), weight).otherwise(F.lit(0).cast(T.LongType()))).alias(
            "late_orders"
        ),
    )


def finish_late_patterns(counts: DataFrame, min_orders: int = 30) -> DataFrame:
    return (
        counts.where(F.col("total_orders") >= min_orders)
        .select(
            "dow",
            "delivery_slot",
            "route_id",
            "driver_id",
            "total_orders",
            "late_orders",
            count_ratio(F.col("late_orders"), F.col("total_orders")).alias("late_rate"),
        )
        .orderBy(
            F.desc("late_rate"),
            F.desc("total_orders"),
            "dow",
            "delivery_slot",
            "route_id",
            "driver_id",
        )
    )


def late_delivery_patterns(
    orders: DataFrame, route_orders: DataFrame, routes: DataFrame, min_orders: int = 30
) -> DataFrame:
    """Late rate by weekday placed (Sunday 0), delivery slot, route and driver, over all history.

    Every matching link row makes a row, so an order on two routes (or a repeated link) counts in
    each; unlinked orders stay under NULL route and driver. Groups under ``min_orders`` drop.
    """
    joined = rated_with_links(rated_orders(orders), route_links(route_orders, routes))
    return finish_late_patterns(late_counts(joined), min_orders)


def late_rate_by_dimension(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Late rate by slot, by weekday and by both, in one pass with grouping sets.

    ``grouping_id`` tells a subtotal from a NULL slot, so a NULL slot stays its own group.
    """
    base = rated_orders(orders).select(
        weekday_sunday_zero().alias("dow"),
        "delivery_slot",
        F.col("on_time_delivery").alias("_on_time"),
    )
    gid = F.grouping_id("dow", "delivery_slot")
    grouped = base.groupingSets(
        [["delivery_slot"], ["dow"], ["dow", "delivery_slot"]], "dow", "delivery_slot"
    ).agg(
        gid.alias("_gid"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(~F.col("_on_time")).alias("late_orders"),
    )
    label = (
        F.when(F.col("_gid") == 2, F.lit("slot"))
        .when(F.col("_gid") == 1, F.lit("dow"))
        .otherwise(F.lit("slot_dow"))
    )
    return (
        grouped.where(F.col("total_orders") >= min_orders)
        .select(
            label.alias("grouping"),
            "dow",
            "delivery_slot",
            "total_orders",
            "late_orders",
            count_ratio(F.col("late_orders"), F.col("total_orders")).alias("late_rate"),
        )
        .orderBy("grouping", "dow", "delivery_slot")
    )


def driver_scorecard(
    orders: DataFrame, lines: DataFrame, route_orders: DataFrame, routes: DataFrame
) -> DataFrame:
    """Per driver: routed orders, late rate and fill rate over all history.

    Links are de-duplicated and joined to known routes; each (driver, order) pair counts once even
    when the order sits on two of the driver's routes. The few routed orders are written down first,
    so that Spark knows their size when it picks out their lines.
    """
    r = routes.select(F.col("id").alias("route_id"), "driver_id")
    pairs = (
        route_orders.select("route_id", "order_number")
        .distinct()
        .join(r, "route_id", "inner")
        .select("driver_id", "order_number")
        .distinct()
    )
    o = live_orders(orders, columns=["order_number", "cancelled_at", "on_time_delivery"])
    driver_orders = work_table(pairs.join(o, "order_number", "inner"), "routed-orders")
    per_order = order_line_totals(lines, driver_orders, "order_quantity", "quantity_received")
    rated = F.col("cancelled_at").isNull() & F.col("on_time_delivery").isNotNull()
    return (
        driver_orders.join(per_order, driver_orders["id"] == per_order["order_id"], "left")
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(rated).alias("rated_orders"),
            F.count_if(rated & ~F.col("on_time_delivery")).alias("_late"),
            F.sum("order_quantity").alias("_ordered"),
            F.sum("quantity_received").alias("_received"),
        )
        .select(
            "driver_id",
            "orders",
            "rated_orders",
            count_ratio(F.col("_late"), F.col("rated_orders")).alias("late_rate"),
            ratio(F.col("_received"), F.col("_ordered")).alias("fill_rate"),
        )
        .orderBy("driver_id")
    )


def route_day_load(
    orders: DataFrame,
    lines: DataFrame,
    route_orders: DataFrame,
    routes: DataFrame,
    start=None,
    end=None,
) -> DataFrame:
    """Per route and day: routed orders, late rate and fill rate, to plan dispatch per driver.

    The day is the calendar day the order was placed (the tables carry no delivery date). Links
    are de-duplicated and joined to known routes, so each (route, order) pair counts once; an order
    on two routes counts on both. Cancelled orders count as routed orders, while the late rate
    covers orders not cancelled by time that carry an on-time flag. The routed orders are written
    down first, as in :func:`driver_scorecard`. NULL quantities are 0 and the fill rate is received
    over ordered, NULL when nothing was ordered. ``start``/``end`` bound the order time.
    """
    r = routes.select(F.col("id").alias("route_id"), "driver_id")
    pairs = (
        route_orders.select("route_id", "order_number")
        .distinct()
        .join(r, "route_id", "inner")
    )
    columns = ["order_number", "order_date", "cancelled_at", "on_time_delivery"]
    o = live_orders(orders, start, end, columns)
    routed = work_table(pairs.join(o, "order_number", "inner"), "routed-orders")
    per_order = order_line_totals(lines, routed, "order_quantity", "quantity_received")
    rated = F.col("cancelled_at").isNull() & F.col("on_time_delivery").isNotNull()
    return (
        routed.join(per_order, routed["id"] == per_order["order_id"], "left")
        .groupBy("route_id", "driver_id", order_day().alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(rated).alias("rated_orders"),
            F.count_if(rated & ~F.col("on_time_delivery")).alias("late_orders"),
            F.sum("order_quantity").alias("_ordered"),
            F.sum("quantity_received").alias("_received"),
        )
        .select(
            "route_id",
            "driver_id",
            "order_day",
            "orders",
            "rated_orders",
            "late_orders",
            count_ratio(F.col("late_orders"), F.col("rated_orders")).alias("late_rate"),
            as_double(F.coalesce(F.col("_ordered"), F.lit(0))).alias("ordered_qty"),
            as_double(F.coalesce(F.col("_received"), F.lit(0))).alias("received_qty"),
            ratio(F.col("_received"), F.col("_ordered")).alias("fill_rate"),
        )
        .orderBy("route_id", F.desc_nulls_last("order_day"))
    )


TIME = "([01][0-9]|2[0-3]):([0-5][0-9])"


def delivery_delay_hours(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How many hours after the end of their slot deliveries arrive, per promised weekday and slot.

    An order that comes in several drops has arrived with the last one, and its latest promise counts.
    Orders without promise, arrival or a slot of two times drop, as do deleted and cancelled ones.
    ``flag_conflicts`` counts orders whose on-time flag says otherwise than the clock. Orders are
    counted per second of delay first, so the exact percentiles keep one counter per distinct delay.
    """
    arrivals = deliveries.groupBy(F.col("order_id").alias("id")).agg(
        F.max("promised_date").alias("promised"), F.max("delivered_at").alias("arrived")
    ).where(F.col("promised").isNotNull() & F.col("arrived").isNotNull())
    slot = F.regexp_replace("delivery_slot", r"(?U)\s", "")
    slotted = (
        live_orders(orders, columns=["cancelled_at", "delivery_slot", "on_time_delivery"])
        .where(F.col("cancelled_at").isNull())
        .select("id", slot.alias("delivery_slot"), "on_time_delivery")
        .where(F.col("delivery_slot").rlike(f"^{TIME}-{TIME}$"))
    )
    hours, minutes = (F.regexp_extract("delivery_slot", f"-{TIME}$", i).cast("int") for i in (1, 2))
    clock = F.hour("arrived") * 3600 + F.minute("arrived") * 60 + F.extract(F.lit("SECOND"), "arrived")
    seconds = F.datediff(F.to_date("arrived"), "promised") * 86400 + clock - hours * 3600 - minutes * 60
    late = F.col("seconds") > 0
    per_delay = (
        slotted.join(arrivals, "id")
        .select((F.dayofweek("promised") - 1).alias("dow"), "delivery_slot", seconds.alias("seconds"), "on_time_delivery")
        .groupBy("dow", "delivery_slot", "seconds")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("on_time_delivery") == late).alias("conflicts"))
    )
    return (
        per_delay.groupBy("dow", "delivery_slot")
        .agg(
            F.sum("n").alias("orders"),
            F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_orders"),
            F.percentile(as_double("seconds") / 3600, [0.5, 0.9], F.col("n")).alias("_p"),
            F.sum("conflicts").alias("flag_conflicts"),
        )
        .select(
            "dow",
            "delivery_slot",
            "orders",
            "late_orders",
            count_ratio(F.col("late_orders"), F.col("orders")).alias("late_rate"),
            F.col("_p")[0].alias("p50_delay"),
            F.col("_p")[1].alias("p90_delay"),
            "flag_conflicts",
        )
        .orderBy("dow", "delivery_slot")
    )
