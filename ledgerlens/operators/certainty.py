"""How certain reported gaps are: bootstrap intervals from one pass over the orders."""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import AS_OF, MEDIUM_DAYS, days_before, has_coupon
from ledgerlens.session import work_table
from ledgerlens.sources.tables import live_orders

REDRAWS = 4000
AFTERNOON = "13:00-16:00"


def redrawn_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the values in each redraw, per comparison and side.

    A redraw takes each order a Poisson number of times, so one pass serves all redraws. ``n`` orders with
    the same value are drawn together. The numbers drawn depend only on the value and its side.
    """
    sums: dict[tuple[str, bool], np.ndarray] = {}
    for batch in batches:
        for comparison, grouped, value, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            drawn = np.random.default_rng(zlib.crc32(f"{comparison} {grouped} {value!r}".encode())).poisson(n, REDRAWS)
            total = sums.setdefault((comparison, grouped), np.zeros((2, REDRAWS)))
            total += drawn * np.array([[1.0], [value]])
    for (comparison, grouped), (number, total) in sums.items():
        yield pa.RecordBatch.from_pydict({
            "comparison": pa.array([comparison] * REDRAWS), "grouped": pa.array([grouped] * REDRAWS), "redraw": pa.array(range(REDRAWS)),
            "number": pa.array(number), "total": pa.array(total),
        })


def gaps(sums: DataFrame, *keys: str) -> DataFrame:
    """The gap between the means of the two sides: relative for ``COUPON_VALUE``, else the difference."""
    def mean(grouped: Column) -> Column:
        return F.try_divide(F.sum(F.when(grouped, F.col("total"))), F.sum(F.when(grouped, F.col("number"))))

    a, b = mean(F.col("grouped")), mean(~F.col("grouped"))
    return sums.groupBy("comparison", *keys).agg(
        F.when(F.first("comparison") == "COUPON_VALUE", F.try_divide(a - b, b)).otherwise(a - b).alias("gap")
    )


def gap_confidence(
    orders: DataFrame, start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS), end: dt.date | None = AS_OF
) -> DataFrame:
    """Three gaps, each with the 95% interval that redrawing the orders gives.

    ``COUPON_VALUE``: how much higher the mean amount of coupon orders in the window is, relative to others.
    ``AFTERNOON_LATE`` and ``FRIDAY_AFTERNOON_LATE``: how much larger the share of late orders is in the
    13:00-16:00 slot, and in that slot for orders placed on a Friday, over all history. A gap is NULL, and so
    is its interval, if a side has no orders or the others' mean amount is 0.
    """
    coupon = live_orders(orders, start, end, ["total_amount", "coupon_id", "coupon_discount_amount"]).where("total_amount is not null")
    rated = live_orders(orders, columns=["order_date", "cancelled_at", "delivery_slot", "on_time_delivery"]).where(
        "cancelled_at is null and on_time_delivery is not null"
    )
    late = F.when(F.col("on_time_delivery"), 0.0).otherwise(1.0)
    slot = F.coalesce(F.regexp_replace("delivery_slot", r"(?U)\s", "") == AFTERNOON, F.lit(False))
    comparisons = F.array(
        F.struct(F.lit("AFTERNOON_LATE").alias("comparison"), slot.alias("grouped")),
        F.struct(F.lit("FRIDAY_AFTERNOON_LATE").alias("comparison"), (slot & (F.weekday("order_date") == 4)).alias("grouped")),
    )
    values = coupon.select(F.lit("COUPON_VALUE").alias("comparison"), has_coupon().alias("grouped"), F.col("total_amount").cast("double").alias("value"))
    values = values.unionByName(rated.select(F.inline(comparisons), late.alias("value")).select("comparison", "grouped", "value"))
    counted = work_table(values.groupBy("comparison", "grouped", "value").agg(F.count("*").alias("n")), "gap-values")
    drawn = counted.mapInArrow(redrawn_sums, "comparison string, grouped boolean, redraw long, number double, total double")
    redraws = gaps(drawn, "redraw").where("gap is not null").groupBy("comparison").agg(F.sort_array(F.collect_list("gap")).alias("gaps"))
    sums = counted.select("comparison", "grouped", F.col("n").alias("number"), (F.col("n") * F.col("value")).alias("total"))
    counts = sums.groupBy("comparison").agg(*[
        F.coalesce(F.sum(F.when(side, F.col("number"))), F.lit(0)).alias(name)
        for name, side in (("group_orders", F.col("grouped")), ("other_orders", ~F.col("grouped")))
    ])
    names = orders.sparkSession.createDataFrame([("COUPON_VALUE",), ("AFTERNOON_LATE",), ("FRIDAY_AFTERNOON_LATE",)], "comparison string")
    zero, size = F.lit(0).cast("long"), F.size("gaps")

    def edge(share: float) -> Column:
        return F.when(F.col("gap").isNotNull(), F.get("gaps", F.floor(size * share).cast("int")))

    return names.join(counts, "comparison", "left").join(gaps(sums), "comparison", "left").join(redraws, "comparison", "left").select(
        "comparison", F.coalesce("group_orders", zero).alias("group_orders"), F.coalesce("other_orders", zero).alias("other_orders"),
        "gap", edge(0.025).alias("low"), edge(0.975).alias("high"),
    )
