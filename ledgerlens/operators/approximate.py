"""Approximate statistics for very large order books: sketches instead of exact state.

Each function runs as one aggregation whose per-group state is a fixed-size sketch (a quantile
summary or a HyperLogLog register set), so memory does not grow with the number of rows or values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import (
    AS_OF,
    LONG_DAYS,
    days_before,
    days_to_pay,
    month_start,
    week_start,
)
from ledgerlens.sources.tables import live_lines, live_orders

# Quantile summaries with accuracy 10,000 keep the rank error under 1 / 10,000 of the rows.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 1% keeps a 5% error bound at five deviations.
DISTINCT_RSD = 0.01


# The rank tolerance asked of an approximate quantile: the share of values <= v is within this of q.
RANK_TOLERANCE = 0.01


def _candidate_quantiles(values: Column, qs: list[float]) -> Column:
    """Sketch quantiles at q and just above q - tolerance, for each q, in one summary."""
    probes = []
    for q in qs:
        probes += [q, max(q - RANK_TOLERANCE + 2.0 / QUANTILE_ACCURACY, 0.0)]
    return F.percentile_approx(values, probes, QUANTILE_ACCURACY)


def _pick(candidates: Column, shares: list[Column], qs: list[float]) -> list[Column]:
    """For each q, the candidate whose share of values <= it lies closest to q.

    With many tied values the smallest value reaching q can overshoot q by more than the tolerance
    while the value below it is within it; measuring both candidates settles it.
    """
    picked = []
    for i, q in enumerate(qs):
        at_q, below = candidates[2 * i], candidates[2 * i + 1]
        better_below = F.abs(shares[2 * i + 1] - q) < F.abs(shares[2 * i] - q)
        picked.append(F.when(better_below, below).otherwise(at_q))
    return picked


def approx_quantiles(
    df: DataFrame, value: str, qs: list[float], group: str | None = None
) -> DataFrame:
    """Approximate quantiles of ``value`` (optionally per ``group``) that occur in the data.

    Pass one builds a quantile sketch per group and reads two candidates per quantile. Pass two
    counts, per group, the values at or below each candidate, in one aggregate whose state is a
    handful of counters. ``group`` must have few values, such as months: the candidates, one row per
    group, go to every task, so no value is shuffled to its group. Without a group the candidates are
    scalar subqueries.
    """
    keys = [group] if group else []
    cand = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), _candidate_quantiles(F.col(value), qs).alias("_c")
    )
    if group:
        joined = df.select(group, value).join(F.broadcast(cand), group)
        counts = [
            F.count_if(F.col(value) <= F.col("_c")[i]).alias(f"_k{i}")
            for i in range(2 * len(qs))
        ]
        measured = joined.groupBy(*keys, "_n", "_c").agg(*counts)
    else:
        # One group: the candidates are scalar subqueries, constants to the counting scan.
        c = cand.select("_c").scalar()
        counts = [
            F.count_if(F.col(value) <= c[i]).alias(f"_k{i}") for i in range(2 * len(qs))
        ]
        measured = df.agg(*counts).select(
            cand.select("_n").scalar().alias("_n"), c.alias("_c"), *[f"_k{i}" for i in range(2 * len(qs))]
        )
    shares = [F.try_divide(F.col(f"_k{i}"), F.col("_n")) for i in range(2 * len(qs))]
    picked = _pick(F.col("_c"), shares, qs)
    return measured.select(
        *keys, F.col("_n").alias("n"), *[c.alias(f"q{i}") for i, c in enumerate(picked)]
    )


def dso_percentiles_approx(
    orders: DataFrame,
    start: dt.date | None = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Approximate 50th, 75th and 90th percentiles of days to pay; exactly one row."""
    paid = live_orders(
        orders, start, end, ["order_date", "invoice_issue_date", "invoice_paid_at"]
    ).where(
        F.col("invoice_issue_date").isNotNull() & F.col("invoice_paid_at").isNotNull()
    ).select(days_to_pay().alias("days"))
    q = approx_quantiles(paid, "days", [0.5, 0.75, 0.9])
    return q.select(
        F.col("n").alias("paid_orders"),
        F.col("q0").cast(T.IntegerType()).alias("p50_days"),
        F.col("q1").cast(T.IntegerType()).alias("p75_days"),
        F.col("q2").cast(T.IntegerType()).alias("p90_days"),
    )


def order_amount_quantiles_approx(orders: DataFrame) -> DataFrame:
    """Approximate monthly median, 90th and 99th percentile order value, over all history."""
    amounts = (
        live_orders(orders, columns=["order_date", "total_amount"])
        .where(F.col("total_amount").isNotNull())
        .select(month_start().alias("month"), F.col("total_amount").cast(T.DoubleType()).alias("a"))
    )
    q = approx_quantiles(amounts, "a", [0.5, 0.9, 0.99], group="month")
    return q.select(
        "month",
        F.col("n").alias("orders"),
        F.col("q0").alias("p50"),
        F.col("q1").alias("p90"),
        F.col("q2").alias("p99"),
    ).orderBy("month")


def active_companies_approx(orders: DataFrame) -> DataFrame:
    """Exact order count and approximate distinct ordering companies per Monday week."""
    return (
        live_orders(orders, columns=["order_date", "company_id"])
        .where(F.col("company_id").isNotNull())
        .groupBy(week_start().alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("company_id", DISTINCT_RSD)
            .cast(T.DoubleType())
            .alias("active_companies"),
        )
        .orderBy("week_start")
    )


def product_heavy_hitters_approx(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products that make up at least ``min_share`` of all live line items.

    One pass: per-product counts are combined on the map side, so the shuffle carries at most one
    row per product and partition, and a product holding a third of all lines costs no more than
    any other. The total is a scalar subquery over those per-product rows.
    """
    per_product = live_lines(lines, ["product_unit_variant_id"]).groupBy("product_unit_variant_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    total = per_product.agg(F.sum("lines").alias("t")).select("t").scalar()
    return (
        per_product.select(
            "product_unit_variant_id",
            "lines",
            (F.col("lines").cast(T.DoubleType()) / total).alias("share"),
        )
        .where(F.col("share") >= min_share)
        .orderBy(F.desc("lines"), "product_unit_variant_id")
    )
