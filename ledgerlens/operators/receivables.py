"""Receivables: invoice states, days to pay, overdue exposure, ageing and collections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import (
    AS_OF,
    LONG_DAYS,
    MEDIUM_DAYS,
    SHORT_DAYS,
    as_double,
    count_ratio,
    days_before,
    days_to_pay,
    invoice_state,
    is_cancelled,
    is_overdue,
    ratio,
)
from ledgerlens.operators.orders import calendar
from ledgerlens.sources.tables import live_orders

MASKED_NAME = "[ANONYMISED]"
INVOICE_COLUMNS = ["total_amount", "invoice_issue_date", "invoice_due_date", "invoice_paid_at"]


def invoice_aging(
    orders: DataFrame,
    as_of: dt.date = AS_OF,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Orders and value per invoice state, largest value first.

    A payment after ``as_of`` still reads as PAID, so this is the state today, not a snapshot.
    ``payment_status`` is ignored; ``invoice_paid_at`` decides.
    """
    return (
        live_orders(orders, start, end, INVOICE_COLUMNS)
        .groupBy(invoice_state(as_of).alias("invoice_state"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_total"))
        .select("invoice_state", "orders", as_double("_total").alias("total_amount"))
        .orderBy(F.desc_nulls_first("total_amount"), "invoice_state")
    )


def _paid_days(orders: DataFrame, start, end) -> DataFrame:
    return (
        live_orders(orders, start, end, ["company_id", *INVOICE_COLUMNS])
        .where(F.col("invoice_issue_date").isNotNull() & F.col("invoice_paid_at").isNotNull())
        .select("company_id", days_to_pay().alias("days"))
    )


def dso_distribution(
    orders: DataFrame,
    start: dt.date | None = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Days from invoice to payment: count, 2-place mean and exact interpolated percentiles.

    Exactly one row, also for empty input (0 and four NULLs). The exact percentile keeps one count
    per distinct day value, and days to pay take few distinct values, so its state stays small.
    """
    return (
        _paid_days(orders, start, end)
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.sum("days").alias("_days"),
            F.percentile("days", [0.5, 0.75, 0.9]).alias("_p"),
        )
        .select(
            "paid_orders",
            count_ratio(F.col("_days"), F.col("paid_orders"), 2).alias("avg_days_to_pay"),
            F.col("_p")[0].alias("p50_days"),
            F.col("_p")[1].alias("p75_days"),
            F.col("_p")[2].alias("p90_days"),
        )
    )


def dso_by_terms(
    orders: DataFrame,
    companies: DataFrame,
    start: dt.date | None = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Days to pay per credit term of the customer, with exact median and 90th percentile.

    Paid orders are first counted per (company, days), so the join with the customer table moves one
    row per company and day value; the percentiles then weigh each day value by its count.
    """
    per_company = (
        _paid_days(orders, start, end)
        .groupBy("company_id", "days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    c = companies.select(F.col("id").alias("_cid"), "invoice_due_days")
    return (
        per_company.join(c, per_company["company_id"] == c["_cid"], "inner")
        .groupBy("invoice_due_days")
        .agg(
            F.sum("n").alias("paid_orders"),
            F.sum(F.col("days") * F.col("n")).alias("_days"),
            F.percentile("days", [0.5, 0.9], F.col("n")).alias("_p"),
        )
        .select(
            "invoice_due_days",
            "paid_orders",
            count_ratio(F.col("_days"), F.col("paid_orders"), 2).alias("avg_days_to_pay"),
            F.col("_p")[0].alias("p50_days"),
            F.col("_p")[1].alias("p90_days"),
        )
        .orderBy("invoice_due_days")
    )


def overdue_orders(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Live orders of any age, cancelled included, that are issued, unpaid and due before ``as_of``."""
    return live_orders(orders, columns=["company_id", *INVOICE_COLUMNS]).where(is_overdue(as_of))


def overdue_by_company(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per company id: overdue order count, the plain sum of amounts and the sum with NULL as 0."""
    return (
        overdue_orders(orders, as_of)
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("overdue_orders"),
            F.sum("total_amount").alias("overdue_amount"),
            F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("overdue_value"),
        )
    )


def overdue_exposure(
    orders: DataFrame, companies: DataFrame, as_of: dt.date = AS_OF, limit: int = 50
) -> DataFrame:
    """The ``limit`` known companies with the largest overdue value, names masked.

    Orders are aggregated per company before the join, unknown or NULL companies drop before the
    ranking, NULL amounts rank first and ties go to the lower id. The top-k is taken without a full
    sort (each partition keeps its best ``limit`` rows).
    """
    per_company = overdue_by_company(orders, as_of)
    c = companies.select("id", "invoice_due_days", "qb_balance")
    return (
        per_company.join(c, per_company["company_id"] == c["id"], "inner")
        .orderBy(F.desc_nulls_first("overdue_amount"), F.asc("id"))
        .limit(limit)
        .select(
            "id",
            F.lit(MASKED_NAME).alias("company_name"),
            "invoice_due_days",
            as_double("qb_balance").alias("qb_balance"),
            "overdue_orders",
            as_double("overdue_amount").alias("overdue_amount"),
        )
    )


def overdue_concentration(
    orders: DataFrame, companies: DataFrame, as_of: dt.date = AS_OF, top: int = 10
) -> DataFrame:
    """Share of overdue value owed by the ``top`` largest known debtors; exactly one row.

    The per-company values are summed once in full and once over the top-k (a distributed take of
    ``top`` rows); both go through one aggregate, so no join with the totals is needed.
    """
    per_company = (
        overdue_by_company(orders, as_of)
        .join(companies.select(F.col("id").alias("company_id")), "company_id", "left_semi")
        .select("company_id", "overdue_value")
    )
    largest = per_company.orderBy(F.desc("overdue_value"), "company_id").limit(top)
    tagged = per_company.withColumn("_top", F.lit(False)).unionByName(
        largest.withColumn("_top", F.lit(True))
    )
    zero = F.lit(0).cast(T.DecimalType(28, 2))
    return tagged.agg(
        F.count_if(~F.col("_top")).alias("debtors"),
        F.coalesce(F.sum(F.when(~F.col("_top"), F.col("overdue_value"))), zero).alias("_total"),
        F.coalesce(F.sum(F.when(F.col("_top"), F.col("overdue_value"))), zero).alias("_top_sum"),
    ).select(
        "debtors",
        as_double("_total").alias("total_overdue"),
        as_double("_top_sum").alias("top_overdue"),
        ratio(F.col("_top_sum"), F.col("_total")).alias("top_share"),
    )


def days_past_due(as_of: dt.date) -> F.Column:
    return F.datediff(F.lit(as_of), F.col("invoice_due_date"))


# Collection stages by days past due: reminders from 7, 14 and 21 days, credit hold from 30.
ESCALATION_STAGES = [(30, "CREDIT_HOLD"), (21, "REMINDER_3"), (14, "REMINDER_2"), (7, "REMINDER_1")]


def collections_escalation(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Collection stage of every overdue invoice, counted in days from its due date."""
    days = days_past_due(as_of)
    stage = F.lit("NONE")
    for threshold, name in reversed(ESCALATION_STAGES):
        stage = F.when(days >= threshold, F.lit(name)).otherwise(stage)
    return overdue_orders(orders, as_of).select(
        "id",
        "company_id",
        "invoice_due_date",
        as_double("total_amount").alias("total_amount"),
        days.cast(T.IntegerType()).alias("days_overdue"),
        stage.alias("stage"),
    )


def ar_aging_buckets(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Overdue value per company split into 1-30, 31-60, 61-90 and 91+ days past due."""
    days = days_past_due(as_of)
    amount = F.coalesce(F.col("total_amount"), F.lit(0).cast(T.DecimalType(18, 2)))
    zero = F.lit(0).cast(T.DecimalType(18, 2))

    def bucket(lo: int, hi: int | None):
        cond = days >= lo if hi is None else days.between(lo, hi)
        return F.sum(F.when(cond, amount).otherwise(zero))

    return (
        overdue_orders(orders, as_of)
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("overdue_orders"),
            bucket(1, 30).alias("d1_30"),
            bucket(31, 60).alias("d31_60"),
            bucket(61, 90).alias("d61_90"),
            bucket(91, None).alias("d91_plus"),
            F.sum(amount).alias("overdue_amount"),
        )
        .select(
            "company_id",
            "overdue_orders",
            *[as_double(c).alias(c) for c in ["d1_30", "d31_60", "d61_90", "d91_plus"]],
            as_double("overdue_amount").alias("overdue_amount"),
        )
    )


def ar_history_daily(
    orders: DataFrame,
    start: dt.date = days_before(AS_OF, SHORT_DAYS),
    end: dt.date = AS_OF,
) -> DataFrame:
    """Overdue invoice count and value as they stood on each day of the window.

    An order is overdue on day d when issued on or before d, due before d, and unpaid or paid on or
    after d (so still overdue on the day it is paid). Each order contributes +1 on the first such day and -1 after the last, clipped to the
    window; the per-day changes are summed (map-side) and accumulated over the calendar, whose length
    is the number of days in the window. Orders are never expanded per day.
    """
    first = F.greatest(F.col("invoice_issue_date"), F.date_add(F.col("invoice_due_date"), 1))
    last = F.to_date("invoice_paid_at")
    lo = F.greatest(first, F.lit(start))
    hi = F.coalesce(F.least(last, F.lit(end)), F.lit(end))
    amount = F.coalesce(F.col("total_amount"), F.lit(0).cast(T.DecimalType(18, 2)))
    spans = (
        live_orders(orders, columns=INVOICE_COLUMNS)
        .where(F.col("invoice_issue_date").isNotNull() & F.col("invoice_due_date").isNotNull())
        .select(lo.alias("lo"), hi.alias("hi"), amount.alias("amount"))
        .where(F.col("lo") <= F.col("hi"))
    )
    changes = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("day"), F.lit(1).alias("dn"), F.col("amount").alias("da")),
                F.struct(
                    F.date_add(F.col("hi"), 1).alias("day"),
                    F.lit(-1).alias("dn"),
                    (-F.col("amount")).alias("da"),
                ),
            )
        ).alias("c")
    ).select("c.*")
    per_day = changes.groupBy("day").agg(F.sum("dn").alias("dn"), F.sum("da").alias("da"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar(orders, start, end)
        .join(per_day, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce(F.col("dn"), F.lit(0))).over(running).cast(T.LongType()).alias("overdue_orders"),
            as_double(F.sum(F.coalesce(F.col("da"), F.lit(0))).over(running)).alias("overdue_amount"),
        )
        .orderBy("day")
    )


def company_scorecard(
    orders: DataFrame,
    companies: DataFrame,
    as_of: dt.date = AS_OF,
    start: dt.date | None = days_before(AS_OF, MEDIUM_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Per known customer with window orders: volume, value, cancel rate, overdue value, median DSO.

    One pass over the live orders computes window and all-history measures per company before the
    join with the customer table.
    """
    in_window = F.lit(True)
    if start is not None:
        in_window = in_window & (F.col("order_date") >= F.lit(start).cast(T.TimestampNTZType()))
    if end is not None:
        in_window = in_window & (F.col("order_date") <= F.lit(end).cast(T.TimestampNTZType()))
    paid_days = F.when(
        in_window & F.col("invoice_issue_date").isNotNull() & F.col("invoice_paid_at").isNotNull(),
        days_to_pay(),
    )
    per_company = (
        live_orders(
            orders,
            columns=["company_id", "order_date", "status", "cancelled_at", *INVOICE_COLUMNS],
        )
        .groupBy("company_id")
        .agg(
            F.count_if(in_window).alias("orders"),
            F.sum(F.when(in_window, F.col("total_amount"))).alias("_value"),
            F.count_if(in_window & is_cancelled()).alias("_cancelled"),
            F.sum(
                F.when(is_overdue(as_of), F.coalesce(F.col("total_amount"), F.lit(0)))
            ).alias("_overdue"),
            F.percentile(paid_days, 0.5).alias("median_days_to_pay"),
        )
        .where(F.col("orders") > 0)
    )
    c = companies.select(F.col("id").alias("company_id"), "invoice_due_days")
    return per_company.join(c, "company_id", "inner").select(
        "company_id",
        "invoice_due_days",
        "orders",
        as_double("_value").alias("order_value"),
        count_ratio(F.col("_cancelled"), F.col("orders")).alias("cancel_rate"),
        as_double(F.coalesce(F.col("_overdue"), F.lit(0))).alias("overdue_amount"),
        "median_days_to_pay",
    )


def credit_terms_breaches(
    orders: DataFrame,
    companies: DataFrame,
    as_of: dt.date = AS_OF,
    start: dt.date | None = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Known customers whose median days to pay exceeds their credit terms, largest overdue first.

    Days to pay come from window orders that are issued and paid; late-paid orders are those paid
    after more days than the terms allow. The overdue value (NULL amounts as 0) covers live orders of
    any age unpaid and due before ``as_of``. One pass counts orders per (company, days to pay); that
    small result meets the customer table, and the median weighs each day value by its count.
    Companies without terms are left out.
    """
    in_window = F.lit(True)
    if start is not None:
        in_window = in_window & (F.col("order_date") >= F.lit(start).cast(T.TimestampNTZType()))
    if end is not None:
        in_window = in_window & (F.col("order_date") <= F.lit(end).cast(T.TimestampNTZType()))
    paid_days = F.when(
        in_window & F.col("invoice_issue_date").isNotNull() & F.col("invoice_paid_at").isNotNull(),
        days_to_pay(),
    )
    per_days = (
        live_orders(orders, columns=["company_id", "order_date", *INVOICE_COLUMNS])
        .groupBy("company_id", paid_days.alias("days"))
        .agg(
            F.count_if(paid_days.isNotNull()).alias("n"),
            F.sum(F.when(is_overdue(as_of), F.coalesce(F.col("total_amount"), F.lit(0)))).alias("od"),
        )
    )
    c = companies.select(F.col("id").alias("company_id"), "invoice_due_days").where(
        F.col("invoice_due_days").isNotNull()
    )
    return (
        per_days.join(c, "company_id", "inner")
        .groupBy("company_id", "invoice_due_days")
        .agg(
            F.sum("n").alias("paid_orders"),
            F.sum(F.when(F.col("days") > F.col("invoice_due_days"), F.col("n"))).alias("_late"),
            F.percentile("days", 0.5, F.col("n")).alias("median_days_to_pay"),
            F.sum("od").alias("_overdue"),
        )
        .where(F.col("median_days_to_pay") > F.col("invoice_due_days"))
        .select(
            "company_id",
            "invoice_due_days",
            "paid_orders",
            F.coalesce(F.col("_late"), F.lit(0)).cast(T.LongType()).alias("late_paid_orders"),
            "median_days_to_pay",
            as_double(F.coalesce(F.col("_overdue"), F.lit(0))).alias("overdue_amount"),
        )
        .orderBy(F.desc("overdue_amount"), "company_id")
    )
