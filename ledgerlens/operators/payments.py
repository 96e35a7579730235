"""How long invoices stay unpaid, open ones included, and what that says about cash to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import AS_OF, LONG_DAYS, as_double, days_before
from ledgerlens.sources.tables import live_orders

INVOICE = ["company_id", "total_amount", "invoice_issue_date", "invoice_paid_at"]


def _issued(orders: DataFrame, as_of: dt.date, start=None, end=None) -> DataFrame:
    """Live invoices issued by ``as_of``: whether paid by then, and their age when paid or else then."""
    paid = F.coalesce(F.to_date("invoice_paid_at") <= F.lit(as_of), F.lit(False))
    until = F.when(paid, F.to_date("invoice_paid_at")).otherwise(F.lit(as_of))
    return (
        live_orders(orders, start, end, INVOICE)
        .where(F.col("invoice_issue_date") <= F.lit(as_of))
        .select(
            "company_id", "total_amount", paid.alias("paid"),
            F.greatest(F.datediff(until, "invoice_issue_date"), F.lit(0)).alias("day"),
        )
    )


def _with_terms(per_company: DataFrame, companies: DataFrame) -> DataFrame:
    """Adds the company's credit terms; NULL for companies without terms and for unknown ones."""
    terms = companies.select(F.col("id").alias("company_id"), "invoice_due_days")
    return per_company.join(terms, "company_id", "left")


def payment_survival_curve(
    orders: DataFrame,
    companies: DataFrame,
    as_of: dt.date = AS_OF,
    start: dt.date | None = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Share of invoices still unpaid by days since issue, per credit terms (Kaplan-Meier estimate).

    An open invoice counts as at risk up to its age, so slow payers are not left out as they are from
    days to pay. One row per group of terms and day on which an invoice was paid; payments before the
    issue date count as day 0. Invoices are counted per company and day before the join, and the
    windows run over one row per day of a group.
    """
    counts = F.count(F.lit(1)).alias("n"), F.count_if("paid").alias("paid")
    per_company = _issued(orders, as_of, start, end).groupBy("company_id", "day").agg(*counts)
    per_day = (
        _with_terms(per_company, companies)
        .groupBy("invoice_due_days", "day")
        .agg(F.sum("n").alias("n"), F.sum("paid").alias("paid"))
    )
    group = Window.partitionBy("invoice_due_days").orderBy("day")
    return (
        per_day.withColumn("at_risk", F.sum("n").over(group.rowsBetween(0, Window.unboundedFollowing)))
        .where(F.col("paid") > 0)
        .select(
            "invoice_due_days",
            "day",
            "at_risk",
            "paid",
            F.product(1 - F.col("paid") / F.col("at_risk"))
            .over(group.rowsBetween(Window.unboundedPreceding, 0))
            .alias("share_unpaid"),
        )
        .orderBy("invoice_due_days", "day")
    )


def collections_forecast_weekly(
    orders: DataFrame,
    companies: DataFrame,
    as_of: dt.date = AS_OF,
    weeks: int = 12,
    start: dt.date | None = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = AS_OF,
) -> DataFrame:
    """Invoices and cash expected from open invoices in each of the next ``weeks`` weeks.

    An invoice open for ``a`` days is paid in a week with the chance that the survival curve of its
    credit terms (:func:`payment_survival_curve`, of orders from ``start`` to ``end``) gives, provided
    that it was unpaid at ``a``. Open invoices of any order date count. They are summed per terms and
    age first, so everything after that works on one row per age.
    """
    open_invoices = _issued(orders, as_of).where(~F.col("paid")).groupBy("company_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    ages = (
        _with_terms(open_invoices, companies)
        .groupBy("invoice_due_days", "day")
        .agg(F.sum("n").alias("n"), as_double(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"))
    )
    ahead = ages.select(
        "invoice_due_days", F.col("day").alias("age"), "n", "amount", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week")
    ).withColumn("day", F.col("age") + 7 * F.col("week"))
    curve = payment_survival_curve(orders, companies, as_of, start, end).select("invoice_due_days", "day", "share_unpaid")
    so_far = Window.partitionBy("invoice_due_days").orderBy("day")  # a day's own row of the curve included
    unpaid = F.coalesce(F.last("share_unpaid", ignorenulls=True).over(so_far), F.lit(1.0))
    by_week = Window.partitionBy("invoice_due_days", "age").orderBy("week")
    chance = F.when(F.col("at_age") > 0, (F.col("before") - F.col("unpaid")) / F.col("at_age")).otherwise(0.0)
    expected = (
        ahead.unionByName(curve, allowMissingColumns=True)
        .withColumn("unpaid", unpaid)
        .where(F.col("week").isNotNull())
        .withColumn("before", F.lag("unpaid").over(by_week))
        .withColumn("at_age", F.first("unpaid").over(by_week))
        .where(F.col("week") > 0)
        .groupBy("week")
        .agg(F.sum(chance * F.col("n")).alias("invoices"), F.sum(chance * F.col("amount")).alias("amount"))
    )
    calendar = orders.sparkSession.range(1, weeks + 1).select(F.col("id").cast(T.IntegerType()).alias("week"))
    return (
        calendar.join(expected, "week", "left")
        .select(
            "week",
            F.date_add(F.lit(as_of), 7 * F.col("week")).alias("week_end"),
            F.coalesce("invoices", F.lit(0.0)).alias("expected_invoices"),
            F.coalesce("amount", F.lit(0.0)).alias("expected_amount"),
        )
        .orderBy("week")
    )
