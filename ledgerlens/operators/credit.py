"""What customers owed at the moment of each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import as_double, order_day
from ledgerlens.session import work_table
from ledgerlens.sources.tables import live_orders

HOLD_DAYS = 30
SPANS = 9  # spans of 1, 2, 4, ... days, up to 512

FIGURES = {"arrears_invoices": F.sum, "_amount": F.sum, "_due": F.min}


def covering_spans(first: Column, end: Column) -> Column:
    """The fewest aligned spans of days that make up the days from ``first`` up to, but not on, ``end``.

    Days are counted from 1970. A span of size ``2**level`` starts at a multiple of its size.
    """
    parts = []
    for level in range(SPANS + 1):
        size = 1 << level
        low, high = F.ceil(first / size).cast("int"), F.floor(end / size).cast("int")
        if level < SPANS:
            odd = F.filter(F.array(F.when(low % 2 == 1, low), F.when((high % 2 == 1) & (low < high - low % 2), high - 1)), lambda i: i.isNotNull())
        else:
            odd = F.sequence(low, high - 1)
        levels = F.array_repeat(F.lit(level), F.size(odd))
        parts.append(F.when(low < high, F.arrays_zip(levels.alias("level"), odd.alias("number"))))
    return F.flatten(F.filter(F.array(*parts), lambda spans: spans.isNotNull()))


def orders_despite_credit_hold(orders: DataFrame) -> DataFrame:
    """Orders placed while invoices of the company were 30 days or more past due, with the debt at that moment.

    An invoice counts from the day on which it is both issued and 30 days past due until the moment it is
    paid; a payment at the very moment of the order has cleared it. Orders without a company drop,
    cancelled ones stay. ``arrears_amount`` takes a missing amount as 0.

    A company's history is split by time, so a large customer is spread over many tasks: the whole days on which
    an invoice counts are written as a few spans, which are added up before they meet the days of orders, and
    only payments made on the day of an order are compared with it by time.
    """
    columns = ["company_id", "order_date", "total_amount", "invoice_issue_date", "invoice_due_date", "invoice_paid_at"]
    live = work_table(live_orders(orders, columns=columns).where("company_id is not null").withColumn("day", order_day()), "company-orders")
    last = live.agg(F.max("day")).first()[0]
    start = F.greatest("invoice_issue_date", F.date_add("invoice_due_date", HOLD_DAYS))
    invoices = live.where("invoice_issue_date is not null and invoice_due_date is not null").select(
        "company_id", start.alias("start"), F.col("invoice_paid_at").alias("paid"), F.col("invoice_due_date").alias("_due"),
        F.coalesce("total_amount", F.lit(0)).alias("_amount"), F.lit(1).cast("long").alias("arrears_invoices"),
    ).where((F.col("start") <= F.lit(last)) & (F.col("paid").isNull() | (F.to_date("paid") >= F.col("start"))))
    end = F.least(F.coalesce(F.to_date("paid"), F.date_add(F.lit(last), 1)), F.date_add(F.lit(last), 1))
    spans = (
        invoices.select("company_id", *FIGURES, F.explode(covering_spans(F.unix_date("start"), F.unix_date(end))).alias("span"))
        .groupBy("company_id", "span").agg(*[add(c).alias(c) for c, add in FIGURES.items()])
    )
    levels = F.transform(
        F.sequence(F.lit(0), F.lit(SPANS)),
        lambda level: F.struct(level.alias("level"), F.floor(F.unix_date("day") / F.pow(F.lit(2), level)).cast("int").alias("number")),
    )
    by_day = (
        live.select("company_id", "day").distinct().withColumn("span", F.explode(levels)).join(spans, ["company_id", "span"])
        .groupBy("company_id", "day").agg(*[add(c).alias(f"{c}_before") for c, add in FIGURES.items()])
    )
    # payments of a day and its orders, latest first; at the same moment the order comes first
    paid = invoices.where("paid is not null").select("company_id", F.to_date("paid").alias("day"), F.col("paid").alias("order_date"), *FIGURES)
    later = Window.partitionBy("company_id", "day").orderBy(F.desc("order_date"), F.col("id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = live.select("id", "company_id", "day", "order_date", "total_amount").unionByName(paid, allowMissingColumns=True)
    found = both.select("id", "company_id", "day", "order_date", "total_amount", *[add(c).over(later).alias(c) for c, add in FIGURES.items()])
    debt = found.where("id is not null").join(by_day, ["company_id", "day"], "left")
    total = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c in ("arrears_invoices", "_amount")}
    return debt.select(
        "id", "company_id", "order_date", as_double("total_amount").alias("total_amount"),
        total["arrears_invoices"].alias("arrears_invoices"), as_double(total["_amount"]).alias("arrears_amount"),
        F.date_diff("day", F.least("_due", "_due_before")).alias("oldest_days"),
    ).where("arrears_invoices > 0")
