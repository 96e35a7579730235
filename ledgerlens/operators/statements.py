"""Monthly statements of account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import AS_OF, month_start
from ledgerlens.sources.tables import live_orders

MONEY = "decimal(28,2)"


def customer_statements_monthly(orders: DataFrame, companies: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """What each customer owed at the start and end of every month, and what came in between.

    An invoice adds its amount on its issue date and takes it off on the day it is paid, also if that is
    earlier, so a balance is negative after payment in advance. Entries after ``as_of`` are left out. Months run
    from the customer's first entry to that of ``as_of``, which also compares with the accounting balance.
    """
    issued = live_orders(orders, columns=["company_id", "total_amount", "invoice_issue_date", "invoice_paid_at"]).where("invoice_issue_date is not null")
    amount, none = F.coalesce("total_amount", F.lit(0)).cast(MONEY), F.lit(0).cast(MONEY)
    entries = F.array(
        F.struct(F.col("invoice_issue_date").alias("day"), amount.alias("invoiced"), none.alias("paid")),
        F.struct(F.to_date("invoice_paid_at").alias("day"), none.alias("invoiced"), amount.alias("paid")),
    )
    monthly = (
        issued.select("company_id", F.inline(entries)).where(F.col("day") <= F.lit(as_of))
        .groupBy("company_id", month_start(F.col("day")).alias("month")).agg(F.sum("invoiced").cast(MONEY).alias("invoiced"), F.sum("paid").cast(MONEY).alias("paid"))
    )
    last = F.lit(as_of.replace(day=1))
    next_entry = F.lead("month").over(Window.partitionBy("company_id").orderBy("month"))
    monthly = monthly.withColumn("until", F.coalesce(F.add_months(next_entry, -1), last)).withColumnRenamed("month", "entered")
    months = monthly.withColumn("month", F.explode(F.sequence("entered", "until", F.expr("interval 1 month"))))
    added = [F.when(F.col("month") == F.col("entered"), F.col(c)).otherwise(none).cast(MONEY).alias(c) for c in ("invoiced", "paid")]
    so_far = Window.partitionBy("company_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balances = months.select("company_id", "month", *added).withColumn("closing_balance", F.sum(F.col("invoiced") - F.col("paid")).over(so_far).cast(MONEY))
    known = companies.select(F.col("id").alias("company_id"), "qb_balance")
    return balances.join(known, "company_id").select(
        "company_id", "month", (F.col("closing_balance") - F.col("invoiced") + F.col("paid")).cast(MONEY).alias("opening_balance"), "invoiced", "paid",
        "closing_balance", F.when(F.col("month") == last, F.col("qb_balance") - F.col("closing_balance")).cast(MONEY).alias("accounting_gap"),
    )
