"""Customers: ordering cadence, monthly cohorts, and accounts that belong to the same customer."""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import AS_OF, as_double, count_ratio, month_start, order_day
from ledgerlens.operators.receivables import overdue_by_company
from ledgerlens.sources.tables import live_orders


def _company_orders(orders: DataFrame) -> DataFrame:
    return live_orders(orders, columns=["company_id", "order_date"]).where(
        F.col("company_id").isNotNull()
    )


def company_order_cadence(orders: DataFrame) -> DataFrame:
    """Per company: order count, first and last order, ordering days and the median gap in days.

    Orders are first reduced to distinct (company, day) pairs, so the per-company window that finds
    consecutive days holds at most one row per calendar day, however many orders a company places.
    """
    live = _company_orders(orders)
    summary = live.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    days = live.select("company_id", order_day().alias("day")).distinct()
    by_day = Window.partitionBy("company_id").orderBy("day")
    gaps = (
        days.select(
            "company_id",
            F.datediff(F.col("day"), F.lag("day").over(by_day)).alias("gap"),
        )
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("order_days"),
            F.percentile("gap", 0.5).alias("median_gap_days"),
        )
    )
    return summary.join(gaps, "company_id").select(
        "company_id",
        "orders",
        "first_order",
        "last_order",
        "order_days",
        "median_gap_days",
    )


def company_cohorts(orders: DataFrame) -> DataFrame:
    """Companies of each first-order month that order again 0, 1, 2 ... months later, with retention."""
    active = (
        _company_orders(orders).select("company_id", month_start().alias("month")).distinct()
    )
    first = active.groupBy("company_id").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(first, "company_id").select(
        "company_id",
        "cohort_month",
        F.months_between("month", "cohort_month").cast(T.IntegerType()).alias("months_since"),
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        tagged.groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("companies"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "companies",
            "cohort_size",
            count_ratio(F.col("companies"), F.col("cohort_size")).alias("retention"),
        )
        .orderBy("cohort_month", "months_since")
    )


@cache
def accented_letters() -> tuple[str, str]:
    """Every character that Unicode composes of another and accents, and those others in the same order."""
    plain = {}
    for letter in map(chr, range(0xC0, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", letter)
        if parts != letter:
            plain[letter] = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
    pairs = [(letter, base) for letter, base in plain.items() if len(base) == 1]
    return "".join(letter for letter, _ in pairs), "".join(base for _, base in pairs)


def same_name(name: str) -> F.Column:
    """A name as it reads without accents, letter case, punctuation and extra space; Limited is Ltd."""
    plain = F.lower(F.regexp_replace(F.translate(F.col(name), *accented_letters()), r"\p{M}", ""))
    words = F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " ")
    return F.trim(F.regexp_replace(words, r"(?<![^ ])limited(?![^ ])", "ltd"))


def duplicate_company_accounts(
    companies: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Accounts that share a name (:func:`same_name`) with others, and what they owe together.

    A credit hold on one of them should cover all. ``group_id`` is the least company id of the group.
    Names without letters or digits belong to no group.
    """
    owed = overdue_by_company(orders, as_of).select(F.col("company_id"), "overdue_value")
    accounts = (
        companies.select(F.col("id").alias("company_id"), same_name("name").alias("_name"))
        .where(F.col("_name") != "")
        .join(owed, "company_id", "left")
        .withColumn("overdue_value", F.coalesce("overdue_value", F.lit(0)))
    )
    groups = (
        accounts.groupBy("_name")
        .agg(
            F.min("company_id").alias("group_id"),
            F.count(F.lit(1)).alias("accounts"),
            F.sum("overdue_value").alias("group_overdue"),
        )
        .where(F.col("accounts") > 1)
    )
    return accounts.join(groups, "_name").select(
        "company_id",
        "group_id",
        "accounts",
        as_double("overdue_value").alias("overdue_amount"),
        as_double("group_overdue").alias("group_overdue"),
    )
