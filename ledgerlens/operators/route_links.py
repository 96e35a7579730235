"""Links between orders and routes, from loading sheets on which order numbers were typed by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import order_day
from ledgerlens.session import work_table
from ledgerlens.sources.tables import distinct_by_id, live_orders

MAX_EDITS = 2
MAX_DAYS = 3


def number_code(number: Column | str) -> Column:
    """What tells order numbers apart: letters A to Z and digits, in upper case, without a leading ORD."""
    return F.regexp_replace(F.upper(F.regexp_replace(number, "[^A-Za-z0-9]", "")), "^ORD", "")


def shortened(code: Column, most: int) -> Column:
    """Every text that is left of ``code`` when up to ``most`` of its characters are deleted."""
    found = last = F.array(code)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, lambda c: F.transform(
            F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>")),
            lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1)),
        ))))
        found = F.array_union(found, last)
    return found


def nearest_orders(entries: DataFrame, orders: DataFrame, edits: int) -> DataFrame:
    """For entries with an order within exactly ``edits`` edits: the first and the last ``place`` of such orders.

    Two codes within ``edits`` edits of each other have a text in common that is left of both when as many
    characters are deleted. Such texts are many times the orders, so they are made only for orders of a company
    and day that some entry may mean, and only those that share one are compared.
    """
    def texts(code: str) -> Column:
        return F.explode(shortened(F.col(code), edits)).alias("left")

    days = F.explode(F.sequence(F.date_sub("load_date", MAX_DAYS), "load_date")).alias("day")
    a = entries.select("entry_id", "company_id", "code", days)
    b = orders.select("place", "company_id", "day", F.col("code").alias("order_code"))
    if edits:
        b = b.join(a.select("company_id", "day").distinct(), ["company_id", "day"], "left_semi")
    pairs = a.select("*", texts("code")).join(b.select("*", texts("order_code")), ["company_id", "day", "left"])
    return pairs.where(F.levenshtein("code", "order_code", edits) == edits).groupBy("entry_id").agg(
        F.lit(edits).alias("edits"), F.min("place").alias("first"), F.max("place").alias("last")
    )


def match_sheets(sheets: DataFrame, orders: DataFrame) -> DataFrame:
    """The order that each entry of the loading sheets means, one row per entry.

    An order is a candidate if the company is the same, the van was loaded on the order's day or up to three
    days later, and at most two edits (a character inserted, deleted or replaced) turn one number into the
    other. The candidate with the fewest edits is the match; several with the fewest leave the entry
    ``AMBIGUOUS``, and one without a candidate or a number is ``NONE``. Entries whose number is right are done
    first, so only the others are compared with similar numbers.
    """
    entries = work_table(
        distinct_by_id(sheets, ["route_id", "company_id", "load_date", "order_number_typed"])
        .select(F.col("id").alias("entry_id"), "route_id", "company_id", "load_date", number_code("order_number_typed").alias("code")),
        "sheet-entries",
    )
    numbers = live_orders(orders, columns=["company_id", "order_date", "order_number"]).select(
        "id", "company_id", order_day().alias("day"), number_code("order_number").alias("code")
    )
    # numbers in the place of ids keep the smallest and largest per entry in a hash table, without a sort of all pairs
    numbers = numbers.where("company_id is not null").withColumn("place", F.monotonically_increasing_id())
    numbers = work_table(numbers, "order-codes")
    longest = numbers.agg(F.max(F.length("code"))).first()[0] or 0
    left = entries.where((F.col("code") != "") & (F.length("code") <= longest + MAX_EDITS))
    found = None
    for edits in range(MAX_EDITS + 1):
        near = work_table(nearest_orders(left, numbers, edits), f"sheets-{edits}-edits")
        found = near if found is None else found.unionByName(near)
        left = left.join(near, "entry_id", "left_anti")
    single = numbers.select(F.col("place").alias("first"), F.col("place").alias("last"), F.col("id").alias("order_id"))
    found = found.join(single, ["first", "last"], "left")
    outcome = F.when(F.col("edits").isNull(), "NONE").when(F.col("order_id").isNull(), "AMBIGUOUS").otherwise("MATCHED")
    return entries.join(found, "entry_id", "left").select("entry_id", "route_id", outcome.alias("outcome"), "edits", "order_id")


def sheet_links(matches: DataFrame, orders: DataFrame) -> DataFrame:
    """The matches as links like those of ``route_orders``, with the order numbers of the orders."""
    numbers = live_orders(orders, columns=["order_number"]).select(F.col("id").alias("order_id"), "order_number")
    return matches.where("outcome = 'MATCHED'").join(numbers, "order_id").select("route_id", "order_number").distinct()
