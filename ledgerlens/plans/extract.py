"""A copy of the tables to share, which hides who the customers are and gives the same figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.versions import new_version
from ledgerlens.sources.schemas import SCHEMAS, TABLE_NAMES
from ledgerlens.sources.tables import Tables

#: Columns whose values tell a customer or an order, in each table.
HIDDEN = {
    "order_headers": ["id", "company_id", "order_number"],
    "order_line_items": ["id", "order_id"],
    "companies": ["id"],
    "route_orders": ["order_number"],
}


def pseudonym(value: Column | str, secret: str) -> Column:
    """A text that stands for ``value``: the same for equal values, and not to be found without the secret.

    This is a keyed hash (HMAC) over SHA-256; NULL stays NULL.
    """
    key = (secret.encode() if len(secret.encode()) <= 64 else _digest(secret)).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    value = F.col(value) if isinstance(value, str) else value
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def _digest(text: str) -> bytes:
    import hashlib

    return hashlib.sha256(text.encode()).digest()


def hidden(table: DataFrame, name: str, secret: str) -> DataFrame:
    """One table with its rows as they are, but for names and what tells a customer or an order."""
    out = table.withColumns({c: pseudonym(c, secret) for c in HIDDEN.get(name, [])})
    return out.withColumn("name", F.lit("[ANONYMISED]")) if name == "companies" else out


def anonymised_extract(spark: SparkSession, tables: Tables, output: str, secret: str) -> DataFrame:
    """Write the copies of all six tables as one new version under ``output``; returns that of the orders.

    The same secret gives the same values in every run. It is not written, nor is any old value beside its new one.
    """
    folder = new_version(output)
    for name in TABLE_NAMES:
        hidden(tables.table(name), name, secret).write.parquet(f"{folder}/{name}.parquet")
    return spark.read.schema(SCHEMAS["order_headers"]).parquet(f"{folder}/order_headers.parquet")
