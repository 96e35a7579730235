"""Loading the operational tables and the shared row filters every report applies.

Every column gets its declared type, whatever the file stores. Extra columns in a file are ignored;
a missing column fails the load before any job runs.

Two properties of the exports shape the shared filters:

* both fact tables are soft-deleted: a row is live while ``deleted_at`` is NULL;
* exports repeat rows, and rows that agree on ``id`` are exact copies, so de-duplicating on ``id``
  gives the distinct rows while letting Catalyst prune every column a report does not read.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import SCHEMAS


#: CSV as exported: a header line, doubled quotes, line breaks within quotes. Only a field without
#: quotes and text is NULL, so the marker for NULL is a code point that no text may contain.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\ufffe"}


class MissingColumnsError(ValueError):
    """A source file lacks columns that its declared schema requires."""


def table_path(source: str, name: str, file_format: str = "parquet") -> str:
    """Location of one table under a source folder: ``<source>/<name>.<file_format>``."""
    return os.path.join(source, f"{name}.{file_format}")


def load_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str = "parquet",
    schema: T.StructType | None = None,
    options: dict[str, str] | None = None,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Scan one table and give its columns their declared types.

    A missing column raises :class:`MissingColumnsError` instead of silently reading as NULL. Extra
    columns are ignored. ``options`` go to the reader; CSV files are taken to have a header line.
    ``extra`` columns, such as those of the files' metadata, are added.
    """
    declared = schema if schema is not None else SCHEMAS[name]
    defaults = CSV_OPTIONS if file_format == "csv" else {}
    found = spark.read.format(file_format).options(**{**defaults, **(options or {})}).load(path)
    missing = [f.name for f in declared.fields if f.name not in found.columns]
    if missing:
        raise MissingColumnsError(f"{name} at {path} lacks columns {missing}")
    typed = [
        F.col(f.name) if found.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ]
    return found.select(*typed, *(extra or []))


class Tables:
    """The six operational tables, each loaded on first use and then reused.

    A job that reads two tables never opens the other four, so it pays for no extra file listing or
    footer check. ``Tables.of`` wraps DataFrames that already exist.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **frames: DataFrame) -> Tables:
        return cls(frames.__getitem__)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_line_items(self) -> DataFrame:
        return self.table("order_line_items")

    @property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def route_orders(self) -> DataFrame:
        return self.table("route_orders")

    @property
    def orders(self) -> DataFrame:
        return self.order_headers

    @property
    def lines(self) -> DataFrame:
        return self.order_line_items


def load_tables(spark: SparkSession, source: str, file_format: str = "parquet") -> Tables:
    """The six tables under ``<source>/<name>.<file_format>``, each loaded when first used."""
    return Tables(lambda name: load_table(spark, name, table_path(source, name, file_format), file_format))


def day_start(day: dt.date | str) -> Column:
    """Midnight of ``day`` as a zoneless timestamp literal, comparable with ``order_date``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day).cast(T.TimestampNTZType())


def order_window(orders: DataFrame, start=None, end=None, column: str = "order_date") -> DataFrame:
    """Inclusive range on the raw order timestamp; either bound may be ``None``.

    Bounds are dates compared as midnight timestamps, so ``end`` keeps only orders placed exactly at
    00:00:00 on that day. A caller who wants the whole day passes the next day minus a tick, or a
    timestamp. The predicate stays on the bare column so that it reaches the Parquet scan.
    """
    cond = None
    if start is not None:
        cond = F.col(column) >= _bound(start)
    if end is not None:
        upper = F.col(column) <= _bound(end)
        cond = upper if cond is None else cond & upper
    return orders if cond is None else orders.where(cond)


def _bound(value) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value).cast(T.TimestampNTZType())
    return day_start(value)


def live_rows(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col("deleted_at").isNull())


def distinct_by_id(df: DataFrame, columns: list[str] | None = None, key: str = "id") -> DataFrame:
    """One row per ``id``, keeping ``key`` and ``columns`` (all columns when ``None``).

    Rows that share an id are exact copies in these exports, so the distinct rows of the columns a
    report reads are exactly one row per id: only those columns are shuffled, and the de-duplication
    is a hash aggregate keyed by them. Its partial aggregate before the shuffle collapses copies on
    the map side, so a heavily repeated row never lands whole on one task.
    """
    if columns is None:
        return df.dropDuplicates([key])
    keep = [key] + [c for c in dict.fromkeys(columns) if c != key]
    return df.select(*keep).distinct()


def live_orders(orders: DataFrame, start=None, end=None, columns: list[str] | None = None) -> DataFrame:
    """Distinct live orders in an optional ``order_date`` window (filters run before the shuffle).

    ``columns`` names the columns the caller reads besides ``id``; see :func:`distinct_by_id`.
    """
    return distinct_by_id(order_window(live_rows(orders), start, end), columns)


def live_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct live line items, keeping ``id`` and ``columns``."""
    return distinct_by_id(live_rows(lines), columns)


def lines_with_orders(
    lines: DataFrame,
    orders: DataFrame,
    order_columns: list[str],
    start=None,
    end=None,
    line_columns: list[str] | None = None,
) -> DataFrame:
    """Live lines joined to live orders in a window, carrying ``order_columns`` from the order.

    Lines of unknown orders drop (inner join). Lines meet their orders as they are exported and copies
    go afterwards, so lines of other orders are never shuffled where the window's orders are few enough
    for a broadcast, and else once, by order; the copies of a line then lie in one task already.
    """
    o = live_orders(orders, start, end, order_columns).select(
        F.col("id").alias("_oid"), *[F.col(c) for c in order_columns]
    )
    kept = live_rows(lines)
    if line_columns is not None:
        kept = kept.select("id", "order_id", *[c for c in line_columns if c not in ("id", "order_id")])
    return kept.join(o, kept["order_id"] == o["_oid"], "inner").drop("_oid").distinct()
