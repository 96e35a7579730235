"""Business definitions shared by the reports, each one named Column expression.

Rounding follows decimal arithmetic: ratios are exact decimal quotients rounded half away from zero,
and only the finished value becomes a double. Division by zero gives NULL, never an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed reporting date and the three look-back windows of the weekly pack.
AS_OF = dt.date(2025, 10, 21)
SHORT_DAYS = 90
MEDIUM_DAYS = 180
LONG_DAYS = 365


def days_before(day: dt.date, days: int) -> dt.date:
    return day - dt.timedelta(days=days)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    return col(c).cast(T.DoubleType())


def ratio(numerator: Column, denominator: Column, places: int | None = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``, as a double.

    The rounding is exact: with k = (2|n| * 10^places + |d|) div (2|d|) in integer division of
    the decimal (or integral) inputs, the result is sign(n/d) * k / 10^places. A decimal quotient
    would first be cut to the scale Spark can keep (as few as 6 places for wide sums) and then be
    rounded a second time. A zero or NULL denominator gives NULL, never an error.
    ``places=None`` returns the unrounded quotient in double precision.
    """
    if places is None:
        return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))
    scale = 10**places
    divisor = F.when(denominator != 0, F.abs(denominator) * 2)
    k = F.call_function("div", F.abs(numerator) * (2 * scale) + F.abs(denominator), divisor)
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -k).otherwise(k)
    return signed.cast(T.DoubleType()) / float(scale)


def count_ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """Ratio of two counts, exact and rounded half away from zero."""
    return ratio(
        numerator.cast(T.DecimalType(20, 0)), denominator.cast(T.DecimalType(20, 0)), places
    )


def mean(total: Column, count: Column, places: int | None = 2) -> Column:
    """Decimal sum over a count, rounded from the exact quotient (not Spark's 6-place ``avg``)."""
    return ratio(total, count.cast(T.DecimalType(20, 0)), places)


# --- order predicates -------------------------------------------------------------------------


def status_reads_cancelled(status: str = "status") -> Column:
    """True when the status text contains 'cancel' in any letter case; NULL status is false."""
    return F.coalesce(F.col(status).ilike("%cancel%"), F.lit(False))


def is_cancelled() -> Column:
    """Cancelled by either signal: a cancellation time, or a status that reads as cancelled."""
    return F.col("cancelled_at").isNotNull() | status_reads_cancelled()


def is_cancelled_by_time() -> Column:
    """Cancelled by the timestamp alone; the status text is ignored."""
    return F.col("cancelled_at").isNotNull()


def has_coupon() -> Column:
    """A coupon id, or a positive discount. A zero or NULL discount alone is no coupon."""
    return F.col("coupon_id").isNotNull() | F.coalesce(
        F.col("coupon_discount_amount") > 0, F.lit(False)
    )


def is_overdue(as_of: dt.date) -> Column:
    """Issued, unpaid and due strictly before ``as_of``."""
    return (
        F.col("invoice_issue_date").isNotNull()
        & F.col("invoice_paid_at").isNull()
        & (F.col("invoice_due_date") < F.lit(as_of))
    )


def invoice_state(as_of: dt.date) -> Column:
    """First match wins: NOT_ISSUED, PAID (even if paid after ``as_of``), OVERDUE, ISSUED_NOT_DUE."""
    return (
        F.when(F.col("invoice_issue_date").isNull(), F.lit("NOT_ISSUED"))
        .when(F.col("invoice_paid_at").isNotNull(), F.lit("PAID"))
        .when(F.col("invoice_due_date") < F.lit(as_of), F.lit("OVERDUE"))
        .otherwise(F.lit("ISSUED_NOT_DUE"))
    )


def days_to_pay() -> Column:
    """Whole days from invoice issue to the calendar date of payment; negative values stay."""
    return F.datediff(F.to_date("invoice_paid_at"), F.col("invoice_issue_date"))


def order_day() -> Column:
    return F.to_date("order_date")


def week_start(day: Column | None = None) -> Column:
    """Monday of the week of ``day`` (a date)."""
    return F.trunc(order_day() if day is None else day, "week")


def month_start(day: Column | None = None) -> Column:
    return F.trunc(order_day() if day is None else day, "month")


def weekday_sunday_zero() -> Column:
    """Weekday the order was placed, Sunday 0 to Saturday 6."""
    return (F.dayofweek("order_date") - 1).cast(T.IntegerType())


# --- line measures ----------------------------------------------------------------------------


def zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(_decimal_type_of(c)))


_LINE_DECIMALS = {
    "order_quantity": T.DecimalType(14, 3),
    "quantity_received": T.DecimalType(14, 3),
    "selling_price": T.DecimalType(18, 2),
    "cogs": T.DecimalType(18, 2),
    "kgs_rescued": T.DecimalType(14, 3),
    "co2_tonnes": T.DecimalType(18, 6),
    "total_amount": T.DecimalType(18, 2),
}


def _decimal_type_of(c: str) -> T.DataType:
    return _LINE_DECIMALS.get(c, T.DecimalType(18, 2))


def audit_quantity() -> Column:
    """Quantity for the pricing audit: received, else ordered, else 0."""
    return F.coalesce(
        F.col("quantity_received"), F.col("order_quantity"), F.lit(0).cast(T.DecimalType(14, 3))
    )


def delivered_quantity() -> Column:
    """Quantity received with NULL as 0; it never falls back to the ordered quantity."""
    return zero_if_null("quantity_received")


def ordered_quantity() -> Column:
    return zero_if_null("order_quantity")
