"""Weekly demand per product, forecast by smoothing its history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import AS_OF, ordered_quantity, week_start
from ledgerlens.sources.tables import day_start, lines_with_orders

HELD_OUT = 8  # weeks on which the parameters of a product are compared
PERIODS = (1, 4, 13, 52)
#: How fast the level and the seasonal share follow new weeks, and how many weeks a season has.
PARAMETERS = np.array(list(product((0.05, 0.1, 0.2, 0.35, 0.5, 0.8), (0.1, 0.3), PERIODS)))


def smoothed(sales: np.ndarray, parameters: np.ndarray, ahead: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of each week from those before it, and of ``ahead`` weeks after the last; a column per parameter.

    A forecast is the smoothed level times the seasonal share of the week.
    """
    follow, follow_season, period = parameters[:, 0], parameters[:, 1], parameters[:, 2].astype(int)
    each = np.arange(len(parameters))
    season = np.ones((max(PERIODS), len(parameters)))
    level = np.full(len(parameters), sales[: min(4, len(sales))].mean())
    past = np.zeros((len(sales), len(parameters)))
    for week, sold in enumerate(sales):
        place = week % period
        share = season[place, each]
        past[week] = level * share
        level = level + follow * (sold / np.maximum(share, 0.1) - level)
        season[place, each] = np.where(period > 1, share + follow_season * (np.clip(sold / np.maximum(level, 1e-9), 0.2, 5) - share), 1)
    weeks = len(sales) + np.arange(ahead)
    return past, level * season[weeks[:, None] % period, each]


def forecast(sales: np.ndarray, ahead: int) -> np.ndarray:
    """The next weeks, with the parameters that were best on the last ``HELD_OUT`` weeks.

    Seasons count from two whole ones on. A history of fewer weeks than are held out is averaged.
    """
    if len(sales) <= HELD_OUT:
        return np.full(ahead, sales.mean())
    usable = PARAMETERS[(PARAMETERS[:, 2] == 1) | (2 * PARAMETERS[:, 2] <= len(sales) - HELD_OUT)]
    past, after = smoothed(sales, usable, ahead)
    errors = np.abs(past[-HELD_OUT:] - sales[-HELD_OUT:, None]).sum(axis=0)
    return after[:, errors.argmin()]


def demand_forecast_weekly(orders: DataFrame, lines: DataFrame, products: DataFrame, as_of: dt.date = AS_OF, ahead: int = 4) -> DataFrame:
    """Quantity of each known product likely to be ordered in the next ``ahead`` Monday weeks.

    The history are the whole weeks before that of ``as_of``, from the product's first order; weeks without an
    order count as 0. The week of ``as_of`` is the first one forecast.
    """
    this_week = as_of - dt.timedelta(days=as_of.weekday())
    sold = lines_with_orders(lines, orders, ["order_date"], line_columns=["product_unit_variant_id", "order_quantity"]).where(F.col("order_date") < day_start(this_week))
    weekly = sold.groupBy(F.col("product_unit_variant_id").alias("id"), week_start().alias("week")).agg(F.sum(ordered_quantity()).cast("double").alias("sold"))
    history = weekly.groupBy("id").agg(F.collect_list(F.struct("week", "sold")).alias("weeks")).join(products.select("id", "name"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, name, weeks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = min(w["week"] for w in weeks)
                sales = np.zeros((this_week - first).days // 7)
                for w in weeks:
                    sales[(w["week"] - first).days // 7] = w["sold"]
                rows += [(key, name, this_week + dt.timedelta(weeks=i), float(x)) for i, x in enumerate(forecast(sales, ahead))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["product_id", "product_name", "week_start", "forecast_qty"])

    return history.select("id", "name", "weeks").mapInArrow(run, "product_id string, product_name string, week_start date, forecast_qty double")
