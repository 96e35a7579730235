"""The weekly health pack: all ten reports for one reporting date, each written to its own folder.

Layout: ``<output>/as_of=<date>/<report>/v-<order>-<id>/`` (Parquet, see
:mod:`ledgerlens.plans.versions`). Each report is written whole by one Spark job into a new version
folder and is complete once its ``_SUCCESS`` marker exists. Markers in ``<date>/_runs`` tell when a run
began and when it was complete. A run that was stopped is taken up again: its finished reports stay,
and only the missing ones are computed. After a complete run, the next one adds a new version of each
of that date's reports and leaves other dates alone. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import AS_OF, LONG_DAYS, MEDIUM_DAYS, SHORT_DAYS, days_before
from ledgerlens.operators import delivery, orders, pricing, products, receivables
from ledgerlens.sources.schemas import TABLE_NAMES
from ledgerlens.plans.versions import latest_version, names_in, new_version, read_latest, version_order, write_marker
from ledgerlens.sources.tables import Tables

REPORTS = [
    "order_health_daily",
    "fill_rate_weekly",
    "invoice_aging",
    "dso_distribution",
    "overdue_exposure",
    "below_cost_sales",
    "coupon_performance",
    "impact_monthly",
    "product_leaderboard",
    "late_delivery_patterns",
]


def pack_reports(t: Tables, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """The ten reports with windows ending on ``as_of`` and starting 90, 180 or 365 days earlier."""
    short, medium, long = (days_before(as_of, n) for n in (SHORT_DAYS, MEDIUM_DAYS, LONG_DAYS))
    return {
        "order_health_daily": orders.order_health_daily(t.orders, short, as_of),
        "fill_rate_weekly": orders.fill_rate_weekly(t.orders, t.lines, short, as_of),
        "invoice_aging": receivables.invoice_aging(t.orders, as_of, medium, as_of),
        "dso_distribution": receivables.dso_distribution(t.orders, long, as_of),
        "overdue_exposure": receivables.overdue_exposure(t.orders, t.companies, as_of),
        "below_cost_sales": pricing.below_cost_sales(t.orders, t.lines, t.products, medium, None),
        "coupon_performance": pricing.coupon_performance(t.orders, medium, as_of),
        "impact_monthly": products.impact_monthly(t.orders, t.lines, long, None),
        "product_leaderboard": products.product_leaderboard(
            t.orders, t.lines, t.products, medium, as_of
        ),
        "late_delivery_patterns": delivery.late_delivery_patterns(
            t.orders, t.route_orders, t.routes
        ),
    }


def report_folder(output: str, as_of: dt.date, report: str) -> str:
    return f"{output}/as_of={as_of.isoformat()}/{report}"


def health_pack(
    spark: SparkSession,
    t: Tables,
    output: str,
    as_of: dt.date = AS_OF,
    parallel: int = 4,
) -> DataFrame:
    """Write the ten reports for ``as_of`` under ``output``; return (report, rows written).

    All six tables are opened first, so a missing column fails the run before anything is written.
    The reports are independent, so up to ``parallel`` of them are submitted at once and share the
    cluster; a failure in one is raised after the others finish.
    """
    for name in TABLE_NAMES:
        t.table(name)
    runs = report_folder(output, as_of, "_runs")
    begun = [n.split(".") for n in names_in(spark, runs)]
    run = max((int(n) for n, _ in begun), default=0)
    if not run or [f"{run:020d}", "complete"] in begun:
        run = time.time_ns()
        write_marker(spark, f"{runs}/{run:020d}.begun")

    def write(item) -> None:
        report, df = item
        folder = report_folder(output, as_of, report)
        done = latest_version(spark, folder)
        if done is None or version_order(done) != run:
            df.write.parquet(new_version(folder, run))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, pack_reports(t, as_of).items()))
    write_marker(spark, f"{runs}/{run:020d}.complete")
    counts = [
        read_latest(spark, report_folder(output, as_of, r))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(r).alias("report"), F.col("rows").cast(T.LongType()))
        for r in REPORTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
