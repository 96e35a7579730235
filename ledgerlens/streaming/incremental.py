"""Streaming versions of the reports: the same definitions, kept up to date file by file.

Each stream reads new files of one table, keeps the rows that its report counts, drops those whose id
it has already seen (the ids lie in a state store on disk and are restored from the checkpoint), and
maintains the report's additive counts in a stateful aggregation. Nothing is dropped for lateness: a late row simply updates the day, week or month it
belongs to. The complete count table is written at every micro-batch as a new version ordered by the
batch id (:mod:`ledgerlens.plans.versions`); a replay after a failure writes the same counts again,
and readers take the newest complete version. The checkpoint lets a stopped stream resume
without counting a file twice; after the whole table has streamed, the finished report equals the
batch report.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import AS_OF, LONG_DAYS, SHORT_DAYS, days_before, month_start, week_start
from ledgerlens.operators import delivery, orders as order_reports, products
from ledgerlens.plans.versions import new_version, read_latest
from ledgerlens.session import shared_dir
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import live_rows, order_window


# Part of every checkpoint folder name: a change to a stream's state layout takes a new number, so
# a new layout never resumes from a checkpoint written by an old one.
STATE_VERSION = 4

STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, name: str, path: str, files_per_batch: int = 64) -> DataFrame:
    """New files of a table as a stream, with the table's declared schema.

    ``path`` is a folder of files, or one file (then its folder is watched for that file name).
    """
    reader = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
    )
    if _is_file(spark, path):
        folder, file_name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def run_counts(counts: DataFrame, sink: str, checkpoint: str) -> None:
    """Run a streaming aggregation until the available files are processed (complete output)."""
    settings = counts.sparkSession.conf

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_version(sink, order=batch_id))

    before = settings.get(STORE_SETTING)
    settings.set(STORE_SETTING, DISK_STORE)
    try:
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        settings.set(STORE_SETTING, before)


def stream_folders(spark: SparkSession, report: str, source_path: str) -> tuple[str, str]:
    """Sink and checkpoint folders of one report over one source, under the shared folder."""
    tag = hashlib.sha1(source_path.encode()).hexdigest()[:12]
    base = shared_dir(spark, "streams", f"{report}-v{STATE_VERSION}", tag)
    return os.path.join(base, "counts"), os.path.join(base, "checkpoint")


def _first_seen(stream: DataFrame) -> DataFrame:
    """Rows whose id has not been seen before (ids kept in the state store)."""
    return stream.dropDuplicates(["id"])


def order_health_daily_stream(
    spark: SparkSession,
    orders_path: str,
    sink: str,
    checkpoint: str,
    start: dt.date = days_before(AS_OF, SHORT_DAYS),
    end: dt.date = AS_OF,
) -> DataFrame:
    """Daily order health maintained from streamed order files; returns the current report."""
    stream = order_window(live_rows(read_stream(spark, "order_headers", orders_path)), start, end)
    run_counts(order_reports.daily_health_counts(_first_seen(stream)), sink, checkpoint)
    return order_reports.finish_daily_health(read_latest(spark, sink))


def _window_orders(orders: DataFrame, start, end) -> DataFrame:
    return order_window(live_rows(orders), start, end).select("id", "order_date").distinct()


def fill_rate_weekly_stream(
    spark: SparkSession,
    lines_path: str,
    orders: DataFrame,
    sink: str,
    checkpoint: str,
    start: dt.date = days_before(AS_OF, SHORT_DAYS),
    end: dt.date = AS_OF,
) -> DataFrame:
    """Weekly fill rate maintained from streamed line files against the full order table."""
    lines = live_rows(read_stream(spark, "order_line_items", lines_path))
    o = _window_orders(orders, start, end).select(
        F.col("id").alias("_oid"), week_start().alias("week_start")
    )
    joined = _first_seen(lines.join(o, lines["order_id"] == o["_oid"], "inner"))
    run_counts(order_reports.weekly_fill_counts(joined), sink, checkpoint)
    return order_reports.finish_weekly_fill(read_latest(spark, sink))


def impact_monthly_stream(
    spark: SparkSession,
    lines_path: str,
    orders: DataFrame,
    sink: str,
    checkpoint: str,
    start: dt.date = days_before(AS_OF, LONG_DAYS),
    end: dt.date | None = None,
) -> DataFrame:
    """Monthly rescued kg and CO2 maintained from streamed line files."""
    lines = live_rows(read_stream(spark, "order_line_items", lines_path))
    o = _window_orders(orders, start, end).select(
        F.col("id").alias("_oid"), month_start().alias("month")
    )
    joined = _first_seen(lines.join(o, lines["order_id"] == o["_oid"], "inner"))
    run_counts(products.monthly_impact_counts(joined), sink, checkpoint)
    return products.finish_monthly_impact(read_latest(spark, sink))


def late_delivery_stream(
    spark: SparkSession,
    orders_path: str,
    route_orders: DataFrame,
    routes: DataFrame,
    sink: str,
    checkpoint: str,
    min_orders: int = 30,
) -> DataFrame:
    """Late-delivery patterns maintained from streamed order files, links read in full."""
    rated = _first_seen(
        live_rows(read_stream(spark, "order_headers", orders_path)).where(
            F.col("cancelled_at").isNull() & F.col("on_time_delivery").isNotNull()
        )
    )
    joined = delivery.rated_with_links(rated, delivery.route_links(route_orders, routes))
    run_counts(delivery.late_counts(joined), sink, checkpoint)
    counts = read_latest(spark, sink).withColumn("dow", F.col("dow").cast(T.IntegerType()))
    return delivery.finish_late_patterns(counts, min_orders)
