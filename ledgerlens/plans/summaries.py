"""Small daily summaries of the orders, from which any span of days is answered.

A day's summary has its number of orders, a sketch of its companies and one of its order values. Sketches add
up, and their size does not grow with the orders. Days whose orders changed are summarised again; the
others stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import AS_OF, order_day
from ledgerlens.operators.credit import SPANS, covering_spans
from ledgerlens.plans.versions import PREFIX, exists, names_in, new_version
from ledgerlens.session import work_table
from ledgerlens.sources.tables import live_orders

COMPANY_BITS = 14  # 2**14 registers: a standard error of 0.8%
VALUE_ITEMS = 1000  # a rank error of about 0.4%
SUMMARY = "day date, content decimal(38,0), orders long, companies binary, amounts binary, version long"


class DailySummaries:
    """One summary per order day. One update at a time may run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def current(self) -> DataFrame:
        """The latest summary of each day."""
        folders = [f"{self.path}/{name}" for name in names_in(self.spark, self.path) if name.startswith(PREFIX)]
        folders = [folder for folder in folders if exists(self.spark, f"{folder}/_SUCCESS")]
        log = self.spark.read.schema(SUMMARY).parquet(*folders) if folders else self.spark.createDataFrame([], SUMMARY)
        return log.groupBy("day").agg(F.max_by(F.struct("content", "orders", "companies", "amounts"), "version").alias("s")).select("day", "s.*")

    def update(self, orders: DataFrame) -> None:
        """Summarise the days whose live orders differ from those of their summary, also if none is left."""
        live = live_orders(orders, columns=["order_date", "company_id", "total_amount"]).withColumn("day", order_day())
        content = F.sum(F.xxhash64("id", "company_id", "total_amount").cast("decimal(38,0)")).cast("decimal(38,0)")
        days = live.groupBy("day").agg(content.alias("new"))
        known = self.current().where("orders > 0").select("day", "content")
        changed = work_table(days.join(known, "day", "full").where(~F.col("new").eqNullSafe(F.col("content"))).select("day", F.col("new").alias("content")), "changed-days")
        sketches = live.join(changed, "day", "left_semi").groupBy("day").agg(
            F.count("*").alias("orders"), F.hll_sketch_agg("company_id", F.lit(COMPANY_BITS)).alias("companies"),
            F.kll_sketch_agg_double(F.col("total_amount").cast("double"), F.lit(VALUE_ITEMS)).alias("amounts"),
        )
        version = len(names_in(self.spark, self.path))
        changed.join(sketches, "day", "left").select(
            "day", "content", F.coalesce("orders", F.lit(0)).alias("orders"), "companies", "amounts", F.lit(version).cast("long").alias("version")
        ).write.parquet(new_version(self.path))

    def windows(self, spans: DataFrame) -> DataFrame:
        """Figures of the spans of ``days`` days up to ``end_day``, both columns of ``spans``.

        Summaries are first added up to aligned spans of 1, 2, 4, ... days, of which any window needs a few.
        """
        levels = F.transform(
            F.sequence(F.lit(0), F.lit(SPANS)),
            lambda level: F.struct(level.alias("level"), F.floor(F.unix_date("day") / F.pow(F.lit(2), level)).cast("int").alias("number")),
        )
        merged = [
            F.sum("orders").alias("orders"), F.hll_union_agg("companies").alias("companies"), F.kll_merge_agg_double("amounts", F.lit(VALUE_ITEMS)).alias("amounts"),
        ]
        sums = self.current().where("orders > 0").withColumn("span", F.explode(levels)).groupBy("span").agg(*merged)
        end = F.unix_date("end_day") + 1
        parts = spans.withColumn("span", F.explode(covering_spans(end - F.col("days"), end)))
        found = parts.join(sums, "span").groupBy("end_day", "days").agg(*merged)
        some = F.kll_sketch_get_n_double("amounts") > 0
        return spans.join(found, ["end_day", "days"], "left").select(
            "end_day", "days", F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce(F.hll_sketch_estimate("companies"), F.lit(0)).cast("double").alias("active_companies"),
            *[F.when(some, F.kll_sketch_get_quantile_double("amounts", F.lit(q))).alias(name) for q, name in ((0.5, "p50_amount"), (0.9, "p90_amount"))],
        )


def recent_windows(spark: SparkSession, as_of: dt.date = AS_OF, back: int = 90, lengths: tuple[int, ...] = (7, 30, 90, 180, 365)) -> DataFrame:
    """Spans of some lengths up to each of the last days."""
    ends = [as_of - dt.timedelta(days=i) for i in range(back, -1, -1)]
    return spark.createDataFrame([(end, days) for end in ends for days in lengths], "end_day date, days int")
