"""Daily figures that follow changed orders and lines, kept as one export after another is taken in.

Of each export only the orders and lines are worked on that differ from what is known. A changed line is one that
goes and one that comes: the first takes its quantities off its order, the second adds them. A changed order takes
its old share off its old day and adds the new one to its new day. The figures of the export before, plus these
signed changes, are the new figures. All that an export adds lies in a folder of its own and counts once that is
complete, so a stopped run changes nothing and taking the export again finishes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import delivered_quantity, is_cancelled, order_day, ordered_quantity, zero_if_null
from ledgerlens.plans.versions import latest_version, names_in, new_version, write_marker
from ledgerlens.sources.tables import live_lines, live_orders, live_rows

ORDER_PARTS = {"orders": "bigint", "total_amount": "decimal(28,2)", "cancelled_orders": "bigint", "paid_amount": "decimal(28,2)"}
LINE_PARTS = {"ordered_qty": "decimal(24,3)", "received_qty": "decimal(24,3)", "kgs_rescued": "decimal(24,3)"}
PARTS = ORDER_PARTS | LINE_PARTS


def order_shares(orders: DataFrame) -> DataFrame:
    """What each live order adds to its day."""
    return _order_shares(live_orders(orders, columns=["order_date", "total_amount", "status", "cancelled_at", "invoice_paid_at"]))


def _order_shares(live: DataFrame) -> DataFrame:
    amount = zero_if_null("total_amount")
    parts = [F.lit(1), amount, F.when(is_cancelled(), 1).otherwise(0), F.when(F.col("invoice_paid_at").isNotNull(), amount).otherwise(0)]
    return live.select("id", order_day().alias("order_day"), *[p.cast(t).alias(c) for p, (c, t) in zip(parts, ORDER_PARTS.items(), strict=True)])


def line_shares(lines: DataFrame) -> DataFrame:
    """What each live line adds to its order."""
    return _line_shares(live_lines(lines, ["order_id", "order_quantity", "quantity_received", "kgs_rescued"]))


def _line_shares(live: DataFrame) -> DataFrame:
    parts = [ordered_quantity(), delivered_quantity(), zero_if_null("kgs_rescued")]
    return live.select("id", "order_id", *[p.cast(t).alias(c) for p, (c, t) in zip(parts, LINE_PARTS.items(), strict=True)])


def signed_sums(changes: DataFrame, key: str, parts: dict[str, str]) -> DataFrame:
    """Per ``key``: all new parts less all old ones, from rows with the structs ``old`` and ``new``."""
    def side(name: str, sign: int) -> Column:
        return F.struct(F.col(f"{name}.{key}").alias(key), *[(F.col(f"{name}.{c}") * sign).cast(t).alias(c) for c, t in parts.items()])

    rows = changes.select(F.explode(F.array(side("old", -1), side("new", 1))).alias("share")).select("share.*")
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.sum(c).cast(t).alias(c) for c, t in parts.items()])


class DailyFigures:
    """Figures per order day as of each export. One export at a time may be taken in."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def exports(self) -> dict[dt.date, str]:
        """The complete folder of each export taken in, by its date."""
        found = {name: latest_version(self.spark, f"{self.path}/{name}") for name in names_in(self.spark, self.path)}
        return {dt.date.fromisoformat(name): folder for name, folder in sorted(found.items()) if folder}

    def _log(self, part: str, shares: DataFrame) -> DataFrame:
        """All changes of ``part`` so far, as ``id``, ``old``, ``new`` and ``exported``; ``shares`` has its columns."""
        row = shares.drop("id").schema.simpleString()
        schema = f"id string, old {row}, new {row}, exported date"
        folders = [f"{folder}/{part}" for folder in self.exports().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _write_changes(self, folder: str, changes: DataFrame, exported_on: dt.date) -> DataFrame:
        changes = changes.select("id", "old", "new", F.lit(exported_on).alias("exported"))
        changes.write.option("compression", "zstd").parquet(folder)
        return self.spark.read.schema(changes.schema).parquet(folder)

    def _changed_lines(self, lines: DataFrame) -> DataFrame:
        """Lines that come, as ``new``, and lines that go, as ``old``.

        Rows are dealt by order. The lines of an order are close together in an export, so they compress well on
        their way, and what they add to the order is summed before it is shuffled.
        """
        shares = _line_shares(live_rows(lines))
        row = shares.columns
        log = self._log("lines", shares)
        sides = F.explode(F.array(*[F.struct("id", f"{side}.*", F.lit(n).alias("known")) for side, n in (("old", -1), ("new", 1))]))
        known = log.select(sides.alias("row")).select("row.*").withColumn("found", F.lit(0))
        rows = shares.withColumns({"known": F.lit(0), "found": F.lit(1)})
        rows = rows.unionByName(known) if self.exports() else rows
        # quantities of a line fit 18 digits, which take half the room of longer decimals
        rows = rows.withColumns({c: F.col(c).cast("decimal(18,3)") for c in LINE_PARTS})
        both = rows.where("order_id is not null").repartition("order_id").groupBy(row).agg(F.sum("known").alias("known"), F.max("found").alias("found"))
        share = F.struct("order_id", *[F.col(c).cast(t).alias(c) for c, t in LINE_PARTS.items()])
        return both.where("known != found").select("id", F.when(F.col("found") == 0, share).alias("old"), F.when(F.col("found") == 1, share).alias("new"))

    def _changed_orders(self, orders: DataFrame, moved: DataFrame) -> DataFrame:
        """Orders whose share differs from the known one; ``moved`` is what changed lines add to them."""
        # copies of an order are equal, so the largest value is that of each
        rows = _order_shares(live_rows(orders)).unionByName(moved, allowMissingColumns=True)
        sums = [F.sum(c).alias(c) for c in LINE_PARTS]
        current = rows.groupBy("id").agg(*[F.max(c).alias(c) for c in ("order_day", *ORDER_PARTS)], *sums)
        whole = current.select("id", "order_day", *[F.col(c).cast(t) for c, t in PARTS.items()])
        known = self._log("orders", whole).groupBy("id").agg(F.max_by("new", "exported").alias("old"))
        # an order that is not live keeps the sums of its lines, but has no day to add them to
        parts = [F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in ORDER_PARTS.items()]
        parts += [(F.coalesce(f"old.{c}", F.lit(0)) + F.coalesce(c, F.lit(0))).cast(t).alias(c) for c, t in LINE_PARTS.items()]
        both = known.join(current, "id", "full").select("id", "old", F.struct("order_day", *parts).alias("new"))
        return both.where(~F.col("old").eqNullSafe(F.col("new")))

    def take(self, orders: DataFrame, lines: DataFrame, exported_on: dt.date) -> None:
        """Bring the figures up to date with an export of all orders and their lines.

        Rows that an export lacks count as gone. Exports come in by date; one of a date that was taken
        before changes nothing, and one older than the last raises ``ValueError``.
        """
        done = self.exports()
        if exported_on in done:
            return
        if done and exported_on < max(done):
            raise ValueError(f"the export of {exported_on} is older than the last one taken, of {max(done)}")
        folder = new_version(f"{self.path}/{exported_on}")
        changed = self._write_changes(f"{folder}/lines", self._changed_lines(lines), exported_on)
        moved = signed_sums(changed, "order_id", LINE_PARTS).withColumnRenamed("order_id", "id")
        changed = self._write_changes(f"{folder}/orders", self._changed_orders(orders, moved), exported_on)
        days = signed_sums(changed, "order_day", PARTS)
        if done:
            days = days.unionByName(self.spark.read.parquet(f"{done[max(done)]}/figures"))
        total = days.groupBy("order_day").agg(*[F.sum(c).cast(t).alias(c) for c, t in PARTS.items()]).where("orders > 0")
        total.coalesce(1).write.parquet(f"{folder}/figures")
        write_marker(self.spark, f"{folder}/_SUCCESS")

    def figures(self) -> DataFrame:
        """One row per export and order day with live orders."""
        kept = ", ".join(f"{c} {t}" for c, t in PARTS.items())
        out = self.spark.createDataFrame([], f"export_date date, order_day date, {kept}")
        for day, folder in self.exports().items():
            out = out.unionByName(self.spark.read.parquet(f"{folder}/figures").withColumn("export_date", F.lit(day)))
        return out
