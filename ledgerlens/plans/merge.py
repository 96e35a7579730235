"""Curated tables kept by key: snapshot loads, and upserts of one export after another.

An upserted table is a log. Each merge writes the batches that the table does not hold yet into a new
folder, every row with the number of its merge, its batch and its place in the export, and then commits
them in order by small markers. What has no marker is not part of the table, so a stopped merge leaves
the batches committed so far, and the next one takes up the rest. An export that was merged before, by its
name, changes nothing. Of a new one, the days or chunks are merged whose content differs from what was
merged last for them, also if they are as they were once before. Readers get the last row of each key; :meth:`UpsertTable.compact` writes that down once, and later
reads start from there.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans.versions import exists, files_name, new_version, read_latest, write_marker
from ledgerlens.sources.schemas import SCHEMAS, TABLE_NAMES
from ledgerlens.sources.tables import load_table, table_path

BATCH = "_batch"
POSITION = "_pos"
MERGE = "_merge"
KEPT_WITH_ROWS = f"{MERGE} long, {BATCH} long, {POSITION} struct<file:string,row:bigint>"
COMMITS = 16


def file_place(prefix: Column | None = None) -> Column:
    """Where a row stands in an export: its file, by name or by ``prefix`` first, and its row there."""
    path = F.col("_metadata.file_path")
    return F.struct(
        (path if prefix is None else F.concat(prefix, path)).alias("file"), F.col("_metadata.row_index").alias("row")
    ).alias(POSITION)


def row_number_in_export(placed: DataFrame) -> DataFrame:
    """Adds ``_number``, from 0, in the order of ``_pos``. The only window is over one row per file."""
    file = F.col(f"{POSITION}.file")
    files = placed.groupBy(file.alias("_file")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        placed.join(offsets, file == F.col("_file"))
        .withColumn("_number", F.col("_before") + F.col(f"{POSITION}.row"))
        .drop("_file", "_before")
    )


@dataclass(frozen=True)
class Merged:
    """Batches of one merge of an export that are committed: those up to ``through``."""

    merge: int
    export: str
    folder: str
    through: int
    whole: bool
    snapshot: bool


class UpsertTable:
    """A table keyed by ``key``, kept as a log of merges (see the module's description).

    One merge at a time may write to a table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "id"):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key

    def merges(self) -> list[Merged]:
        """What is committed of each merge, in order."""
        folder = f"{self.path}/commits"
        if not exists(self.spark, folder):
            return []
        kind = "merge long, export string, folder string, through long, whole boolean, snapshot boolean"
        markers = self.spark.read.schema(kind).json(folder)
        last = markers.groupBy("merge").agg(F.max_by(F.struct("*"), "through").alias("m")).orderBy("merge")
        return [Merged(**r.m.asDict()) for r in last.collect()]

    def _folder(self, name: str) -> str:
        return f"{self.path}/merges/{name}"

    def _commit(self, merged: Merged) -> None:
        name = f"{merged.merge:08d}-{merged.through:012d}"
        write_marker(self.spark, f"{self.path}/commits/{name}.json", json.dumps(merged.__dict__))

    def _read(self, merges: list[Merged], part: str, schema: T.StructType) -> DataFrame:
        """Committed rows of ``part`` of some merges; whole merges are read together."""
        reader = self.spark.read.schema(schema)
        found = [reader.parquet(f"{self._folder(m.folder)}/{part}").where(F.col(BATCH) <= m.through) for m in merges if not m.whole]
        if whole := [f"{self._folder(m.folder)}/{part}" for m in merges if m.whole]:
            found.append(reader.parquet(*whole))
        out = found[0] if found else self.spark.createDataFrame([], schema)
        for more in found[1:]:
            out = out.unionByName(more)
        return out

    def merge(self, rows: DataFrame, export: str) -> int:
        """Merge the batches of ``rows`` that differ from the last ones of their number; returns how many do.

        ``export`` names the rows as a whole. Nothing is done if it was merged before, or if another export
        followed one that had been stopped. ``rows`` has the table's columns, ``_batch`` (a number; batches are applied in its order) and
        ``_pos``. A row replaces what the table holds under its key, and the last one in a batch counts.
        """
        done, names = self.merges(), self.schema.fieldNames()
        exports = [m for m in done if not m.snapshot]
        before = [m for m in exports if m.export == export]
        if before and (before[-1].whole or before[-1] is not exports[-1]):
            return 0
        content = F.sum(F.xxhash64(*names).cast("decimal(38,0)")).cast("decimal(38,0)")
        found = rows.groupBy(BATCH).agg(F.count("*").alias("n"), content.alias("content"))
        merged = T.StructType([*found.schema.fields, T.StructField(MERGE, T.LongType())])
        latest = self._read(done, "batches", merged).groupBy(BATCH).agg(F.max_by(F.struct("n", "content"), MERGE).alias("known"))
        known = latest.select(BATCH, "known.*")
        number = done[-1].merge + 1 if done else 0
        folder = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        batches = f"{self._folder(folder)}/batches"
        found.join(known, [BATCH, "n", "content"], "left_anti").withColumn(MERGE, F.lit(number).cast("long")).write.parquet(batches)
        new = self.spark.read.schema(found.schema).parquet(batches)
        n, first, last = new.agg(F.count("*"), F.min(BATCH), F.max(BATCH)).first()
        if n:
            rows.join(new.select(BATCH), BATCH, "left_semi").select(
                *names, F.lit(number).cast("long").alias(MERGE), BATCH, POSITION
            ).write.parquet(f"{self._folder(folder)}/rows")
            step = ceil((last - first + 1) / COMMITS)
            for through in [*range(first + step - 1, last, step), last]:
                self._commit(Merged(number, export, folder, through, through == last, False))
        return n

    def current(self) -> DataFrame:
        """The table as of the last commit: one row per key."""
        done = self.merges()
        start = max((i for i, m in enumerate(done) if m.snapshot), default=0)
        schema = T.StructType(self.schema.fields + T._parse_datatype_string(KEPT_WITH_ROWS).fields)
        log = self._read(done[start:], "rows", schema)
        if len(done) == start + 1 and done[start].snapshot:
            return log.select(*self.schema.fieldNames())
        row = F.struct(*self.schema.fieldNames())
        return log.groupBy(self.key).agg(F.max_by(row, F.struct(MERGE, BATCH, POSITION)).alias("row")).select("row.*")

    def compact(self) -> None:
        """Write the current rows as a snapshot, from which later reads start."""
        done = self.merges()
        if not done:
            return
        number = done[-1].merge + 1
        folder = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        place = F.struct(F.lit("").alias("file"), F.lit(0).cast("long").alias("row"))
        self.current().withColumns(
            {MERGE: F.lit(number).cast("long"), BATCH: F.lit(0).cast("long"), POSITION: place}
        ).write.parquet(f"{self._folder(folder)}/rows")
        kind = T._parse_datatype_string(f"{BATCH} long, n long, content decimal(38,0), {MERGE} long")
        self.spark.createDataFrame([], kind).write.parquet(f"{self._folder(folder)}/batches")
        self._commit(Merged(number, "", folder, 0, True, True))


def orders_upsert_merge(spark: SparkSession, orders_path: str, target: str) -> DataFrame:
    """Merge an order export into a table keyed by id, a batch per calendar day of ``order_date``."""
    table = UpsertTable(spark, target, SCHEMAS["order_headers"])
    day = F.coalesce(F.unix_date(F.to_date("order_date")), F.lit(-1)).cast("long")
    table.merge(load_table(spark, "order_headers", orders_path, extra=[file_place()]).withColumn(BATCH, day), files_name(spark, orders_path))
    return table.current()


def line_items_upsert_merge(
    spark: SparkSession, lines_path: str, target: str, chunk_rows: int = 100_000
) -> DataFrame:
    """Merge a line export into a table keyed by id, a batch per ``chunk_rows`` rows in file order."""
    table = UpsertTable(spark, target, SCHEMAS["order_line_items"])
    placed = row_number_in_export(load_table(spark, "order_line_items", lines_path, extra=[file_place()]))
    table.merge(placed.withColumn(BATCH, F.floor(F.col("_number") / chunk_rows).cast("long")), files_name(spark, lines_path))
    return table.current()


def orders_stream_upsert(
    spark: SparkSession, orders_path: str, target: str, checkpoint: str
) -> DataFrame:
    """Keep a curated orders table current from new order files, one upsert per micro-batch.

    A micro-batch that is replayed after a failure has the same number and rows as before, so it is
    recognised and not merged twice.
    """
    from ledgerlens.streaming.incremental import read_stream

    table = UpsertTable(spark, target, SCHEMAS["order_headers"])

    def upsert(rows: DataFrame, number: int) -> None:
        table.merge(rows.withColumn(BATCH, F.lit(number).cast("long")), f"batch {number}")

    written = F.lpad(F.unix_millis("_metadata.file_modification_time").cast("string"), 16, "0")
    query = (
        read_stream(spark, "order_headers", orders_path)
        .select("*", file_place(written))
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current()


def snapshot_load(spark: SparkSession, source: str, output: str, parallel: int = 3) -> DataFrame:
    """Load the six exports into curated tables with exact repeated rows removed.

    ``<output>/curated/<table>`` holds the distinct rows with a first column; rows whose first column
    is NULL go to ``<output>/quarantine/<table>``. Both are versioned outputs
    (:mod:`ledgerlens.plans.versions`): a rerun writes new versions that replace the old ones for
    readers of :func:`curated_table`, without deleting them. Values are kept exactly as exported.
    Returns one row of load counts per table, read back from what was written; every row read was
    written, put in quarantine or a repeated copy. Up to ``parallel`` tables load at once.
    """
    def load(name: str) -> DataFrame:
        df = load_table(spark, name, table_path(source, name))
        key = df.columns[0]
        curated = new_version(f"{output}/curated/{name}")
        quarantine = new_version(f"{output}/quarantine/{name}")
        df.where(F.col(key).isNotNull()).distinct().write.parquet(curated)
        df.where(F.col(key).isNull()).distinct().write.parquet(quarantine)
        deleted = (
            F.col("deleted_at").isNotNull() if "deleted_at" in df.columns else F.lit(False)
        )
        written = spark.read.schema(df.schema).parquet(curated)
        aside = spark.read.schema(df.schema).parquet(quarantine)
        parts = (
            df.select(F.lit("read").alias("kind"), F.lit(False).alias("_del"))
            .unionByName(written.select(F.lit("written").alias("kind"), deleted.alias("_del")))
            .unionByName(aside.select(F.lit("aside").alias("kind"), deleted.alias("_del")))
        )
        return parts.agg(
            F.count_if(F.col("kind") == "read").alias("rows_read"),
            F.count_if(F.col("kind") == "written").alias("rows_written"),
            F.count_if((F.col("kind") != "read") & F.col("_del")).alias("soft_deleted"),
            F.count_if(F.col("kind") == "aside").alias("quarantined"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows_read",
            "rows_written",
            (F.col("rows_read") - F.col("rows_written") - F.col("quarantined")).alias("duplicate_rows"),
            "soft_deleted",
            "quarantined",
        )

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(load, TABLE_NAMES))
    stats = rows[0]
    for row in rows[1:]:
        stats = stats.unionByName(row)
    return stats


def curated_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """The current curated copy of one table written by :func:`snapshot_load`."""
    return read_latest(spark, f"{output}/curated/{name}", SCHEMAS[name])
