"""Jobs that persist results: the weekly pack, curated tables, upserts and streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import orders as order_reports
from ledgerlens.plans import jobs, merge, pack
from ledgerlens.sources.schemas import ORDER_HEADERS, ORDER_LINE_ITEMS
from ledgerlens.sources.tables import MissingColumnsError, load_tables
from ledgerlens.streaming import incremental
from tests import builders as b
from tests.compare import diff, rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_pack_fails_before_writing_when_a_column_is_missing(spark, small, scratch):
    src = os.path.join(scratch, "src")
    for name in ["order_line_items", "companies", "products", "routes", "route_orders"]:
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.parquet(
            os.path.join(src, f"{name}.parquet")
        )
    spark.read.parquet(os.path.join(small, "order_headers.parquet")).drop("delivery_slot").write.parquet(
        os.path.join(src, "order_headers.parquet")
    )
    out = os.path.join(scratch, "pack")
    with pytest.raises(MissingColumnsError):
        pack.health_pack(spark, load_tables(spark, src), out)
    assert not os.path.exists(out)


def export(spark, folder, *rows):
    b.orders(spark, *rows).coalesce(1).write.parquet(folder)
    return folder


DAY_1, DAY_2 = b.ts("2025-10-01 09:00:00"), b.ts("2025-10-02 09:00:00")


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_next_export_adds_late_orders_and_replaces_changed_ones(spark, scratch, scheme):
    target = f"{scheme}{scratch}/orders"
    old = {"id": "a", "status": "open", "order_date": DAY_1}
    first = export(spark, f"{scratch}/week-1", old, {"id": "b", "order_date": DAY_2})
    second = export(
        spark, f"{scratch}/week-2", old | {"status": "delivered"}, {"id": "late", "order_date": DAY_1}, {"id": "b", "order_date": DAY_2}
    )
    merge.orders_upsert_merge(spark, first, target)
    got = merge.orders_upsert_merge(spark, second, target)
    assert {r.id: r.status for r in got.collect()} == {"a": "delivered", "b": "delivered", "late": "delivered"}
    table = merge.UpsertTable(spark, target, ORDER_HEADERS)
    done = table.merges()
    merge.orders_upsert_merge(spark, second, target)
    merge.orders_upsert_merge(spark, first, target)  # an export that was merged before changes nothing
    assert table.merges() == done
    assert table.current().where("id = 'a'").first().status == "delivered"


def test_change_that_is_taken_back_counts(spark, scratch):
    target = f"{scratch}/orders"
    for i, status in enumerate(["open", "disputed", "open"]):
        path = export(spark, f"{scratch}/week-{i}", {"id": "a", "status": status, "order_date": DAY_1}, {"id": "b", "order_date": DAY_2})
        assert {r.id: r.status for r in merge.orders_upsert_merge(spark, path, target).collect()} == {"a": status, "b": "delivered"}
    lines = f"{scratch}/lines.parquet"
    for cost in (5, 6, 5):
        b.lines(spark, {"id": "x", "order_id": "a", "cogs": cost}).write.mode("overwrite").parquet(lines)
        assert [r.cogs for r in merge.line_items_upsert_merge(spark, lines, f"{scratch}/lines").collect()] == [cost]


def test_last_row_of_an_export_counts(spark, scratch):
    rows = [{"id": "a", "status": s, "order_date": DAY_1} for s in ("open", "packed", "delivered")]
    got = merge.orders_upsert_merge(spark, export(spark, f"{scratch}/export", *rows), f"{scratch}/orders")
    assert [r.status for r in got.collect()] == ["delivered"]


def test_stopped_merge_goes_on_after_its_last_commit(spark, small, scratch, monkeypatch):
    path, target = f"{small}/order_headers.parquet", f"{scratch}/orders"
    commit, seen = merge.UpsertTable._commit, []

    def stopping(self, merged):
        if len(seen) == 5:
            raise OSError("stopped by the test")
        seen.append(merged.through)
        commit(self, merged)

    monkeypatch.setattr(merge.UpsertTable, "_commit", stopping)
    with pytest.raises(OSError):
        merge.orders_upsert_merge(spark, path, target)
    monkeypatch.undo()
    table = merge.UpsertTable(spark, target, ORDER_HEADERS)
    day = F.unix_date(F.to_date("order_date"))
    raw = spark.read.parquet(path).distinct()
    part = table.current()
    assert 0 < part.count() == raw.where(day <= seen[-1]).count()
    done = merge.orders_upsert_merge(spark, path, target)
    assert done.exceptAll(raw).count() == 0 and raw.exceptAll(done).count() == 0
    rest = spark.read.parquet(f"{target}/merges/{table.merges()[-1].folder}/rows")
    assert rest.agg(F.min("_batch")).first()[0] > seen[-1]


def test_chunk_that_has_grown_is_merged_again(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/order_line_items.parquet").coalesce(1)
    raw.limit(700).write.parquet(f"{scratch}/export-1")
    raw.limit(1200).write.parquet(f"{scratch}/export-2")
    target = f"{scratch}/lines"
    merge.line_items_upsert_merge(spark, f"{scratch}/export-1", target, chunk_rows=500)
    got = merge.line_items_upsert_merge(spark, f"{scratch}/export-2", target, chunk_rows=500)
    expected = spark.read.parquet(f"{scratch}/export-2").distinct()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    last = merge.UpsertTable(spark, target, ORDER_LINE_ITEMS).merges()[-1]
    merged = spark.read.parquet(f"{target}/merges/{last.folder}/rows")
    assert {r[0] for r in merged.select("_batch").distinct().collect()} == {1, 2}


def test_compacted_table_reads_its_snapshot_and_later_merges(spark, scratch):
    target = f"{scratch}/orders"
    for i, status in enumerate(["open", "packed"]):
        rows = [{"id": k, "status": status, "order_date": DAY_1} for k in "ab"]
        merge.orders_upsert_merge(spark, export(spark, f"{scratch}/export-{i}", *rows), target)
    table = merge.UpsertTable(spark, target, ORDER_HEADERS)
    table.compact()
    snapshot = table.merges()[-1].folder
    assert {f.split("/merges/")[1].split("/")[0] for f in table.current().inputFiles()} == {snapshot}
    got = merge.orders_upsert_merge(spark, export(spark, f"{scratch}/export-2", {"id": "b", "status": "delivered", "order_date": DAY_1}), target)
    assert {r.id: r.status for r in got.collect()} == {"a": "packed", "b": "delivered"}
    assert len({f.split("/merges/")[1].split("/")[0] for f in got.inputFiles()}) == 2


def test_streamed_orders_replace_earlier_ones(spark, scratch):
    incoming = f"{scratch}/incoming"
    where = (incoming, f"{scratch}/orders", f"{scratch}/checkpoint")
    b.orders(spark, {"id": "a", "status": "open"}, {"id": "b"}).coalesce(1).write.parquet(incoming)
    merge.orders_stream_upsert(spark, *where)
    b.orders(spark, {"id": "a", "status": "delivered"}, {"id": "c"}).coalesce(1).write.mode("append").parquet(incoming)
    got = {r.id: r.status for r in merge.orders_stream_upsert(spark, *where).collect()}
    assert got == {"a": "delivered", "b": "delivered", "c": "delivered"}


def test_streamed_late_patterns_equal_the_batch_report(spark, small):
    streamed = jobs.late_delivery_stream(spark, small).toPandas()
    assert not diff(rows_of(streamed), rows_of(jobs.late_delivery_patterns(spark, small).toPandas()))


def test_snapshot_load_counts_and_rerun(spark, small, scratch):
    out = os.path.join(scratch, "snap")
    first = {r.table_name: r for r in merge.snapshot_load(spark, small, out).collect()}
    second = {r.table_name: r for r in merge.snapshot_load(spark, small, out).collect()}
    assert first == second
    headers = first["order_headers"]
    raw = spark.read.parquet(os.path.join(small, "order_headers.parquet"))
    assert headers.rows_read == raw.count()
    assert headers.rows_written == raw.distinct().count()
    assert merge.curated_table(spark, out, "order_headers").count() == headers.rows_written


def test_stream_resumes_without_double_counting(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "order_headers.parquet"))
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    folder = os.path.join(scratch, "incoming")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    parts[0].write.parquet(os.path.join(folder, "part-0"))
    parts[1].write.mode("append").parquet(os.path.join(folder, "part-0"))
    incremental.order_health_daily_stream(spark, os.path.join(folder, "part-0"), sink, ckpt)
    # the last file repeats rows that already streamed, as exports do
    parts[2].unionByName(parts[0].limit(20)).write.mode("append").parquet(os.path.join(folder, "part-0"))
    streamed = incremental.order_health_daily_stream(spark, os.path.join(folder, "part-0"), sink, ckpt)
    batch = order_reports.order_health_daily(raw)
    problems = diff(rows_of(streamed.toPandas()), rows_of(batch.toPandas()))
    assert not problems, problems
