"""Physical plans: filters reach the scan, columns are pruned, no Python runs, top-k avoids a sort."""

import os

import pytest

from ledgerlens.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_window_filter_is_pushed_into_the_scan(spark, source):
    text = plan(jobs.order_health_daily(spark, source))
    assert "PushedFilters" in text and "order_date" in text.split("PushedFilters")[1][:400]
    assert "GreaterThanOrEqual(order_date" in text


def test_scan_reads_only_needed_columns(spark, source):
    text = plan(jobs.order_health_daily(spark, source))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ["invoice_issue_date", "coupon_id", "order_number", "payment_status"]:
        assert unused not in schema


def test_top_k_uses_take_ordered(spark, source):
    for name in ["overdue_exposure", "product_leaderboard", "below_cost_sales"]:
        text = plan(getattr(jobs, name)(spark, source))
        assert "TakeOrderedAndProject" in text, name


@pytest.mark.parametrize(
    "name",
    [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
     and getattr(getattr(jobs, n), "__module__", "") == "ledgerlens.plans.jobs"],
)
def test_no_python_evaluation(spark, source, name):
    text = plan(getattr(jobs, name)(spark, source))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in text


@pytest.mark.parametrize("name", ["fill_rate_weekly", "daily_kpi_board", "driver_scorecard", "route_day_load"])
def test_lines_of_other_orders_drop_before_a_shuffle(spark, source, name):
    below = plan(getattr(jobs, name)(spark, source)).split("LeftSemi")[1].split("Scan parquet")[0]
    assert "Exchange" not in below


@pytest.mark.parametrize(
    "name",
    ["below_cost_sales", "negative_margin_sales", "loss_by_product", "price_consistency", "product_leaderboard", "product_monthly_performance"],
)
def test_lines_are_shuffled_by_order_alone(spark, source, name):
    """Where nothing is small enough for a broadcast, lines go to their orders once and are summed from there."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(getattr(jobs, name)(spark, source))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = text[: text.index("order_line_items.parquet")].splitlines()
    above = []
    for line in reversed(lines):  # from the scan up to the first sum of the report, the nodes that hold the lines
        if "partial_sum" in line or "partial_min" in line or "partial_count" in line:
            break
        above.append(line)
    assert sum("Exchange hashpartitioning(order_id" in line for line in above) == 1
    assert not any("Exchange hashpartitioning(product_unit" in line or "Exchange hashpartitioning(id" in line for line in above if "_oid" not in line)
