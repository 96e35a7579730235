"""The shared copy: same reports, other names."""

import hashlib
import hmac

from ledgerlens.operators import orders, receivables
from ledgerlens.plans.extract import anonymised_extract, pseudonym
from ledgerlens.sources.tables import load_tables


def test_is_a_keyed_hash(spark):
    rows = spark.createDataFrame([("Ünit-1",), ("",), (None,)], "v string")
    for secret in ("made up for the test", "long " * 30):
        key = secret.encode()
        assert [r[0] for r in rows.select(pseudonym("v", secret)).collect()] == [hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in ("Ünit-1", "")] + [None]


def test_same_figures_without_old_values(spark, data_root, scratch):
    old = load_tables(spark, f"{data_root}/sf0.001")
    copy = anonymised_extract(spark, old, f"{scratch}/extract", "made up for the test")
    folder = copy.inputFiles()[0].split("/order_headers.parquet")[0]
    new = load_tables(spark, folder)
    assert copy.count() == old.orders.count() and new.companies.select("name").distinct().count() == 1
    assert orders.fill_rate_weekly(new.orders, new.lines).collect() == orders.fill_rate_weekly(old.orders, old.lines).collect()
    amounts = [[r[-1] for r in receivables.overdue_exposure(t.orders, t.companies).collect()] for t in (old, new)]
    assert amounts[0] == amounts[1]
    values = {r[0] for t in (old.orders.select("id"), old.orders.select("company_id"), old.orders.select("order_number")) for r in t.collect()}
    assert not values & {x for r in new.orders.select("id", "company_id", "order_number").collect() for x in r if x}
    linked = [t.orders.join(t.route_orders, "order_number").count() for t in (old, new)]
    assert linked[0] == linked[1] > 0
