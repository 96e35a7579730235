"""Predictions from the order history: late deliveries, cancellations, days to pay, and groups of customers that pay alike."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import AS_OF, LONG_DAYS, days_before, has_coupon, is_cancelled, is_overdue, order_day
from ledgerlens.operators.delivery import route_links
from ledgerlens.session import work_table
from ledgerlens.sources.tables import day_start, distinct_by_id, live_orders, live_rows

OPEN_DAYS = 7
LATE_FEATURES = ["weekday", "slot", "weekday_slot", "company_id", "route_id", "driver"]
HASHED = 1 << 14

CANCEL_FEATURES = ["habit", "log_amount", "no_amount", "coupon"]

KNOWN_AFTER = 60  # days after which an invoice tells how its company pays
PAYMENT_FEATURES = ["terms", "no_terms", "habit"]

CLUSTERS = 5
BEHAVIOUR = ["days_to_pay", "overdue_share", "log_order_value"]


# --- late deliveries ----------------------------------------------------------------------------


def delivery_features(orders: DataFrame, route_orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Live orders that are not cancelled, with what is known of their delivery beforehand.

    An order on several routes takes the first by id. ``late`` is NULL until the delivery is rated.
    """
    columns = ["company_id", "order_number", "order_date", "delivery_slot", "cancelled_at", "on_time_delivery"]
    links = route_links(route_orders, routes).groupBy("order_number").agg(F.min_by(F.struct("route_id", "driver_id"), "route_id").alias("link"))
    slot = F.regexp_replace(F.coalesce("delivery_slot", F.lit("none")), r"\s", "")
    weekday = F.weekday("order_date").cast("string")
    return live_orders(orders, columns=columns).where("cancelled_at is null").join(links, "order_number", "left").select(
        "id", "order_date", F.coalesce("company_id", F.lit("none")).alias("company_id"), weekday.alias("weekday"), slot.alias("slot"),
        F.concat_ws(" ", weekday, slot).alias("weekday_slot"), F.coalesce("link.route_id", F.lit("none")).alias("route_id"),
        F.coalesce(F.col("link.driver_id").cast("string"), F.lit("none")).alias("driver"),
        F.when(F.col("on_time_delivery"), 0.0).when(~F.col("on_time_delivery"), 1.0).alias("late"),
    )


def fit_late_model(rated: DataFrame) -> PipelineModel | None:
    """Logistic regression on hashed features, from rated orders; ``None`` unless some are late and some are not.

    Orders that agree in all features are added up first, so the steps of the fit pass over their kinds.
    """
    kinds = work_table(rated.groupBy(*LATE_FEATURES, "late").agg(F.count("*").cast("double").alias("n")), "delivery-kinds")
    if kinds.select("late").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=LATE_FEATURES, outputCol="features", numFeatures=HASHED)
    regression = LogisticRegression(labelCol="late", weightCol="n", regParam=0.003, standardization=False, maxIter=60)
    return PipelineModel([hasher, regression.fit(hasher.transform(kinds))])


def late_chances(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """Adds ``late_chance``; without a model it is NULL."""
    if model is None:
        return orders.withColumn("late_chance", F.lit(None).cast("double"))
    return model.transform(orders).withColumn("late_chance", vector_to_array("probability")[1])


def late_delivery_model(orders: DataFrame, route_orders: DataFrame, routes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The chance of late delivery of every open order, most likely first.

    Open are the orders placed in the last week before ``as_of`` or later that are neither cancelled nor rated.
    The model learns from rated orders placed before that week, so nothing is used that came later.
    """
    known = work_table(delivery_features(orders, route_orders, routes), "delivery-features")
    since = day_start(days_before(as_of, OPEN_DAYS))
    model = fit_late_model(known.where((F.col("order_date") < since) & F.col("late").isNotNull()))
    return late_chances(model, known.where((F.col("order_date") >= since) & F.col("late").isNull())).select(
        "id", F.when(F.col("company_id") != "none", F.col("company_id")).alias("company_id"), "order_date", "slot", "late_chance"
    ).orderBy(F.desc("late_chance"), "id")


# --- cancellations ------------------------------------------------------------------------------


def cancel_features(orders: DataFrame) -> DataFrame:
    """Live dated orders with what is known of them when they are placed, and whether they were ``cancelled``.

    ``habit`` is the share of the company's orders that were cancelled, as log-odds. It counts orders placed at least
    ``OPEN_DAYS`` earlier, whose outcome is known by then; a short history is drawn towards one in twenty.
    """
    columns = ["company_id", "order_date", "total_amount", "status", "cancelled_at", "coupon_id", "coupon_discount_amount"]
    amount = F.greatest(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)), F.lit(0.0))
    live = live_orders(orders, columns=columns).where("order_date is not null").select(
        "id", "company_id", "order_date", order_day().alias("day"), F.when(is_cancelled(), 1.0).otherwise(0.0).alias("cancelled"),
        F.log1p(amount).alias("log_amount"), F.col("total_amount").isNull().cast("double").alias("no_amount"), has_coupon().cast("double").alias("coupon"),
    )
    daily = live.where("company_id is not null").groupBy("company_id", "day").agg(F.sum("cancelled").alias("sum"), F.count("*").alias("n"))
    earlier = Window.partitionBy("company_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -OPEN_DAYS)
    past = daily.select("company_id", "day", F.sum("sum").over(earlier).alias("sum"), F.sum("n").over(earlier).alias("n"))
    share = (F.coalesce("sum", F.lit(0.0)) + 1) / (F.coalesce("n", F.lit(0)) + 20)
    return live.join(past, ["company_id", "day"], "left").select(
        "id", "company_id", "order_date", "cancelled", F.log(share / (1 - share)).alias("habit"), "log_amount", "no_amount", "coupon"
    )


def fit_cancel_model(known: DataFrame) -> PipelineModel | None:
    """Logistic regression on :func:`cancel_features`; ``None`` unless some orders were cancelled and some were not."""
    if known.select("cancelled").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=CANCEL_FEATURES, outputCol="features")
    regression = LogisticRegression(labelCol="cancelled", regParam=0.0001, maxIter=60)
    return PipelineModel([assembler, regression.fit(assembler.transform(known))])


def cancel_chances(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """Adds ``cancel_chance``; without a model it is NULL."""
    if model is None:
        return orders.withColumn("cancel_chance", F.lit(None).cast("double"))
    return model.transform(orders).withColumn("cancel_chance", vector_to_array("probability")[1])


def cancel_risk_model(orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The chance that each live order is cancelled, as it looked when the order was placed.

    The model learns from orders placed earlier than a week before ``as_of``. ``cancelled`` tells what became of the
    order so far. Orders without a date are left out.
    """
    known = work_table(cancel_features(orders), "cancel-features")
    model = fit_cancel_model(known.where(F.col("order_date") < day_start(days_before(as_of, OPEN_DAYS))))
    return cancel_chances(model, known).select("id", "company_id", "order_date", (F.col("cancelled") > 0).alias("cancelled"), "cancel_chance")


# --- days to pay --------------------------------------------------------------------------------


def invoices_as_of(orders: DataFrame, companies: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices issued before ``as_of`` with the days until they were paid, or until then if they are open.

    ``habit`` is how long the company took on average (as a logarithm) for invoices issued at least
    ``KNOWN_AFTER`` days earlier, each counted up to that many days, so it was known when the invoice was issued.
    """
    live = live_orders(orders, columns=["company_id", "total_amount", "invoice_issue_date", "invoice_paid_at"])
    issued = live.where((F.col("invoice_issue_date") < F.lit(as_of)) & F.col("company_id").isNotNull())
    paid = F.col("invoice_paid_at") < day_start(as_of)
    days = F.when(paid, F.date_diff("invoice_paid_at", "invoice_issue_date")).otherwise(F.date_diff(F.lit(as_of), "invoice_issue_date"))
    found = issued.select("*", F.when(paid, 1.0).otherwise(0.0).alias("paid"), F.greatest(days, F.lit(0.5)).cast("double").alias("days"))
    daily = found.groupBy("company_id", "invoice_issue_date").agg(F.sum(F.log(F.least("days", F.lit(KNOWN_AFTER)))).alias("sum"), F.count("*").alias("n"))
    earlier = Window.partitionBy("company_id").orderBy(F.unix_date("invoice_issue_date")).rangeBetween(Window.unboundedPreceding, -KNOWN_AFTER)
    habits = daily.select("company_id", "invoice_issue_date", F.sum("sum").over(earlier).alias("sum"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    terms = companies.select(F.col("id").alias("company_id"), "invoice_due_days")
    return found.join(habits, ["company_id", "invoice_issue_date"]).join(terms, "company_id", "left").select(
        "id", "company_id", "total_amount", "invoice_issue_date", "paid", "days",
        F.log(F.greatest(F.coalesce("invoice_due_days", F.lit(14)), F.lit(1))).alias("terms"), F.col("invoice_due_days").isNull().cast("double").alias("no_terms"),
        # a short history is drawn towards 20 days
        ((F.coalesce("sum", F.lit(0.0)) + 3 * F.log(F.lit(20.0))) / (F.col("n") + 3)).alias("habit"),
    )


def fit_payment_delay(invoices: DataFrame) -> PipelineModel | None:
    """Weibull regression of the days to pay, in which an open invoice says that it takes longer than until now.

    Only features in which paid invoices differ are used: nothing bounds the weight of others.
    """
    spread = invoices.where("paid = 1").agg(*[F.stddev_pop(c).alias(c) for c in PAYMENT_FEATURES]).first()
    if spread[0] is None:
        return None
    names = [c for c in PAYMENT_FEATURES if spread[c] > 0.05] or PAYMENT_FEATURES[:1]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    regression = AFTSurvivalRegression(labelCol="days", censorCol="paid", maxIter=60)
    return PipelineModel([assembler, regression.fit(assembler.transform(invoices))])


def payment_delay_model(orders: DataFrame, companies: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """How many days after its issue each open invoice is likely to be paid, given that it is open by now.

    ``days_to_pay`` is the median: the invoice is as likely to be paid before as after. Without any invoice that
    was paid it is NULL.
    """
    invoices = work_table(invoices_as_of(orders, companies, as_of), "invoices")
    model, still = fit_payment_delay(invoices), invoices.where("paid = 0")
    median = F.lit(None).cast("double")
    if model is not None:
        still, shape = model.transform(still), 1 / model.stages[-1].scale
        median = F.col("prediction") * F.pow(F.pow(F.col("days") / F.col("prediction"), F.lit(shape)) + F.log(F.lit(2.0)), F.lit(1 / shape))
    return still.select(
        "id", "company_id", "invoice_issue_date", F.col("total_amount").cast("double").alias("total_amount"), F.col("days").cast("int").alias("days_open"),
        median.alias("days_to_pay"), F.date_add("invoice_issue_date", F.ceil(median).cast("int")).alias("expected_on"),
    )


# --- groups of customers ------------------------------------------------------------------------


def payment_behaviour(orders: DataFrame, companies: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per known company with an invoice in the year before ``as_of``: how it pays and what it orders."""
    columns = ["company_id", "order_date", "total_amount", "invoice_issue_date", "invoice_due_date", "invoice_paid_at"]
    live = distinct_by_id(live_rows(orders), columns).where(order_day().between(days_before(as_of, LONG_DAYS), as_of) & F.col("invoice_issue_date").isNotNull())
    took = F.greatest(F.date_diff(F.coalesce(F.to_date("invoice_paid_at"), F.lit(as_of)), "invoice_issue_date"), F.lit(0))
    found = live.groupBy("company_id").agg(
        F.count("*").alias("invoices"), F.avg(took).alias("days_to_pay"), F.avg(F.when(is_overdue(as_of), 1.0).otherwise(0.0)).alias("overdue_share"),
        F.log1p(F.greatest(F.coalesce(F.avg("total_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_order_value"),
    )
    return found.join(companies.select(F.col("id").alias("company_id")), "company_id", "left_semi")


def payment_behaviour_clusters(orders: DataFrame, companies: DataFrame, as_of: dt.date = AS_OF, clusters: int = CLUSTERS) -> DataFrame:
    """Companies in groups that pay alike, numbered from the fastest to the slowest payers.

    Groups start from companies far apart, picked in a few passes over all of them, and are refined by k-means. The
    companies are dealt out by their id, so the same tables give the same groups however they are stored.
    """
    rows = payment_behaviour(orders, companies, as_of).repartition(32, "company_id").sortWithinPartitions("company_id")
    known = work_table(rows, "payment-behaviour")
    if known.isEmpty():
        return known.select("company_id", F.lit(0).alias("cluster"), "invoices", "days_to_pay", "overdue_share", F.lit(0.0).alias("order_value"))
    vectors = VectorAssembler(inputCols=BEHAVIOUR, outputCol="raw").transform(known)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    scaled = scaled.repartition(32, "company_id").sortWithinPartitions("company_id")
    model = KMeans(k=clusters, seed=7, maxIter=50).fit(scaled)
    rank = {old: new for new, old in enumerate(sorted(range(len(model.clusterCenters())), key=lambda i: tuple(model.clusterCenters()[i])))}
    number = F.element_at(F.create_map(*[F.lit(x) for pair in rank.items() for x in pair]), F.col("prediction"))
    return model.transform(scaled).select(
        "company_id", number.alias("cluster"), "invoices", "days_to_pay", "overdue_share", F.expm1("log_order_value").alias("order_value")
    )
