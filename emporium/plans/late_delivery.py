"""Predicting late deliveries from what is known when an order is placed."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import UNKNOWN, ntz_literal
from emporium.operators.joins import left_join_on_present_keys
from emporium.operators.point_in_time import known_before
from emporium.plans.catalog import Warehouse
from emporium.plans.model_sql import with_models
from emporium.session import shared_dir

DELIVERIES = ("deliveries", "late")


def _orders(w: Warehouse) -> DataFrame:
    """Orders with their customer's state; orders without a known customer have 'Unknown'."""
    states = w["silver_customers"].select("customer_id", "customer_state")
    return left_join_on_present_keys(w["silver_orders"], states, "customer_id").select(
        "order_id", F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        "order_estimated_delivery_date", "is_delivered", "is_late")


def _known(asked: DataFrame, orders: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add earlier deliveries and late ones of the same key, without the order's own."""
    events = orders.where("is_delivered").select(
        key, F.col("delivered_at").alias("purchased_at"), F.lit(1).alias("deliveries"),
        F.col("is_late").cast("int").alias("late"))
    known = known_before(asked, events, key, "purchased_at", DELIVERIES)
    # A few orders were delivered before they were placed, so they know themselves.
    own = F.coalesce(F.col("delivered_at") < F.col("purchased_at"), F.lit(False))
    return known.withColumns({
        f"{prefix}_deliveries": F.col("deliveries") - own.cast("int"),
        f"{prefix}_late": F.col("late") - (own & F.col("is_late")).cast("int")}).drop(*DELIVERIES)


def order_features_at_purchase(w: Warehouse) -> DataFrame:
    """One row per order and seller: the order's size, and deliveries known when it was placed.

    Only deliveries strictly before the purchase count, so a row never changes
    once it is placed, and a model trained on it doesn't look ahead.
    """
    orders = _orders(w)
    sold = w["silver_order_items"].where(F.col("seller_id") != UNKNOWN).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(20,2)").alias("price"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"))
    by_state = _known(orders.where("purchased_at IS NOT NULL"), orders, "customer_state", "state")
    by_seller = _known(by_state.join(sold, "order_id"), orders.join(sold.select("order_id", "seller_id"), "order_id"),
                       "seller_id", "seller")
    return by_seller.select(
        "order_id", "seller_id", "items", "price", "freight",
        F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date("purchased_at")).alias("promised_days"),
        "seller_deliveries", "seller_late", "state_deliveries", "state_late",
        F.when(F.col("is_delivered"), F.col("is_late")).alias("is_late"))


def _known_sql(name: str, key: str, source: str) -> str:
    return (f"{name} AS (SELECT q.order_id, q.{key}, count(e.order_id) AS deliveries, "
            f"count(*) FILTER (WHERE e.is_late) AS late FROM {source} q LEFT JOIN {source} e "
            f"ON q.{key} = e.{key} AND e.delivered_at < q.purchased_at AND e.order_id <> q.order_id GROUP BY 1, 2)")


ORDER_FEATURES_SQL = with_models(
    "WITH o AS (SELECT o.order_id, coalesce(customer_state, 'Unknown') AS customer_state, is_delivered, is_late, "
    "order_purchase_timestamp AS purchased_at, order_delivered_customer_date AS delivered_at, "
    "order_estimated_delivery_date AS promised FROM silver_orders o LEFT JOIN silver_customers c "
    "ON o.customer_id = c.customer_id), sold AS (SELECT order_id, seller_id, count(*) AS items, sum(price) AS price, "
    "sum(freight_value) AS freight FROM silver_order_items WHERE seller_id <> 'Unknown' GROUP BY 1, 2), "
    "os AS (SELECT o.*, seller_id FROM o JOIN sold ON o.order_id = sold.order_id), "
    + _known_sql("by_state", "customer_state", "o") + ", " + _known_sql("by_seller", "seller_id", "os") +
    " SELECT sold.order_id, sold.seller_id, items, CAST(price AS DECIMAL(20,2)), CAST(freight AS DECIMAL(20,2)), "
    "date_diff('day', CAST(purchased_at AS DATE), CAST(promised AS DATE)) AS promised_days, "
    "s.deliveries AS seller_deliveries, s.late AS seller_late, t.deliveries AS state_deliveries, "
    "t.late AS state_late, CASE WHEN is_delivered THEN is_late END AS is_late "
    "FROM sold JOIN o ON sold.order_id = o.order_id AND purchased_at IS NOT NULL "
    "JOIN by_seller s ON sold.order_id = s.order_id AND sold.seller_id = s.seller_id "
    "JOIN by_state t ON sold.order_id = t.order_id",
    ["silver_orders", "silver_order_items", "silver_customers"])


# ---------------------------------------------------------------- the model

SMOOTHING = 20  # deliveries that the overall rate weighs in a seller's or state's own
FEATURES = ("days", "no_estimate", "order_items", "order_price", "order_freight", "seller_rate", "state_rate")


def _rate(late: str, deliveries: str, overall: float) -> Column:
    return (F.col(late) + SMOOTHING * overall) / (F.col(deliveries) + SMOOTHING)


def late_delivery_model(w: Warehouse, test_days: int = 90) -> DataFrame:
    """The chance of being late for each order of the last ``test_days``, by a model of earlier ones.

    A logistic regression learns from orders delivered before that period began.
    The result has order_id, purchased_at, late_probability and is_late, which is
    NULL while an order isn't delivered. An order of several sellers counts by the
    one that was late most often. Without earlier deliveries of both kinds there is
    nothing to learn, and every order gets their share of late ones (or none, 0).
    """
    times = w["silver_orders"].where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"))
    start = times.agg(F.date_sub(F.max("purchased_at"), test_days).cast("timestamp_ntz")).first()[0]
    if start is None:
        return w.spark.createDataFrame(
            [], "order_id string, purchased_at timestamp_ntz, late_probability double, is_late boolean")
    begins = ntz_literal(start)
    is_past = (F.col("delivered_at") < begins) & (F.col("purchased_at") < begins)
    past = w["silver_orders"].select(F.col("order_delivered_customer_date").alias("delivered_at"),
                                     F.col("order_purchase_timestamp").alias("purchased_at"), "is_late").where(is_past)
    overall = past.agg(F.avg(F.col("is_late").cast("int"))).first()[0] or 0.0

    orders = order_features_at_purchase(w).groupBy("order_id").agg(
        F.coalesce(F.first("promised_days"), F.lit(0)).alias("days"),
        F.first("promised_days").isNull().cast("int").alias("no_estimate"),
        F.log1p(F.sum("items")).alias("order_items"),
        F.log1p(F.coalesce(F.sum("price"), F.lit(0)).cast("double")).alias("order_price"),
        F.log1p(F.coalesce(F.sum("freight"), F.lit(0)).cast("double")).alias("order_freight"),
        F.max(_rate("seller_late", "seller_deliveries", overall)).alias("seller_rate"),
        F.max(_rate("state_late", "state_deliveries", overall)).alias("state_rate"),
        F.first("is_late").alias("is_late")).join(times, "order_id")
    # Training passes over its rows many times, so the features are worked out and stored once.
    shared_dir(w.spark)
    described = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(orders.checkpoint())
    recent = described.where(F.col("purchased_at") >= begins)
    if 0 < overall < 1:
        learned = described.where(is_past).withColumn("label", F.col("is_late").cast("double"))
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(learned)
        recent = model.transform(recent).withColumn("late_probability", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        recent = recent.withColumn("late_probability", F.lit(float(overall)))
    return recent.select("order_id", "purchased_at", "late_probability", "is_late")
