"""Gold models: the star schema.

Dimensions carry an MD5 surrogate of their natural key and keep no history.
Facts recompute surrogates from the keys they hold instead of looking them up,
so an 'Unknown' key hashes like any text even without a dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import surrogate_key
from emporium.operators.joins import left_join_on_present_keys
from emporium.plans.bronze import PRODUCT_MEASURES


def dim_customers(silver: DataFrame) -> DataFrame:
    return silver.select(surrogate_key("customer_id").alias("customer_sk"), "customer_id",
                         "customer_unique_id", "customer_city", "customer_state",
                         "customer_zip_code_prefix", "ingested_at")


def dim_geolocation(silver: DataFrame) -> DataFrame:
    return silver.select(surrogate_key("geolocation_id").alias("geolocation_sk"),
                         "geolocation_id", "geolocation_zip_code_prefix", "geolocation_lat",
                         "geolocation_lng", "geolocation_city", "geolocation_state",
                         "ingested_at")


def dim_sellers(silver: DataFrame) -> DataFrame:
    return silver.select(surrogate_key("seller_id").alias("seller_sk"), "seller_id",
                         "seller_city", "seller_state", "seller_zip_code_prefix", "ingested_at")


def dim_products(silver: DataFrame) -> DataFrame:
    return silver.select(surrogate_key("product_id").alias("product_sk"), "product_id",
                         "product_category_name", "product_category_name_english",
                         *[dst for _, dst in PRODUCT_MEASURES], "ingested_at")


def dim_payments(silver: DataFrame) -> DataFrame:
    return silver.select(surrogate_key("payment_id").alias("payment_sk"), "payment_id",
                         "order_id", "payment_sequential", "payment_type",
                         "payment_installments", "ingested_at")


def dim_reviews(silver: DataFrame) -> DataFrame:
    return silver.select(surrogate_key("review_pk_id").alias("review_sk"), "review_pk_id",
                         "review_id", "order_id", "has_comment", "review_comment_title",
                         "review_comment_message", "review_creation_date",
                         "review_answer_timestamp", "ingested_at")


def items_per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"))


def payments_per_order(payments: DataFrame) -> DataFrame:
    # installment_count counts payment rows, not installments.
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("installment_count"))


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        F.round(F.avg("review_score"), 6).alias("avg_review_score"),
        F.bool_or("has_comment").alias("has_any_comment"))


FACT_ORDER_COLUMNS = ("order_id", "customer_sk", "is_delivered", "is_late", "delivery_days",
                      "item_count", "total_price", "total_freight", "total_payment_value",
                      "installment_count", "avg_review_score", "has_any_comment", "ingested_at")


def order_rollup(orders: DataFrame, items: DataFrame, payments: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    """Silver orders with their children rolled up (every order column kept).

    Each child table is aggregated by order_id (partial aggregation runs
    map-side) and then left-joined, so rows never multiply and an order
    without children gets NULL measures. All three joins share the order_id
    partitioning produced by the aggregates. Reports that need order columns
    next to the measures read this instead of joining the fact back to orders.
    """
    return (orders.withColumn("customer_sk", surrogate_key("customer_id"))
                  .join(items_per_order(items), "order_id", "left")
                  .join(payments_per_order(payments), "order_id", "left")
                  .join(reviews_per_order(reviews), "order_id", "left"))


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame,
                reviews: DataFrame) -> DataFrame:
    """One row per silver order: what it cost, what was paid, lateness and rating."""
    return order_rollup(orders, items, payments, reviews).select(*FACT_ORDER_COLUMNS)


FACT_ORDER_ITEM_COLUMNS = ("order_id", "order_item_id", "customer_sk", "product_sk",
                           "seller_sk", "price", "freight_value", "ingested_at")


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each silver item with the surrogates of its order's customer, product and seller.

    Items of absent orders stay, with a NULL customer_sk. Items whose order_id
    is NULL cannot match, so they bypass the join rather than all hashing to
    one shuffle partition.
    """
    customers = orders.select("order_id", surrogate_key("customer_id").alias("customer_sk"))
    both = left_join_on_present_keys(items, customers, "order_id")
    return both.select("order_id", "order_item_id", "customer_sk",
                       surrogate_key("product_id").alias("product_sk"),
                       surrogate_key("seller_id").alias("seller_sk"),
                       "price", "freight_value", "ingested_at")
