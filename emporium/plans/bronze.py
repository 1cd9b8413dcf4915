"""Bronze models: typed, deduplicated copies of the raw tables.

Each takes its raw table (``_ingested_at`` included) and returns one row per
key, the newest by ingestion time (``newest=False`` keeps every typed row),
typed as the warehouse stores it and ending with ``ingested_at``. Strict
casts fail the job on bad text; lenient ones give NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import (
    lenient_integer, lenient_timestamp, strict_double, strict_integer, strict_money,
    strict_timestamp,
)
from emporium.operators.dedup import latest_per_key


def _typed(raw: DataFrame, columns: list, key: list[str], newest: bool = True) -> DataFrame:
    typed = raw.select(*columns, F.col("_ingested_at").alias("ingested_at"))
    return latest_per_key(typed, key, "ingested_at") if newest else typed


def bronze_customers(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                        "customer_city", "customer_state"], ["customer_id"], newest=newest)


def bronze_geolocation(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, [
        strict_integer("geolocation_id").alias("geolocation_id"),
        "geolocation_zip_code_prefix",
        strict_double("geolocation_lat").alias("geolocation_lat"),
        strict_double("geolocation_lng").alias("geolocation_lng"),
        "geolocation_city", "geolocation_state"], ["geolocation_id"], newest=newest)


def bronze_sellers(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
                  ["seller_id"], newest=newest)


def bronze_category_translation(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, [
        strict_integer("product_category_id").alias("product_category_id"),
        "product_category_name", "product_category_name_english"], ["product_category_id"],
        newest=newest)


PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)


def bronze_products(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, ["product_id", "product_category_name",
                        *[lenient_integer(src).alias(dst) for src, dst in PRODUCT_MEASURES]],
                  ["product_id"], newest=newest)


ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")


def bronze_orders(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, ["order_id", "customer_id", "order_status",
                        *[lenient_timestamp(c).alias(c) for c in ORDER_TIMES]], ["order_id"],
                  newest=newest)


def bronze_order_items(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, [
        "order_id", strict_integer("order_item_id").alias("order_item_id"),
        "product_id", "seller_id",
        strict_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        strict_money("price").alias("price"),
        strict_money("freight_value").alias("freight_value")], ["order_id", "order_item_id"],
        newest=newest)


def bronze_order_payments(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, [
        strict_integer("payment_id").alias("payment_id"), "order_id",
        strict_integer("payment_sequential").alias("payment_sequential"), "payment_type",
        strict_integer("payment_installments").alias("payment_installments"),
        strict_money("payment_value").alias("payment_value")], ["payment_id"], newest=newest)


def bronze_order_reviews(raw: DataFrame, newest: bool = True) -> DataFrame:
    return _typed(raw, [
        strict_integer("review_pk_id").alias("review_pk_id"), "review_id", "order_id",
        strict_integer("review_score").alias("review_score"),
        "review_comment_title", "review_comment_message",
        lenient_timestamp("review_creation_date").alias("review_creation_date"),
        lenient_timestamp("review_answer_timestamp").alias("review_answer_timestamp")],
        ["review_pk_id"], newest=newest)
