"""Silver models: cleansed bronze tables at the same grain.

Cleansing replaces values and never drops a row. Placeholders are the text
'Unknown'; labels that are NULL or digit-led become it before any trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import (
    city_rule, clean_label, delivery_days, fill_unknown, has_comment, is_delivered, is_late,
    state_rule, title_case, trim_spaces,
)
from emporium.plans.bronze import PRODUCT_MEASURES


def _location(df: DataFrame, key: str, prefix: str, extra: tuple = ()) -> DataFrame:
    return df.select(
        key, *extra,
        fill_unknown(f"{prefix}_zip_code_prefix").alias(f"{prefix}_zip_code_prefix"),
        city_rule(f"{prefix}_city").alias(f"{prefix}_city"),
        state_rule(f"{prefix}_state").alias(f"{prefix}_state"),
        "ingested_at")


def silver_customers(bronze: DataFrame) -> DataFrame:
    return _location(bronze, "customer_id", "customer", ("customer_unique_id",))


def silver_sellers(bronze: DataFrame) -> DataFrame:
    return _location(bronze, "seller_id", "seller")


def silver_geolocation(bronze: DataFrame) -> DataFrame:
    """Zip, city and state as for customers; coordinates pass through unvalidated."""
    return bronze.select(
        "geolocation_id",
        fill_unknown("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        "geolocation_lat", "geolocation_lng",
        city_rule("geolocation_city").alias("geolocation_city"),
        state_rule("geolocation_state").alias("geolocation_state"),
        "ingested_at")


def silver_products(bronze_products: DataFrame, bronze_translation: DataFrame) -> DataFrame:
    """Products with the English category name, matched on the uncleaned name.

    No broadcast is forced: adaptive execution measures the translation side
    at run time and broadcasts it only while it stays under
    ``spark.sql.autoBroadcastJoinThreshold``, falling back to a sort-merge
    join beyond that. A name with two translations yields two rows; NULL
    never matches.
    """
    translation = bronze_translation.select(
        F.col("product_category_name").alias("_name"),
        F.col("product_category_name_english").alias("_english"))
    joined = bronze_products.join(
        translation, bronze_products["product_category_name"] == translation["_name"], "left")
    return joined.select(
        "product_id",
        clean_label("product_category_name", title_case).alias("product_category_name"),
        clean_label("_english", title_case).alias("product_category_name_english"),
        *[dst for _, dst in PRODUCT_MEASURES],
        "ingested_at")


def silver_orders(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "order_id", "customer_id",
        clean_label("order_status", lambda c: title_case(trim_spaces(c))).alias("order_status"),
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        is_delivered("order_delivered_customer_date").alias("is_delivered"),
        is_late("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late"),
        delivery_days("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("delivery_days"),
        "ingested_at")


def silver_order_items(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "order_id", "order_item_id",
        fill_unknown("product_id").alias("product_id"),
        fill_unknown("seller_id").alias("seller_id"),
        "shipping_limit_date", "price", "freight_value", "ingested_at")


def silver_order_payments(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "payment_id", fill_unknown("order_id").alias("order_id"), "payment_sequential",
        clean_label("payment_type").alias("payment_type"),
        "payment_installments", "payment_value", "ingested_at")


def silver_order_reviews(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "review_pk_id",
        fill_unknown("review_id").alias("review_id"),
        fill_unknown("order_id").alias("order_id"),
        "review_score",
        fill_unknown("review_comment_title").alias("review_comment_title"),
        "review_comment_message",
        has_comment("review_comment_message").alias("has_comment"),
        "review_creation_date", "review_answer_timestamp", "ingested_at")
