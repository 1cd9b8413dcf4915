"""Cross-check SQL for the 25 models, written independently in DuckDB's dialect.

Tests run these over the same raw tables (registered as views under their
names) and compare with the Spark models. Each constant is one model's SELECT
over the views it reads; ``model_query`` chains the needed ones as CTEs.
"""

from __future__ import annotations

from emporium.plans.models import BY_NAME, MODELS
from emporium.specs import RAW_TABLES

DELIMS = r"""[ \t\n\x0B\f\r!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>]"""


def title_case_sql(x: str) -> str:
    return (f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
            f"CASE WHEN i = 1 OR regexp_full_match(substring({x}, i - 1, 1), '{DELIMS}') "
            f"THEN upper(substring({x}, i, 1)) ELSE lower(substring({x}, i, 1)) END), '')")


def label_sql(x: str, then: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR regexp_full_match({x}, '[0-9][^\\r\\n]*') "
            f"THEN 'Unknown' ELSE {then} END")


def lenient_ts_sql(x: str) -> str:
    pattern = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
               r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?")
    return f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({x} AS TIMESTAMP) END"


def lenient_int_sql(x: str) -> str:
    t = f"trim({x}, ' \\t\\n\\r')"
    return (f"CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(round(CAST({t} AS DOUBLE)) AS BIGINT) END")


def strict_int_sql(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,0)) AS BIGINT)"


def _newest(table: str, key: str, select: str) -> str:
    return (f"SELECT {select}, _ingested_at AS ingested_at FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _ingested_at DESC) = 1")


def _city(x):
    return label_sql(x, title_case_sql(f"trim({x}, ' ')"))


def _state(x):
    return label_sql(x, f"upper(trim({x}, ' '))")


MEASURES = [("product_name_lenght", "product_name_length"),
            ("product_description_lenght", "product_description_length"),
            ("product_photos_qty", "product_photos_qty"), ("product_weight_g", "product_weight_g"),
            ("product_length_cm", "product_length_cm"), ("product_height_cm", "product_height_cm"),
            ("product_width_cm", "product_width_cm")]
MEASURE_NAMES = ", ".join(d for _, d in MEASURES)
TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
         "order_delivered_customer_date", "order_estimated_delivery_date"]

ENGLISH = "t.product_category_name_english"

MODEL_SQL: dict[str, str] = {
    "bronze_customers": _newest(
        "raw_customers", "customer_id",
        "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state"),
    "bronze_geolocation": _newest(
        "raw_geolocation", "geolocation_id",
        f"{strict_int_sql('geolocation_id')} AS geolocation_id, geolocation_zip_code_prefix, "
        "CAST(geolocation_lat AS DOUBLE) AS geolocation_lat, "
        "CAST(geolocation_lng AS DOUBLE) AS geolocation_lng, geolocation_city, geolocation_state"),
    "bronze_sellers": _newest(
        "raw_sellers", "seller_id",
        "seller_id, seller_zip_code_prefix, seller_city, seller_state"),
    "bronze_category_translation": _newest(
        "raw_category_translation", "product_category_id",
        f"{strict_int_sql('product_category_id')} AS product_category_id, "
        "product_category_name, product_category_name_english"),
    "bronze_products": _newest(
        "raw_products", "product_id",
        "product_id, product_category_name, "
        + ", ".join(f"{lenient_int_sql(s)} AS {d}" for s, d in MEASURES)),
    "bronze_orders": _newest(
        "raw_orders", "order_id",
        "order_id, customer_id, order_status, "
        + ", ".join(f"{lenient_ts_sql(t)} AS {t}" for t in TIMES)),
    "bronze_order_items": (
        "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, "
        "freight_value, ingested_at FROM (SELECT order_id, "
        f"{strict_int_sql('order_item_id')} AS order_item_id, product_id, seller_id, "
        "CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date, "
        "CAST(price AS DECIMAL(10,2)) AS price, "
        "CAST(freight_value AS DECIMAL(10,2)) AS freight_value, _ingested_at AS ingested_at "
        "FROM raw_order_items) QUALIFY row_number() OVER "
        "(PARTITION BY order_id, order_item_id ORDER BY ingested_at DESC) = 1"),
    "bronze_order_payments": _newest(
        "raw_order_payments", "payment_id",
        f"{strict_int_sql('payment_id')} AS payment_id, order_id, "
        f"{strict_int_sql('payment_sequential')} AS payment_sequential, payment_type, "
        f"{strict_int_sql('payment_installments')} AS payment_installments, "
        "CAST(payment_value AS DECIMAL(10,2)) AS payment_value"),
    "bronze_order_reviews": _newest(
        "raw_order_reviews", "review_pk_id",
        f"{strict_int_sql('review_pk_id')} AS review_pk_id, review_id, order_id, "
        f"{strict_int_sql('review_score')} AS review_score, review_comment_title, "
        "review_comment_message, "
        f"{lenient_ts_sql('review_creation_date')} AS review_creation_date, "
        f"{lenient_ts_sql('review_answer_timestamp')} AS review_answer_timestamp"),
    "silver_customers": (
        "SELECT customer_id, customer_unique_id, "
        "coalesce(customer_zip_code_prefix, 'Unknown') AS customer_zip_code_prefix, "
        f"{_city('customer_city')} AS customer_city, {_state('customer_state')} AS customer_state, "
        "ingested_at FROM bronze_customers"),
    "silver_geolocation": (
        "SELECT geolocation_id, "
        "coalesce(geolocation_zip_code_prefix, 'Unknown') AS geolocation_zip_code_prefix, "
        "geolocation_lat, geolocation_lng, "
        f"{_city('geolocation_city')} AS geolocation_city, "
        f"{_state('geolocation_state')} AS geolocation_state, ingested_at FROM bronze_geolocation"),
    "silver_sellers": (
        "SELECT seller_id, coalesce(seller_zip_code_prefix, 'Unknown') AS seller_zip_code_prefix, "
        f"{_city('seller_city')} AS seller_city, {_state('seller_state')} AS seller_state, "
        "ingested_at FROM bronze_sellers"),
    "silver_products": (
        "SELECT p.product_id, "
        f"{label_sql('p.product_category_name', title_case_sql('p.product_category_name'))} "
        "AS product_category_name, "
        f"{label_sql(ENGLISH, title_case_sql(ENGLISH))} "
        f"AS product_category_name_english, {', '.join('p.' + d for _, d in MEASURES)}, "
        "p.ingested_at FROM bronze_products p LEFT JOIN bronze_category_translation t "
        "ON p.product_category_name = t.product_category_name"),
    "silver_orders": (
        "SELECT order_id, customer_id, "
        f"{label_sql('order_status', title_case_sql("trim(order_status, ' ')"))} "
        f"AS order_status, {', '.join(TIMES)}, "
        "order_delivered_customer_date IS NOT NULL AS is_delivered, "
        "coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) "
        "AS is_late, "
        "CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), "
        "CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days, "
        "ingested_at FROM bronze_orders"),
    "silver_order_items": (
        "SELECT order_id, order_item_id, coalesce(product_id, 'Unknown') AS product_id, "
        "coalesce(seller_id, 'Unknown') AS seller_id, shipping_limit_date, price, freight_value, "
        "ingested_at FROM bronze_order_items"),
    "silver_order_payments": (
        "SELECT payment_id, coalesce(order_id, 'Unknown') AS order_id, payment_sequential, "
        f"{label_sql('payment_type', 'payment_type')} AS payment_type, payment_installments, "
        "payment_value, ingested_at FROM bronze_order_payments"),
    "silver_order_reviews": (
        "SELECT review_pk_id, coalesce(review_id, 'Unknown') AS review_id, "
        "coalesce(order_id, 'Unknown') AS order_id, review_score, "
        "coalesce(review_comment_title, 'Unknown') AS review_comment_title, "
        "review_comment_message, "
        "coalesce(trim(review_comment_message, ' ') <> '', false) AS has_comment, "
        "review_creation_date, review_answer_timestamp, ingested_at FROM bronze_order_reviews"),
    "dim_customers": (
        "SELECT md5(customer_id) AS customer_sk, customer_id, customer_unique_id, customer_city, "
        "customer_state, customer_zip_code_prefix, ingested_at FROM silver_customers"),
    "dim_geolocation": (
        "SELECT md5(CAST(geolocation_id AS VARCHAR)) AS geolocation_sk, geolocation_id, "
        "geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, "
        "geolocation_state, ingested_at FROM silver_geolocation"),
    "dim_sellers": (
        "SELECT md5(seller_id) AS seller_sk, seller_id, seller_city, seller_state, "
        "seller_zip_code_prefix, ingested_at FROM silver_sellers"),
    "dim_products": (
        "SELECT md5(product_id) AS product_sk, product_id, product_category_name, "
        f"product_category_name_english, {MEASURE_NAMES}, ingested_at FROM silver_products"),
    "dim_payments": (
        "SELECT md5(CAST(payment_id AS VARCHAR)) AS payment_sk, payment_id, order_id, "
        "payment_sequential, payment_type, payment_installments, ingested_at "
        "FROM silver_order_payments"),
    "dim_reviews": (
        "SELECT md5(CAST(review_pk_id AS VARCHAR)) AS review_sk, review_pk_id, review_id, "
        "order_id, has_comment, review_comment_title, review_comment_message, "
        "review_creation_date, review_answer_timestamp, ingested_at FROM silver_order_reviews"),
    "fact_orders": (
        "WITH i AS (SELECT order_id, count(*) AS item_count, "
        "CAST(sum(price) AS DECIMAL(20,2)) AS total_price, "
        "CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight "
        "FROM silver_order_items GROUP BY order_id), "
        "p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value, "
        "count(*) AS installment_count FROM silver_order_payments GROUP BY order_id), "
        "r AS (SELECT order_id, round(avg(review_score), 6) AS avg_review_score, "
        "bool_or(has_comment) AS has_any_comment FROM silver_order_reviews GROUP BY order_id) "
        "SELECT o.order_id, md5(o.customer_id) AS customer_sk, o.is_delivered, o.is_late, "
        "o.delivery_days, i.item_count, i.total_price, i.total_freight, p.total_payment_value, "
        "p.installment_count, r.avg_review_score, r.has_any_comment, o.ingested_at "
        "FROM silver_orders o LEFT JOIN i ON o.order_id = i.order_id "
        "LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN r ON o.order_id = r.order_id"),
    "fact_order_items": (
        "SELECT i.order_id, i.order_item_id, md5(o.customer_id) AS customer_sk, "
        "md5(i.product_id) AS product_sk, md5(i.seller_id) AS seller_sk, i.price, "
        "i.freight_value, i.ingested_at FROM silver_order_items i "
        "LEFT JOIN silver_orders o ON i.order_id = o.order_id"),
}


def needed_models(names: list[str]) -> list[str]:
    """Models the given views depend on, in build order."""
    wanted: set[str] = set()

    def visit(n: str) -> None:
        if n in RAW_TABLES or n in wanted:
            return
        for i in BY_NAME[n].inputs:
            visit(i)
        wanted.add(n)

    for n in names:
        visit(n)
    return [m.name for m in MODELS if m.name in wanted]


def with_models(select: str, uses: list[str]) -> str:
    """Prefix a SELECT with CTEs for every model it (transitively) reads."""
    ctes = [f"{n} AS ({MODEL_SQL[n]})" for n in needed_models(uses)]
    if not ctes:
        return select
    if select.lstrip().upper().startswith("WITH "):
        return f"WITH {', '.join(ctes)}, " + select.lstrip()[5:]
    return f"WITH {', '.join(ctes)} " + select


def model_query(name: str) -> str:
    """A full-build model as one DuckDB statement over the raw views."""
    return with_models(f"SELECT * FROM {name}", [name])
