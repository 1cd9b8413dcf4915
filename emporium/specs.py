"""The nine raw marketplace tables: columns, keys and extraction cursors.

A spec is all the code knows about a table. Raw tables hold text for every
source value except the integer keys, and end with ``_ingested_at``, the time
of the extraction batch that carried the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

INGESTED_AT = "_ingested_at"
BATCH_SIZE = 5000


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    strategy: str
    cursor: tuple[str, ...]
    bigint_columns: tuple[str, ...] = ()
    # Cursor columns that hold integer text and must compare as integers.
    integer_text_cursor: tuple[str, ...] = ()

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return self.columns + (INGESTED_AT,)

    def raw_type(self, column: str) -> T.DataType:
        if column == INGESTED_AT:
            return T.TimestampNTZType()
        if column in self.bigint_columns:
            return T.LongType()
        return T.StringType()

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.raw_type(c), True) for c in self.raw_columns])

    @property
    def source_columns(self) -> tuple[str, ...]:
        return self.columns


SPECS: dict[str, TableSpec] = {s.name: s for s in (
    TableSpec("raw_customers",
              ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
               "customer_city", "customer_state"),
              key=("customer_id",), strategy="keyset", cursor=("customer_id",)),
    TableSpec("raw_geolocation",
              ("geolocation_id", "geolocation_zip_code_prefix", "geolocation_lat",
               "geolocation_lng", "geolocation_city", "geolocation_state"),
              key=("geolocation_id",), strategy="column", cursor=("geolocation_id",),
              bigint_columns=("geolocation_id",)),
    TableSpec("raw_sellers",
              ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
              key=("seller_id",), strategy="keyset", cursor=("seller_id",)),
    TableSpec("raw_category_translation",
              ("product_category_id", "product_category_name", "product_category_name_english"),
              key=("product_category_id",), strategy="column", cursor=("product_category_id",),
              bigint_columns=("product_category_id",)),
    TableSpec("raw_products",
              ("product_id", "product_category_name", "product_name_lenght",
               "product_description_lenght", "product_photos_qty", "product_weight_g",
               "product_length_cm", "product_height_cm", "product_width_cm"),
              key=("product_id",), strategy="keyset", cursor=("product_id",)),
    TableSpec("raw_orders",
              ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"),
              key=("order_id",), strategy="keyset", cursor=("order_id",)),
    TableSpec("raw_order_items",
              ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
               "price", "freight_value"),
              key=("order_id", "order_item_id"), strategy="keyset",
              cursor=("order_id", "order_item_id"), integer_text_cursor=("order_item_id",)),
    TableSpec("raw_order_payments",
              ("payment_id", "order_id", "payment_sequential", "payment_type",
               "payment_installments", "payment_value"),
              key=("payment_id",), strategy="column", cursor=("payment_id",),
              bigint_columns=("payment_id",)),
    TableSpec("raw_order_reviews",
              ("review_pk_id", "review_id", "order_id", "review_score", "review_comment_title",
               "review_comment_message", "review_creation_date", "review_answer_timestamp"),
              key=("review_pk_id",), strategy="column", cursor=("review_pk_id",),
              bigint_columns=("review_pk_id",)),
)}

RAW_TABLES: tuple[str, ...] = tuple(SPECS)


def spec(name: str) -> TableSpec:
    """Look up a table spec; an unknown name is an error, never a silent no-op."""
    try:
        return SPECS[name]
    except KeyError:
        raise ValueError(f"unknown raw table: {name!r}") from None
