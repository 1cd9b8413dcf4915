"""The 25 warehouse models as a dependency-ordered list.

A model is a pure function of its inputs (raw tables or other models), a key
used for keyed upserts, and the input whose new rows drive an incremental
refresh. ``build_all`` composes every model lazily into one set of plans; the
warehouse module writes them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from emporium.plans import bronze, gold, silver


@dataclass(frozen=True)
class Model:
    name: str
    inputs: tuple[str, ...]
    key: tuple[str, ...]
    build: Callable[..., DataFrame]

    @property
    def driving_input(self) -> str:
        """The input whose rows newer than this model's mark drive a refresh."""
        return self.inputs[0]


MODELS: tuple[Model, ...] = (
    Model("bronze_customers", ("raw_customers",), ("customer_id",), bronze.bronze_customers),
    Model("bronze_geolocation", ("raw_geolocation",), ("geolocation_id",),
          bronze.bronze_geolocation),
    Model("bronze_sellers", ("raw_sellers",), ("seller_id",), bronze.bronze_sellers),
    Model("bronze_category_translation", ("raw_category_translation",),
          ("product_category_id",), bronze.bronze_category_translation),
    Model("bronze_products", ("raw_products",), ("product_id",), bronze.bronze_products),
    Model("bronze_orders", ("raw_orders",), ("order_id",), bronze.bronze_orders),
    Model("bronze_order_items", ("raw_order_items",), ("order_id", "order_item_id"),
          bronze.bronze_order_items),
    Model("bronze_order_payments", ("raw_order_payments",), ("payment_id",),
          bronze.bronze_order_payments),
    Model("bronze_order_reviews", ("raw_order_reviews",), ("review_pk_id",),
          bronze.bronze_order_reviews),
    Model("silver_customers", ("bronze_customers",), ("customer_id",), silver.silver_customers),
    Model("silver_geolocation", ("bronze_geolocation",), ("geolocation_id",),
          silver.silver_geolocation),
    Model("silver_sellers", ("bronze_sellers",), ("seller_id",), silver.silver_sellers),
    Model("silver_products", ("bronze_products", "bronze_category_translation"),
          ("product_id",), silver.silver_products),
    Model("silver_orders", ("bronze_orders",), ("order_id",), silver.silver_orders),
    Model("silver_order_items", ("bronze_order_items",), ("order_id", "order_item_id"),
          silver.silver_order_items),
    Model("silver_order_payments", ("bronze_order_payments",), ("payment_id",),
          silver.silver_order_payments),
    Model("silver_order_reviews", ("bronze_order_reviews",), ("review_pk_id",),
          silver.silver_order_reviews),
    Model("dim_customers", ("silver_customers",), ("customer_id",), gold.dim_customers),
    Model("dim_geolocation", ("silver_geolocation",), ("geolocation_id",),
          gold.dim_geolocation),
    Model("dim_sellers", ("silver_sellers",), ("seller_id",), gold.dim_sellers),
    Model("dim_products", ("silver_products",), ("product_id",), gold.dim_products),
    Model("dim_payments", ("silver_order_payments",), ("payment_id",), gold.dim_payments),
    Model("dim_reviews", ("silver_order_reviews",), ("review_pk_id",), gold.dim_reviews),
    Model("fact_orders", ("silver_orders", "silver_order_items", "silver_order_payments",
                          "silver_order_reviews"), ("order_id",), gold.fact_orders),
    Model("fact_order_items", ("silver_order_items", "silver_orders"),
          ("order_id", "order_item_id"), gold.fact_order_items),
)

MODEL_NAMES: tuple[str, ...] = tuple(m.name for m in MODELS)
BY_NAME: dict[str, Model] = {m.name: m for m in MODELS}


def build_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every model as a lazy plan over the given raw tables (a full build)."""
    tables: dict[str, DataFrame] = dict(raw)
    for model in MODELS:
        tables[model.name] = model.build(*[tables[i] for i in model.inputs])
    return {name: tables[name] for name in MODEL_NAMES}


def build(raw: dict[str, DataFrame], name: str) -> DataFrame:
    """One model as a lazy plan over the raw tables, building only what it needs."""
    tables: dict[str, DataFrame] = dict(raw)

    def get(n: str) -> DataFrame:
        if n not in tables:
            model = BY_NAME[n]
            tables[n] = model.build(*[get(i) for i in model.inputs])
        return tables[n]

    return get(name)
