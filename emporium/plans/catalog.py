"""Full builds over the stored raw tables, for reports that read the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import models
from emporium.sources.tables import read_raw
from emporium.specs import RAW_TABLES


class Warehouse:
    """Lazily built models over one folder of raw tables.

    Each model is composed once per instance, so a report that reads the same
    model twice plans one subtree (and Spark reuses its shuffle output).
    """

    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark = spark
        self.raw_root = raw_root
        self._tables: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_raw(self.spark, self.raw_root, name)
        return self._tables[name]

    def model(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.raw(name)
        if name not in self._tables:
            m = models.BY_NAME[name]
            self._tables[name] = m.build(*[self.model(i) for i in m.inputs])
        return self._tables[name]

    __getitem__ = model


def order_rollup(w: Warehouse) -> DataFrame:
    """Silver orders with rolled-up children, built once per warehouse."""
    from emporium.plans.gold import order_rollup as rollup
    if "_order_rollup" not in w._tables:
        w._tables["_order_rollup"] = rollup(
            w["silver_orders"], w["silver_order_items"], w["silver_order_payments"],
            w["silver_order_reviews"])
    return w._tables["_order_rollup"]
