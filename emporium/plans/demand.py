"""Forecasting how many items of each category will be sold."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import UNKNOWN
from emporium.plans.catalog import Warehouse

#: How fast the level and the season follow new counts; 1 and 0 repeat the last month.
SPEEDS = tuple(product((0.1, 0.2, 0.35, 0.5, 0.75, 1.0), (0.0, 0.3)))


def smoothed(counts: np.ndarray, first_month: int, ahead: int) -> np.ndarray:
    """A forecast for each month of ``counts`` and ``ahead`` more, each from earlier months only.

    A level and a season per month of the year follow the counts, at several speeds.
    Each month takes the speeds whose forecasts were best until then. The first month
    has no forecast (NaN).
    """
    level_speed, season_speed = np.array(SPEEDS).T
    level = np.full(len(SPEEDS), float(counts[0]))
    season = np.zeros((12, len(SPEEDS)))
    missed = np.zeros(len(SPEEDS))
    forecasts = [np.nan]
    for t in range(1, len(counts) + ahead):
        of_year = season[(first_month + t) % 12]
        expected = np.maximum(level + of_year, 0)
        forecasts.append(expected[np.argmin(missed)])
        if t < len(counts):
            missed += np.abs(expected - counts[t])
            level += level_speed * (counts[t] - of_year - level)
            of_year += season_speed * (counts[t] - level - of_year)
    return np.array(forecasts)


def monthly_items(w: Warehouse) -> DataFrame:
    """(category, month, items): items sold, with months counted from the year 0.

    Items count per product and month first, so a product with very many sales
    doesn't burden the task that looks up its category. A product whose category has
    several English names counts under the first of them.
    """
    bought = w["silver_orders"].where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", (F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1).alias("month"))
    sold = w["silver_order_items"].select("order_id", "product_id").join(bought, "order_id") \
        .groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("items"))
    categories = w["silver_products"].groupBy("product_id").agg(F.min("product_category_name_english").alias("category"))
    return sold.join(categories, "product_id", "left") \
        .groupBy(F.coalesce("category", F.lit(UNKNOWN)).alias("category"), "month").agg(F.sum("items").alias("items"))


def category_demand_forecast(w: Warehouse, ahead: int = 3) -> DataFrame:
    """(category, month, items, forecast) per category and month, and for ``ahead`` months to come.

    The month of the latest purchase is still running, so it is the first to come.
    ``items`` is NULL in months to come. Forecasts of past months use only what was
    known before them, so they show how good the others are. A category starts with
    its first sale; later months without sales count as 0. One task sees a category's
    months, not its sales.
    """
    sales = monthly_items(w)
    running = sales.agg(F.max("month")).first()[0]

    def forecast(sold: pd.DataFrame) -> pd.DataFrame:
        first = int(sold["month"].min())
        counts = np.zeros(running - first)
        counts[sold["month"] - first] = sold["items"]
        months = np.arange(first, running + ahead)
        return pd.DataFrame({
            "category": sold["category"].iloc[0], "month": [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in months],
            "items": pd.array([*counts.astype(int), *[None] * ahead], dtype="Int64"),
            "forecast": smoothed(counts, first, ahead)})

    found = sales.where(F.col("month") < F.lit(running)).groupBy("category") \
        .applyInPandas(forecast, "category string, month string, items long, forecast double")
    return found.withColumn("forecast", F.when(~F.isnan("forecast"), F.col("forecast")))
