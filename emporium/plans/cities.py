"""One name for each city, however its name was typed."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.columns import UNKNOWN
from emporium.plans.catalog import Warehouse

PLACES = (("silver_customers", "customer"), ("silver_sellers", "seller"), ("silver_geolocation", "geolocation"))


def folded(name: str) -> str:
    """The letters and digits of a name in lower case, without accents."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn").lower()
    return "".join(c for c in plain if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.pandas_udf(T.StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(folded)


def unify_city_names(w: Warehouse) -> DataFrame:
    """Every spelling of a city per state, its rows, and the spelling to use in its place.

    Spellings that differ only in case, accents, spaces or punctuation are the same
    city, and its most frequent one is used. Rows are counted before names are
    folded, so Python sees each spelling once.
    """
    places = reduce(DataFrame.unionAll, [
        w[model].select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("city"))
        for model, prefix in PLACES])
    spellings = places.where(F.col("city") != UNKNOWN).groupBy("state", "city").agg(F.count(F.lit(1)).alias("city_rows"))
    same_city = Window.partitionBy("state", "folded").orderBy(F.desc("city_rows"), "city")
    return spellings.withColumn("folded", _folded("city")).where("folded <> ''") \
        .select("state", "city", "city_rows", F.first("city").over(same_city).alias("unified_city"))
