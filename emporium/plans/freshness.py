"""How far each stored model lags behind the raw rows that feed it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.concurrent import run_all
from emporium.plans.models import BY_NAME, MODELS
from emporium.plans.warehouse import first_build_sql, read_model
from emporium.specs import INGESTED_AT, RAW_TABLES


def raw_inputs(model: str) -> frozenset[str]:
    """The raw tables that a model is built from, directly or through other models."""
    if model in RAW_TABLES:
        return frozenset([model])
    return frozenset().union(*map(raw_inputs, BY_NAME[model].inputs))


def newest_rows(raw: Mapping[str, DataFrame]) -> dict:
    """The latest ingestion time of each raw table."""
    latest = run_all([lambda df=df: df.agg(F.max(INGESTED_AT)).first()[0] for df in raw.values()])
    return dict(zip(raw, latest))


def warehouse_freshness(spark: SparkSession, store: str, newest: Mapping) -> DataFrame:
    """(model, latest_ingested_at, newest_raw_at, lag_seconds) of the models under ``store``.

    ``newest`` has the latest ingestion time of each raw table. An empty model has no lag.
    """
    latest = run_all([lambda m=m: read_model(spark, store, m.name).agg(F.max("ingested_at")).first()[0]
                      for m in MODELS])
    rows = []
    for model, at in zip(MODELS, latest):
        fed = max((newest[t] for t in raw_inputs(model.name) if newest[t] is not None), default=None)
        rows.append((model.name, at, fed, (fed - at).total_seconds() if at is not None else None))
    return spark.createDataFrame(rows, "model string, latest_ingested_at timestamp_ntz, "
                                       "newest_raw_at timestamp_ntz, lag_seconds double")


def freshness_sql() -> str:
    """The report for models built from the rows before the latest ingestion day."""
    every = " UNION ALL ".join(f"SELECT max(_ingested_at) AS t FROM {t}" for t in RAW_TABLES)
    cut = f"(SELECT date_trunc('day', max(t)) - INTERVAL 1 MICROSECOND FROM ({every}))"
    rows = []
    for model in MODELS:
        fed = " UNION ALL ".join(f"SELECT max(_ingested_at) AS t FROM {t}" for t in sorted(raw_inputs(model.name)))
        rows.append(f"SELECT '{model.name}' AS model, (SELECT max(ingested_at) FROM "
                    f"({first_build_sql(model.name, cut)})) AS latest, (SELECT max(t) FROM ({fed})) AS newest")
    return ("SELECT model, latest AS latest_ingested_at, newest AS newest_raw_at, "
            f"(epoch_us(newest) - epoch_us(latest)) / 1e6 AS lag_seconds FROM ({' UNION ALL '.join(rows)})")


WAREHOUSE_FRESHNESS_SQL = freshness_sql()
