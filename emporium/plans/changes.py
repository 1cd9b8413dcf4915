"""What a refresh wave really changed, for systems that follow the warehouse.

A wave also writes rows that landed again without a new value. Published are
only keys whose rows differ from before in more than their ingestion time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.concurrent import run_all
from emporium.plans.model_sql import model_query
from emporium.plans.models import MODELS, Model
from emporium.plans.warehouse import first_build_sql
from emporium.sources import keyed_tables
from emporium.specs import RAW_TABLES


def changed_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``after`` whose key is new or has other rows than ``before``, with ``change``.

    All rows of a key are compared together, whatever their order. NULL equals
    NULL, and ``ingested_at`` doesn't count. Keys that ``after`` lacks are ignored.
    """
    key = list(key)
    values = [c for c in after.columns if c not in (*key, "ingested_at")]
    after = after.dropna(subset=key)
    touched = before.join(after.select(*key), key, "left_semi")
    # All that follows is by key, so the rows are shuffled once.
    rows = touched.select(*after.columns, F.lit(-1).alias("_side")) \
        .unionByName(after.withColumn("_side", F.lit(1))).repartition(*key)
    surplus = F.sum("_side").over(Window.partitionBy(*key, *values))
    same_key = Window.partitionBy(*key)
    return rows.withColumn("_surplus", surplus).select(
        *key, *values, "ingested_at", "_side",
        F.bool_or(F.col("_surplus") != 0).over(same_key).alias("_differs"),
        F.when(F.min("_side").over(same_key) < 0, "changed").otherwise("new").alias("change")) \
        .where("_side > 0 AND _differs").drop("_side", "_differs")


def row_key(model: Model):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in model.key])


def publish_changes(spark: SparkSession, store: str, since: int, out: str) -> DataFrame:
    """Write each model's changed rows since a wave to ``<out>/<model>`` and list their keys.

    Only what was written since then is compared. The result has model, row_key
    and change ('new' or 'changed').
    """
    def publish(model: Model) -> DataFrame | None:
        after = keyed_tables.changed_since(spark, store, model.name, model.key, since)
        if after is None:
            return None
        before = keyed_tables.read_table(spark, store, model.name, model.key, since)
        changed = after.withColumn("change", F.lit("new")) if before is None \
            else changed_rows(before, after, model.key)
        changed.write.parquet(f"{out}/{model.name}")
        return spark.read.parquet(f"{out}/{model.name}").select(
            F.lit(model.name).alias("model"), row_key(model).alias("row_key"), "change").distinct()

    listed = spark.createDataFrame([], "model string, row_key string, change string")
    for keys in run_all([lambda m=m: publish(m) for m in MODELS]):
        listed = listed if keys is None else listed.unionByName(keys)
    return listed


def changes_sql() -> str:
    """Keys whose rows differ between builds before and after the latest ingestion day began."""
    newest = " UNION ALL ".join(f"SELECT max(_ingested_at) AS t FROM {t}" for t in RAW_TABLES)
    cut = f"(SELECT date_trunc('day', max(t)) - INTERVAL 1 MICROSECOND FROM ({newest}))"
    parts = []
    for m in MODELS:
        key = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in m.key)
        before = f"SELECT * EXCLUDE (ingested_at) FROM ({first_build_sql(m.name, cut)})"
        after = f"SELECT * EXCLUDE (ingested_at) FROM ({model_query(m.name)})"
        parts.append(
            f"SELECT DISTINCT '{m.name}' AS model, {key} AS row_key, CASE WHEN {key} IN "
            f"(SELECT {key} FROM ({before})) THEN 'changed' ELSE 'new' END AS change FROM "
            f"((({before}) EXCEPT ALL ({after})) UNION ALL (({after}) EXCEPT ALL ({before})))")
    return " UNION ALL ".join(parts)


WAREHOUSE_CHANGES_SQL = changes_sql()
