"""Reading stored tables: raw inputs and materialized models (Parquet)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from emporium.specs import RAW_TABLES, spec


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` — one stored table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at a path, or None where nothing has been written yet.

    Any other failure to read is an error, never an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table, projected onto its spec's columns in spec order."""
    s = spec(name)
    return read_parquet_table(spark, root, name).select(*s.raw_columns)


def read_all_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in RAW_TABLES}
