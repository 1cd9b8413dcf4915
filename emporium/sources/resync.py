"""Comparing source tables in full with what was loaded.

Extraction by key sees new rows only. A resync also finds rows that were changed
or deleted at the source, and lands those that the raw tables lack.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import shared_dir
from emporium.sources.extract import assign_batches, hex_starts, key_ranges, row_key
from emporium.sources.landing import land_batches
from emporium.specs import TableSpec


def read_in_ranges(source: DataFrame, s: TableSpec, parts: int = 4) -> DataFrame:
    """The source table as one read per range of its key, each row in exactly one."""
    key = s.key[0]
    if key in s.bigint_columns:
        low, high = source.agg(F.min(key), F.max(key)).first()
        starts = [] if low is None else sorted({low + (high - low) * i // parts for i in range(1, parts)})
    else:
        starts = hex_starts(parts)
    return reduce(DataFrame.unionByName, [source.where(r) for r in key_ranges(key, starts)])


def resync(spark: SparkSession, source: DataFrame, loaded: DataFrame, s: TableSpec,
           landing_root: str, run_time, last_batch: int = 0) -> DataFrame:
    """Land missing and changed rows; returns (table_name, row_key, difference).

    Both tables have one row per key. ``difference`` is 'missing' for rows only in
    the source, 'deleted' for rows only loaded, and 'changed' where values differ.
    """
    shared_dir(spark)
    values = [c for c in s.source_columns if c not in s.key]
    sides = [df.select(*s.key, F.struct(*values).alias(name))
             for df, name in ((read_in_ranges(source, s), "_source"), (loaded, "_loaded"))]
    difference = F.when(F.col("_loaded").isNull(), "missing").when(F.col("_source").isNull(), "deleted") \
        .when(~F.col("_source").eqNullSafe(F.col("_loaded")), "changed")
    # Stored once, so that the landed rows are those that are reported.
    differing = sides[0].join(sides[1], list(s.key), "full").withColumn("difference", difference) \
        .where("difference IS NOT NULL").drop("_loaded").checkpoint()
    to_land = differing.where("difference <> 'deleted'").select(*s.key, "_source.*").select(*s.source_columns)
    if not to_land.isEmpty():
        land_batches(assign_batches(to_land, s, last_batch), s, landing_root, run_time).count()
    return differing.select(F.lit(s.name).alias("table_name"), row_key(s).alias("row_key"), "difference")
