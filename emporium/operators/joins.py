"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_on_present_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left equi-join in which left rows with a NULL key skip the shuffle.

    A NULL key can never match, yet in a shuffle join all NULL keys hash to
    one partition; when many rows lack the key that partition becomes the
    slowest task. Those rows bypass the join and come back with NULL right
    columns.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols])
    return matched.unionByName(unmatched)


def spread_lookup(left: DataFrame, lookup: DataFrame, keys: Sequence[str], spread: Column,
                  ways: int = 16) -> DataFrame:
    """Left join against a table with one row per key, when one key may hold a
    large share of the left rows.

    The small lookup rows are repeated ``ways`` times and each left row picks a
    repeat by the hash of ``spread`` (any column that varies within a key), so
    a hot key is shared by that many tasks. NULL keys match NULL keys. The
    result has the left columns, then the lookup's other columns.
    """
    other = [c for c in lookup.columns if c not in keys]
    repeated = lookup.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], *other,
        F.explode(F.sequence(F.lit(0), F.lit(ways - 1))).alias("_way"))
    placed = left.withColumn("_share", F.pmod(F.xxhash64(spread), F.lit(ways)).cast("int"))
    matches = F.col("_share") == F.col("_way")
    for i, k in enumerate(keys):
        matches = matches & F.col(k).eqNullSafe(F.col(f"_key_{i}"))
    return placed.join(repeated, matches, "left").select(*left.columns, *other)
