"""Newest row per key, and keys that occur more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import shared_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   break_ties: bool = False) -> DataFrame:
    """Keep, for each key, one row with the greatest ``order_col``.

    Rows that tie on ``order_col`` are taken to be copies, so only the key, the
    order and the columns used later are read and shuffled. Where tied rows can
    differ, ``break_ties`` orders them by their other columns, which reads them all.
    Each map task keeps one row per key before the shuffle, so a key repeated in a
    third of all rows does not land whole in one task.
    """
    ties = [c for c in df.columns if c not in keys and c != order_col] if break_ties else []
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last()
                                                 for c in (order_col, *ties)])
    return df.withColumn("_age", F.row_number().over(newest)).where("_age = 1").drop("_age")


def repeats_apart(df: DataFrame, keys: Sequence[str], most: int = 2_000_000) -> tuple[DataFrame | None, DataFrame]:
    """(rows whose key occurs once, all others), without shuffling the rows themselves.

    Only a hash per key is shuffled and counted, and the hashes that occur more than
    once are broadcast. Keys that share a hash count as repeated, so what is done
    with the others must suit single rows too. With more than ``most`` such hashes
    all rows are in the second part and the first is None.
    """
    shared_dir(df.sparkSession)
    key_hash = F.xxhash64(*keys)
    repeated = df.groupBy(key_hash.alias("_key_hash")).count().where("count > 1").select("_key_hash").checkpoint()
    if repeated.count() > most:
        return None, df
    among = key_hash == F.col("_key_hash")
    return (df.join(F.broadcast(repeated), among, "left_anti"), df.join(F.broadcast(repeated), among, "left_semi"))


def newest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """``latest_per_key`` that shuffles only rows of repeated keys, for tables where those are few."""
    single, repeated = repeats_apart(df, keys)
    newest = latest_per_key(repeated, keys, order_col)
    return newest if single is None else single.unionByName(newest)
