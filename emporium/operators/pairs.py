"""Pairs of items within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.joins import spread_lookup

BLOCK = 1_000


def pairs_within(rows: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """(group, item, other) for every two different items of a group, the smaller item first.

    ``rows`` has each item of a group once, and neither column is NULL. Items of
    a group with more than about ``block`` of them are dealt into blocks, and each
    two blocks meet in a task of their own, so a group that holds a third of all
    rows is shared by many tasks. Smaller groups are one block.
    """
    rows = rows.select(group, item)
    large = rows.groupBy(group).count().where(F.col("count") > block) \
        .select(group, F.ceil(F.col("count") / block).cast("int").alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    dealt = spread_lookup(rows, large, [group], F.col(item)).select(
        group, item, blocks.alias("_blocks"), F.pmod(F.xxhash64(item), blocks).cast("int").alias("_own"))
    first = dealt.select(group, item, F.col("_own").alias("_low"),
                         F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_high"))
    second = dealt.select(group, F.col(item).alias("_other"), F.col("_own").alias("_high"),
                          F.explode(F.sequence(F.lit(0), "_own")).alias("_low"))
    met = first.join(second, [group, "_low", "_high"]) \
        .where((F.col("_low") < F.col("_high")) | (F.col(item) < F.col("_other")))
    return met.select(group, F.least(item, "_other").alias(item), F.greatest(item, "_other").alias("other"))
