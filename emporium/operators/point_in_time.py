"""What was known at a moment: sums over earlier events of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_before(asked: DataFrame, events: DataFrame, key: str, at: str, sums: Sequence[str]) -> DataFrame:
    """``asked`` with the sums over all ``events`` of its key strictly before its time ``at``.

    Both have ``key`` and ``at``; ``events`` has the numbers to add up. Without
    earlier events a sum is 0. Rows without a key or time know nothing, and events
    without one are never known. Sums by day come first, so that one task only sees
    a key's events of a single day, however many the key has in all.
    """
    others = [c for c in asked.columns if c not in (key, at)]
    both = asked.select(key, at, F.struct(F.lit(True).alias("_asks"), *others).alias("_row"),
                        *[F.lit(0).cast("long").alias(f"_{s}") for s in sums])
    happened = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        key, at, F.lit(None).cast(both.schema["_row"].dataType).alias("_row"),
        *[F.col(s).cast("long").alias(f"_{s}") for s in sums])
    both = both.unionByName(happened).withColumn("_day", F.to_date(at))
    # At the same time, questions come before events.
    within = Window.partitionBy(key, "_day").orderBy(at, F.col("_row").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = both.select(key, at, "_day", "_row", *[F.sum(f"_{s}").over(within).alias(f"_{s}") for s in sums]) \
        .where(F.col("_row").isNotNull())
    by_day = Window.partitionBy(key).orderBy("_day")
    days = both.where(F.col(key).isNotNull() & F.col("_day").isNotNull()).groupBy(key, "_day") \
        .agg(*[F.sum(f"_{s}").alias(f"_{s}") for s in sums]) \
        .select(key, "_day", *[(F.sum(f"_{s}").over(by_day) - F.col(f"_{s}")).alias(f"_earlier_{s}") for s in sums])
    return same_day.join(days, [key, "_day"], "left").select(
        key, at, *[F.col(f"_row.{c}").alias(c) for c in others],
        *[F.when(F.col(f"_earlier_{s}").isNotNull(), F.col(f"_{s}") + F.col(f"_earlier_{s}")).otherwise(0).alias(s)
          for s in sums])
