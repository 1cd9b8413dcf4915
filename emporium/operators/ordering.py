"""Global row positions in a sort order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import shared_dir


def with_positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                   name: str = "_position") -> DataFrame:
    """Add the 0-based rank of each row under ``order`` (ties in row-id order).

    The rows are range-partitioned on the order plus a row id, so even a value
    repeated across a third of the table spreads over many tasks, sorted
    within each partition and checkpointed to the shared folder, which freezes
    the sampled boundaries. Each partition's row count (one number per
    partition reaches the driver) gives its starting offset, and a row's
    position is that offset plus its index within the partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tagged = df.withColumn("_row_id", F.monotonically_increasing_id())
    full_order = [*order, F.col("_row_id")]
    # Without a fixed count, adaptive execution sizes the ranges from the data
    # (merging only neighbouring ranges, so the order holds).
    ranged = (tagged.repartitionByRange(partitions, *full_order) if partitions
              else tagged.repartitionByRange(*full_order))
    ranged = ranged.sortWithinPartitions(*full_order).checkpoint()
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    # One row per partition: a size bound that does not grow with the data.
    offset_df = F.broadcast(spark.createDataFrame(offsets or [(0, 0)],
                                                  "_part int, _offset long"))
    within = F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ranged.withColumn("_within", within)
            .join(offset_df, "_part")
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_part", "_offset", "_within"))
