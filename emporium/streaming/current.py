"""Keeping tables current from streams of raw rows.

Each micro-batch is reduced to its newest row per key and appended to a change
log, which is folded into a compacted base every few epochs. The streams hold no
state of their own: the newest version of a key is found when the table is read.
Where a report follows the current rows, its counts are adjusted by adding the
new versions and retracting the replaced ones. A version of the change log
carries the query and epoch that wrote it, so a replayed epoch writes nothing
twice, and a new query over an existing store adds to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.columns import clean_label, title_case, trim_spaces
from emporium.operators.dedup import latest_per_key
from emporium.plans.bronze import bronze_order_items, bronze_orders
from emporium.sources import versions

CURRENT = "current"
SUMMARY = "summary"
UPDATES = "updates"


class Summary:
    """A count (and optional sum) per group, kept in step with the current rows."""

    def __init__(self, group: Callable[[DataFrame], Column], name: str,
                 count_name: str, value: str | None = None, value_name: str | None = None,
                 value_type: str = "decimal(20,2)"):
        self.group, self.name, self.count_name = group, name, count_name
        self.value, self.value_name, self.value_type = value, value_name, value_type

    def signed(self, rows: DataFrame, sign: int) -> DataFrame:
        value = F.col(self.value) if self.value else F.lit(None).cast("decimal(10,2)")
        return rows.select(self.group(rows).alias(self.name),
                           F.lit(sign).cast("long").alias("_n"),
                           (value * sign).alias("_v"),
                           F.when(value.isNotNull(), sign).otherwise(0).cast("long").alias("_vn"))

    def apply(self, previous: DataFrame | None, updated: DataFrame,
              replaced: DataFrame | None) -> DataFrame:
        parts = [self.signed(updated, 1)]
        if replaced is not None:
            parts.append(self.signed(replaced, -1))
        if previous is not None:
            parts.append(previous)
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        return (merged.groupBy(self.name)
                .agg(F.sum("_n").alias("_n"), F.sum("_v").alias("_v"), F.sum("_vn").alias("_vn"))
                .where(F.col("_n") > 0))

    def present(self, stored: DataFrame) -> DataFrame:
        cols = [F.col(self.name), F.col("_n").cast("bigint").alias(self.count_name)]
        if self.value:
            cols.append(F.when(F.col("_vn") > 0, F.col("_v")).cast(self.value_type)
                        .alias(self.value_name))
        return stored.select(*cols)


def _changes(spark: SparkSession, store: str, after: int, to: int) -> DataFrame | None:
    """The rows of the change log from the waves after ``after`` up to ``to``."""
    parts = [versions.read_version(spark, v) for v in versions.committed_versions(store, UPDATES)
             if after < v.wave <= to]
    return reduce(DataFrame.unionByName, parts) if parts else None


def _rows_as_of(spark: SparkSession, store: str, wave: int) -> DataFrame | None:
    """Compacted base and later changes; holds the newest row of every key after ``wave``."""
    base = versions.latest(store, CURRENT, at_most=wave)
    changes = _changes(spark, store, base.wave if base else 0, wave)
    parts = [versions.read_version(spark, base)] if base else []
    parts += [changes] if changes is not None else []
    return reduce(DataFrame.unionByName, parts) if parts else None


def _with_keys_of(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    wanted = others.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(wanted, same, "left_semi")


def _update_summary(spark: SparkSession, store: str, keys: list[str], summary: Summary,
                    wave: int) -> None:
    """Bring the summary from the wave it was last written for up to ``wave``."""
    last = versions.latest(store, SUMMARY)
    since = last.wave if last else 0
    if since >= wave:
        return
    now = changes = _changes(spark, store, since, wave)
    replaced = None
    before = _rows_as_of(spark, store, since)
    if before is not None:
        # Only versions of the changed keys are shuffled.
        replaced = latest_per_key(_with_keys_of(before, changes, keys), keys, "ingested_at")
        now = changes.unionByName(replaced)
    versions.write_version(
        summary.apply(versions.read_version(spark, last) if last else None,
                      latest_per_key(now, keys, "ingested_at"), replaced), store, SUMMARY, wave)


def keep_current(spark: SparkSession, typed_stream: DataFrame, keys: Sequence[str],
                 store: str, checkpoint: str, summary: Summary | None = None,
                 compact_every: int = 10) -> StreamingQuery:
    """Start (availableNow) a query that keeps ``store`` holding the newest row per key.

    Each epoch writes its own rows to a change log; every ``compact_every`` epochs
    the log is folded into a new base version. With a summary, an epoch also looks
    up the earlier versions of its keys, for which it scans the stored rows. One
    query at a time may write to a store.
    """
    keys = list(keys)
    query_id: Future[str] = Future()

    def apply(batch: DataFrame, epoch_id: int) -> None:
        tag = f"{query_id.result()}.{epoch_id}"
        written = versions.tagged(store, UPDATES, tag)
        if written is None:
            last = versions.latest(store, UPDATES)
            written = versions.write_version(latest_per_key(batch, keys, "ingested_at"), store,
                                             UPDATES, last.wave + 1 if last else 1, tag)
        wave = written.wave
        if summary is not None:
            _update_summary(spark, store, keys, summary, wave)
        base = versions.latest(store, CURRENT)
        if wave - (base.wave if base else 0) >= compact_every:
            rows = _rows_as_of(spark, store, wave)
            versions.write_version(latest_per_key(rows, keys, "ingested_at"), store, CURRENT, wave)

    query = (typed_stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query_id.set_result(str(query.id))
    return query


def read_current(spark: SparkSession, store: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row per key as of the latest committed epoch."""
    last = versions.latest(store, UPDATES)
    if last is None:
        return None
    return latest_per_key(_rows_as_of(spark, store, last.wave), keys, "ingested_at")


def read_summary(spark: SparkSession, store: str, summary: Summary) -> DataFrame | None:
    v = versions.latest(store, SUMMARY)
    return summary.present(versions.read_version(spark, v)) if v else None


def cleaned_status(rows: DataFrame) -> Column:
    return clean_label("order_status", lambda c: title_case(trim_spaces(c)))


STATUS_COUNTS = Summary(cleaned_status, "order_status", "orders")
DAILY_ITEM_REVENUE = Summary(lambda rows: F.to_date("ingested_at"), "ingest_date", "items",
                             value="price", value_name="revenue")


def orders_upsert(spark: SparkSession, raw_orders_stream: DataFrame, store: str,
                  checkpoint: str) -> StreamingQuery:
    """Typed orders, newest version per order, with live counts per cleaned status."""
    return keep_current(spark, bronze_orders(raw_orders_stream, newest=False), ["order_id"],
                        store, checkpoint, STATUS_COUNTS)


def item_revenue(spark: SparkSession, raw_items_stream: DataFrame, store: str,
                 checkpoint: str) -> StreamingQuery:
    """Typed items, newest version per item, with item revenue per ingestion day."""
    return keep_current(spark, bronze_order_items(raw_items_stream, newest=False),
                        ["order_id", "order_item_id"], store, checkpoint, DAILY_ITEM_REVENUE)
