"""Reports on the raw tables as landed: volume, repeated keys and late children."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.specs import INGESTED_AT, RAW_TABLES, spec


def row_key(name: str) -> F.Column:
    """Key values as text joined by '|' (integers as decimal text)."""
    cols = [F.col(k).cast("string") for k in spec(name).key]
    return cols[0] if len(cols) == 1 else F.concat_ws("|", *cols)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingestion_volume_daily(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys and latest ingestion time per raw table and UTC day."""
    parts = []
    for name in RAW_TABLES:
        key = spec(name).key
        key_col = F.col(key[0]) if len(key) == 1 else F.struct(*key)
        parts.append(raw[name].groupBy(F.to_date(INGESTED_AT).alias("ingest_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(key_col).alias("distinct_keys"),
            F.max(INGESTED_AT).alias("last_ingested_at"))
            .select(F.lit(name).alias("table_name"), "ingest_date", "rows", "distinct_keys",
                    "last_ingested_at"))
    return _union(parts)


def repeated_keys_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Keys landed more than once, with copies and distinct versions."""
    parts = []
    for name in RAW_TABLES:
        s = spec(name)
        df = raw[name]
        # Identical copies collapse map-side before the per-key aggregate.
        versions = (df.groupBy(*s.columns)
                    .agg(F.count(F.lit(1)).alias("n"), F.min(INGESTED_AT).alias("lo"),
                         F.max(INGESTED_AT).alias("hi")))
        per_key = versions.groupBy(*s.key).agg(
            F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
            F.min("lo").alias("first_ingested_at"), F.max("hi").alias("last_ingested_at"))
        parts.append(per_key.where(F.col("copies") > 1).select(
            F.lit(name).alias("table_name"), row_key(name).alias("row_key"), "copies",
            "versions", "first_ingested_at", "last_ingested_at"))
    return _union(parts)


CHILD_TABLES = ("raw_order_items", "raw_order_payments", "raw_order_reviews")


def late_children_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows ingested after the first landing of their order, per table and day."""
    first = (raw["raw_orders"].groupBy("order_id")
             .agg(F.min(INGESTED_AT).alias("order_first")))
    parts = []
    for name in CHILD_TABLES:
        children = (raw[name].where(F.col("order_id").isNotNull())
                    .groupBy("order_id", INGESTED_AT).agg(F.count(F.lit(1)).alias("n")))
        late = (children.join(first, "order_id", "inner")
                .where(F.col(INGESTED_AT) > F.col("order_first")))
        parts.append(late.groupBy(F.to_date(INGESTED_AT).alias("ingest_date"))
                     .agg(F.sum("n").alias("late_rows"))
                     .select(F.lit(name).alias("table_name"), "ingest_date", "late_rows"))
    return _union(parts)


def _key_sql(name: str) -> str:
    key = spec(name).key
    return (f"CAST({key[0]} AS VARCHAR)" if len(key) == 1
            else " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key))


INGESTION_VOLUME_DAILY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(_ingested_at AS DATE) AS ingest_date, count(*) AS rows, "
    f"count(DISTINCT ({', '.join(spec(n).key)})) AS distinct_keys, "
    f"max(_ingested_at) AS last_ingested_at FROM {n} GROUP BY 2" for n in RAW_TABLES)

REPEATED_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {_key_sql(n)} AS row_key, count(*) AS copies, "
    f"count(DISTINCT ({', '.join(spec(n).columns)})) AS versions, "
    f"min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at "
    f"FROM {n} GROUP BY {', '.join(spec(n).key)} HAVING count(*) > 1" for n in RAW_TABLES)

LATE_CHILDREN_REPORT_SQL = (
    "WITH f AS (SELECT order_id, min(_ingested_at) AS first_at FROM raw_orders GROUP BY 1) "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, CAST(c._ingested_at AS DATE) AS ingest_date, "
        f"count(*) AS late_rows FROM {n} c JOIN f ON c.order_id = f.order_id "
        f"WHERE c._ingested_at > f.first_at GROUP BY 2" for n in CHILD_TABLES))


def landing_delay_report(files: DataFrame) -> DataFrame:
    """Per raw table and day folder: files, files that appeared after that day, worst delay.

    A file that appears after its folder's day is missed by a loader that
    reads only the current day; this shows how many and how late.
    """
    from emporium.sources.landing import day_of, table_of
    day = F.to_date(day_of(F.col("file_path")))
    delay_hours = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"),
                                   F.col("landed_at")) / 3.6e9
    return (files.select(table_of(F.col("file_path")).alias("table_name"),
                         day.alias("folder_date"), "landed_at", delay_hours.alias("h"))
            .groupBy("table_name", "folder_date")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(F.to_date("landed_at") > F.col("folder_date"), 1))
                 .alias("late_files"),
                 F.max("h").alias("max_delay_hours")))


LANDING_DELAY_REPORT_SQL = (
    "SELECT split_part(file_path, '/', 1) AS table_name, "
    "CAST(split_part(file_path, '/', 2) || '-' || split_part(file_path, '/', 3) || '-' || "
    "split_part(file_path, '/', 4) AS DATE) AS folder_date, count(*) AS files, "
    "count(*) FILTER (WHERE CAST(landed_at AS DATE) > CAST(split_part(file_path, '/', 2) || '-' "
    "|| split_part(file_path, '/', 3) || '-' || split_part(file_path, '/', 4) AS DATE)) "
    "AS late_files, max(epoch(landed_at) - epoch(CAST(split_part(file_path, '/', 2) || '-' || "
    "split_part(file_path, '/', 3) || '-' || split_part(file_path, '/', 4) AS TIMESTAMP))) "
    "/ 3600.0 AS max_delay_hours FROM landing_files GROUP BY 1, 2")


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """How often an order's status changed from one landed version to the next.

    Exact copies collapse first (one row per order, ingestion time and status),
    so the window over an order's history sorts its distinct versions only.
    Statuses are compared as landed text; unchanged re-landings do not count.
    """
    versions = (raw_orders.groupBy("order_id", INGESTED_AT)
                .agg(F.max("order_status").alias("order_status")))
    history = Window.partitionBy("order_id").orderBy(INGESTED_AT)
    moves = versions.select(F.lag("order_status").over(history).alias("from_status"),
                            F.col("order_status").alias("to_status"),
                            F.lag(INGESTED_AT).over(history).alias("prev_at"))
    return (moves.where(F.col("prev_at").isNotNull()
                        & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("orders")))


ORDER_STATUS_TRANSITIONS_SQL = (
    "WITH v AS (SELECT order_id, _ingested_at, max(order_status) AS s FROM raw_orders "
    "GROUP BY 1, 2), m AS (SELECT lag(s) OVER (PARTITION BY order_id ORDER BY _ingested_at) "
    "AS from_status, s AS to_status, lag(_ingested_at) OVER (PARTITION BY order_id "
    "ORDER BY _ingested_at) AS prev_at FROM v) SELECT from_status, to_status, count(*) AS "
    "orders FROM m WHERE prev_at IS NOT NULL AND from_status IS DISTINCT FROM to_status "
    "GROUP BY 1, 2")
