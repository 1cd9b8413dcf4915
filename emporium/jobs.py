"""Entry points: each job takes a session and a folder of raw tables.

A folder holds one Parquet file per table (``<root>/<table>.parquet``). Model
jobs return a full build of one warehouse model; report jobs return a
marketplace report over full builds. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import ntz_literal
from emporium.operators.concurrent import run_all
from emporium.operators.upsert import upsert
from emporium.plans import analytics, bronze, changes, cities, demand, end_to_end, freshness, ingestion, \
    late_delivery, order_reports, quality, quality_waves, warehouse
from emporium.plans.catalog import Warehouse
from emporium.session import new_run_dir
from emporium.sources import extract as extraction
from emporium.sources import landing
from emporium.sources.extract_run import extract_all
from emporium.sources.tables import read_all_raw, read_parquet_table, read_raw
from emporium.specs import INGESTED_AT, RAW_TABLES, SPECS, spec


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_customers")


def bronze_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_geolocation")


def bronze_sellers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_sellers")


def bronze_category_translation(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_category_translation")


def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_products")


def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_orders")


def bronze_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_order_items")


def bronze_order_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_order_payments")


def bronze_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("bronze_order_reviews")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("silver_customers")


def silver_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("silver_geolocation")


def silver_sellers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("silver_sellers")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("silver_products")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("silver_orders")


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("silver_order_items")


def silver_order_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("silver_order_payments")


def silver_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("silver_order_reviews")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("dim_customers")


def dim_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("dim_geolocation")


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("dim_sellers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("dim_products")


def dim_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("dim_payments")


def dim_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("dim_reviews")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("fact_orders")


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).model("fact_order_items")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_revenue(Warehouse(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_revenue(Warehouse(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_scorecard(Warehouse(spark, root))


def late_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_rate_by_state(Warehouse(spark, root))


def top_sellers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_sellers_by_revenue(Warehouse(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_per_category(Warehouse(spark, root))


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_buyers(Warehouse(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_rfm(Warehouse(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cohort_retention(Warehouse(spark, root))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_mix(Warehouse(spark, root))


def review_score_by_delay(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_score_by_delay(Warehouse(spark, root))


def freight_ratio_by_route(spark: SparkSession, root: str) -> DataFrame:
    return analytics.freight_ratio_by_route(Warehouse(spark, root))


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return analytics.zip_centroids(Warehouse(spark, root))


def seller_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_customer_distance(Warehouse(spark, root))


def order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_status_by_month(Warehouse(spark, root))


def daily_orders_running_total(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_orders_running_total(Warehouse(spark, root))


def seller_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seller_monthly_rank(Warehouse(spark, root))


def category_pairs_in_orders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_pairs_in_orders(Warehouse(spark, root))


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.purchase_gaps(Warehouse(spark, root))


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_buyers_by_month(Warehouse(spark, root))


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_delivery_quantiles(Warehouse(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_products(Warehouse(spark, root))


def _silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = Warehouse(spark, root)
    return {name: w[name] for name in quality.SILVER_INPUTS}


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_silver(spark, root))


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """The quality report as of each day on which rows were ingested."""
    return quality_waves.quality_history(read_all_raw(spark, root))


def quality_failures(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_failures(_silver(spark, root))


def ingestion_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return ingestion.ingestion_volume_daily(read_all_raw(spark, root))


def repeated_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return ingestion.repeated_keys_report(read_all_raw(spark, root))


def late_children_report(spark: SparkSession, root: str) -> DataFrame:
    return ingestion.late_children_report(read_all_raw(spark, root))


# ---------------------------------------------------------------- stored refreshes

def refresh_warehouse_full(spark: SparkSession, root: str) -> DataFrame:
    """Build all 25 models as stored tables under a fresh folder; report row counts."""
    return warehouse.refresh(spark, read_all_raw(spark, root), new_run_dir(spark, "warehouse"), 1)


def _two_waves(spark: SparkSession, root: str, refresh_affected: bool = False,
               stop_at: str | None = None) -> DataFrame:
    raw = read_all_raw(spark, root)
    cut = warehouse.midpoint_cut(raw["raw_orders"])
    store = new_run_dir(spark, "warehouse")
    warehouse.refresh(spark, warehouse.up_to(raw, cut), store, 1, report=False)
    if stop_at is not None:
        def stop(model: str) -> None:
            if model == stop_at:
                raise InterruptedError(f"stopped after writing {model}")

        try:
            warehouse.refresh(spark, raw, store, 2, refresh_affected, report=False,
                              after_write=stop)
        except InterruptedError:
            pass
    warehouse.refresh(spark, raw, store, 2, refresh_affected, report=False)
    return warehouse.read_model(spark, store, "fact_orders")


def refresh_warehouse_incremental(spark: SparkSession, root: str) -> DataFrame:
    """First build up to a cut, one incremental wave with everything; fact_orders after."""
    return _two_waves(spark, root)


def refresh_warehouse_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """As the incremental refresh, but the wave stops once orders are cleansed, and is rerun."""
    return _two_waves(spark, root, stop_at="silver_orders")


def fact_orders_refresh_affected(spark: SparkSession, root: str) -> DataFrame:
    """Incremental wave that also recomputes orders touched by late children."""
    return _two_waves(spark, root, refresh_affected=True)


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Merge typed order items landed after a cut into bronze items built before it."""
    raw = read_raw(spark, root, "raw_order_items")
    cut = warehouse.midpoint_cut(raw)
    store = new_run_dir(spark, "upsert")
    target_path = f"{store}/target"
    bronze.bronze_order_items(raw.where(F.col(INGESTED_AT) <= ntz_literal(cut))) \
        .write.parquet(target_path)
    delta = bronze.bronze_order_items(raw.where(F.col(INGESTED_AT) > ntz_literal(cut)),
                                      newest=False)
    merged_path = f"{store}/merged"
    upsert(spark.read.parquet(target_path), delta, ["order_id", "order_item_id"],
           latest_by="ingested_at").write.parquet(merged_path)
    return spark.read.parquet(merged_path)


# ---------------------------------------------------------------- extraction

def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw tables seen as relational sources (without ``_ingested_at``)."""
    return {n: extraction.source_of(read_raw(spark, root, n), s) for n, s in SPECS.items()}


def _stored_marks(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, "extract_marks")


def run_time_after_marks(marks: DataFrame, days: int = 1):
    """A run time one day after the last saved mark."""
    last = marks.agg(F.max("updated_at")).first()[0]
    return last + datetime.timedelta(days=days)


def extract_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the integer-cursor tables strictly above their stored marks."""
    marks = extraction.read_marks(_stored_marks(spark, root))
    sources = _sources(spark, root)
    parts = [extraction.extract(sources[n], s, marks.get(n)).select(
        F.lit(n).alias("table_name"), F.col(s.cursor[0]).cast("bigint").alias("cursor"))
        for n, s in SPECS.items() if s.strategy == "column"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_by_keyset(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the text-cursor tables whose key tuple lies after their keyset marks."""
    marks = extraction.read_marks(_stored_marks(spark, root))
    sources = _sources(spark, root)
    parts = [extraction.extract(sources[n], s, marks.get(n)).select(
        F.lit(n).alias("table_name"), extraction.row_key(s).alias("row_key"))
        for n, s in SPECS.items() if s.strategy == "keyset"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_read_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every source table cut into at most 16 key ranges of similar size."""
    sources = _sources(spark, root)
    ranges = run_all([lambda n=n, s=s: extraction.table_ranges(sources[n], s).select(
        F.lit(n).alias("table_name"), "*") for n, s in SPECS.items()])
    return reduce(DataFrame.unionByName, ranges)


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """All order items numbered into 5,000-row batches after the stored batch count."""
    s = spec("raw_order_items")
    mark = extraction.read_marks(_stored_marks(spark, root)).get(s.name)
    last = mark.batch_number if mark else 0
    numbered = extraction.assign_batches(_sources(spark, root)[s.name], s, last)
    return numbered.select(extraction.row_key(s).alias("row_key"), "batch_number")


def next_page(spark: SparkSession, root: str) -> DataFrame:
    """The next 5,000 order items after the stored keyset mark, ranked by cursor."""
    s = spec("raw_order_items")
    mark = extraction.read_marks(_stored_marks(spark, root)).get(s.name)
    return extraction.next_page(_sources(spark, root)[s.name], s, mark)


def _extract_run(spark: SparkSession, root: str):
    work = new_run_dir(spark, "extract")
    marks = _stored_marks(spark, root)
    return extract_all(spark, _sources(spark, root), f"{work}/landing", f"{work}/state",
                       run_time_after_marks(marks), initial_state=marks)


def extract_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Extract every table above its mark, land dated JSON batches, save new marks."""
    return _extract_run(spark, root).extracted


def land_batches(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the files one extraction run landed."""
    return _extract_run(spark, root).manifest


def advance_marks(spark: SparkSession, root: str) -> DataFrame:
    """The extraction state after one run over every table."""
    return _extract_run(spark, root).state


# ---------------------------------------------------------------- loading

def _landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed files (file_path relative to the landing root, body)."""
    return read_parquet_table(spark, root, "landing_files").select("file_path", "body")


def busiest_day(files: DataFrame, table: str | None = None) -> str | None:
    """The day folder holding the most files (earliest on ties), as 'YYYY-MM-DD'."""
    if table is not None:
        files = files.where(landing.table_of(F.col("file_path")) == table)
    top = (files.groupBy(landing.day_of(F.col("file_path")).alias("day")).count()
           .orderBy(F.desc("count"), "day").first())
    return top.day if top else None


def read_landing_files(spark: SparkSession, root: str,
                       table: str = "raw_order_payments") -> DataFrame:
    """Every record of one table's complete landed arrays, all columns as text."""
    s = spec(table)
    return landing.read_records(landing.files_of(_landed(spark, root), table), s)


def _load(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    s = spec(table)
    work = new_run_dir(spark, "load")
    raw_path, rejects_path = f"{work}/raw/{table}", f"{work}/rejects/{table}"
    good, _ = landing.load_files(files, s, raw_path, rejects_path)
    return spark.read.schema(good.schema).parquet(raw_path)


def load_landing_backfill(spark: SparkSession, root: str,
                          table: str = "raw_order_payments") -> DataFrame:
    """Load every landed file of one table, whatever its date, setting rejects aside."""
    return _load(spark, landing.files_of(_landed(spark, root), table), table)


def load_landing_day(spark: SparkSession, root: str, table: str = "raw_order_payments",
                     day: str | None = None) -> DataFrame:
    """Load one day folder of one table (the busiest one unless given)."""
    files = _landed(spark, root)
    day = day or busiest_day(files, table) or "1970-01-01"
    return _load(spark, landing.files_of(files, table, day), table)


def load_all_tables_report(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Load one day's files of all nine tables and report what loaded and was rejected."""
    files = _landed(spark, root)
    day = day or busiest_day(files) or "1970-01-01"
    work = new_run_dir(spark, "load-day")
    run_all([lambda t=t: landing.load_files(landing.files_of(files, t, day), spec(t),
                                            f"{work}/raw/{t}", f"{work}/rejects/{t}")
             for t in RAW_TABLES])
    return landing.load_report(files, day)


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record or file of every table that cannot load, and why."""
    files = _landed(spark, root)
    parts = [landing.rejects(landing.files_of(files, t), spec(t)) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = f"{new_run_dir(spark, 'rejects')}/rejects"
    out.write.parquet(path)
    return spark.read.parquet(path)


def run_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from empty landing, raw and warehouse areas; returns the quality report.

    The sources are as the newest raw rows say.
    """
    raw = read_all_raw(spark, root)
    last = raw["raw_orders"].agg(F.max("_ingested_at")).first()[0]
    current = run_all([lambda n=n, df=df: extraction.current_source_of(df, spec(n)) for n, df in raw.items()])
    sources = dict(zip(raw, current))
    return end_to_end.run(spark, sources, new_run_dir(spark, "end-to-end"), last + datetime.timedelta(days=1))


def buyer_seller_components(spark: SparkSession, root: str) -> DataFrame:
    return analytics.buyer_seller_components(Warehouse(spark, root))


def landing_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Files per table and day folder, how many appeared after that day, worst delay."""
    return ingestion.landing_delay_report(read_parquet_table(spark, root, "landing_files"))


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive landed versions of each order."""
    return ingestion.order_status_transitions(read_raw(spark, root, "raw_orders"))


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return order_reports.order_history(Warehouse(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return order_reports.payment_reconciliation(Warehouse(spark, root))


def order_stage_times(spark: SparkSession, root: str) -> DataFrame:
    return order_reports.order_stage_times(Warehouse(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return order_reports.product_recommendations(Warehouse(spark, root))


def order_features_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    return late_delivery.order_features_at_purchase(Warehouse(spark, root))


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """The chance of being late for each recent order, by a model of earlier deliveries."""
    return late_delivery.late_delivery_model(Warehouse(spark, root))


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Items sold per category and month, with forecasts of past months and the next three."""
    return demand.category_demand_forecast(Warehouse(spark, root))


def unify_city_names(spark: SparkSession, root: str) -> DataFrame:
    """The spelling to use for each spelling of a city's name."""
    return cities.unify_city_names(Warehouse(spark, root))


def warehouse_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Lag of each model in a warehouse built before the latest ingestion day began."""
    raw = read_all_raw(spark, root)
    newest = freshness.newest_rows(raw)
    store = new_run_dir(spark, "warehouse")
    warehouse.refresh(spark, _before_last_day(raw, newest), store, 1, report=False)
    return freshness.warehouse_freshness(spark, store, newest)


def _before_last_day(raw: dict[str, DataFrame], newest: dict) -> dict[str, DataFrame]:
    """The raw rows ingested before the latest ingestion day began."""
    day = max(t for t in newest.values() if t is not None).replace(hour=0, minute=0, second=0, microsecond=0)
    return warehouse.up_to(raw, day - datetime.timedelta(microseconds=1))


def warehouse_changes(spark: SparkSession, root: str) -> DataFrame:
    """Publish what the latest ingestion day added to or changed in each model."""
    raw = read_all_raw(spark, root)
    work = new_run_dir(spark, "changes")
    store = f"{work}/warehouse"
    warehouse.refresh(spark, _before_last_day(raw, freshness.newest_rows(raw)), store, 1, report=False)
    warehouse.refresh(spark, raw, store, 2, refresh_affected=True, report=False)
    return changes.publish_changes(spark, store, 1, f"{work}/published")
