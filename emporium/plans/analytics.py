"""Marketplace reports over full builds of the warehouse models.

Each report takes a ``Warehouse`` (lazy models over one folder of raw tables)
and returns a DataFrame. Joins and aggregates are declared plainly so that
Catalyst prunes columns down to the Parquet scans, aggregates partially before
every shuffle, and adaptive execution picks broadcast or shuffle joins from
the sizes it measures at run time. Each report's cross-check SQL (DuckDB) sits
next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import UNKNOWN, epoch_seconds, month_text
from emporium.operators.joins import left_join_on_present_keys
from emporium.plans.catalog import Warehouse, order_rollup
from emporium.plans.model_sql import with_models

MONEY = "decimal(20,2)"


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast(MONEY)


def _shoppers(w: Warehouse) -> DataFrame:
    """Silver orders attributed to the shopper behind their customer_id."""
    customers = w["silver_customers"].select("customer_id", "customer_unique_id")
    return w["silver_orders"].join(customers, "customer_id", "inner")


# ---------------------------------------------------------------- revenue

def monthly_revenue(w: Warehouse) -> DataFrame:
    """Orders, items, revenue, freight and payments per purchase month."""
    r = order_rollup(w)
    return (r.groupBy(month_text("order_purchase_timestamp").alias("purchase_month"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.sum("item_count").alias("items"),
                  _money_sum("total_price").alias("revenue"),
                  _money_sum("total_freight").alias("freight"),
                  _money_sum("total_payment_value").alias("paid")))


MONTHLY_REVENUE_SQL = with_models(
    "SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, "
    "count(*) AS orders, CAST(sum(f.item_count) AS BIGINT) AS items, "
    "CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(f.total_freight) AS DECIMAL(20,2)) AS freight, "
    "CAST(sum(f.total_payment_value) AS DECIMAL(20,2)) AS paid "
    "FROM fact_orders f JOIN silver_orders o ON f.order_id = o.order_id GROUP BY 1",
    ["fact_orders", "silver_orders"])


def _items_with_category(w: Warehouse) -> DataFrame:
    products = w["dim_products"].select(
        "product_id", F.col("product_category_name_english").alias("category_english"))
    return w["silver_order_items"].join(products, "product_id", "left")


def category_revenue(w: Warehouse) -> DataFrame:
    """Items, orders and revenue per English product category."""
    return (_items_with_category(w).groupBy("category_english")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.countDistinct("order_id").alias("orders"),
                 _money_sum("price").alias("revenue"),
                 _money_sum("freight_value").alias("freight")))


CATEGORY_REVENUE_SQL = with_models(
    "SELECT p.product_category_name_english AS category_english, count(*) AS items, "
    "count(DISTINCT i.order_id) AS orders, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight "
    "FROM silver_order_items i LEFT JOIN dim_products p ON i.product_id = p.product_id "
    "GROUP BY 1", ["silver_order_items", "dim_products"])


def seller_scorecard(w: Warehouse) -> DataFrame:
    """Per seller: volume, revenue, deliveries, lateness and review score.

    Items are first reduced to one row per (seller, order); order flags and
    per-order review sums join onto those pairs by order_id, so each order and
    each review counts once per seller, and the hot seller is handled by
    partial aggregation rather than one oversized join partition.
    """
    pairs = (w["silver_order_items"].groupBy("seller_id", "order_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")))
    flags = w["silver_orders"].select("order_id", "is_delivered", "is_late")
    reviews = (w["silver_order_reviews"].groupBy("order_id")
               .agg(F.sum("review_score").alias("score_sum"),
                    F.count("review_score").alias("score_n")))
    joined = (left_join_on_present_keys(pairs, flags, "order_id")
              .join(reviews, "order_id", "left"))
    agg = joined.groupBy("seller_id").agg(
        F.sum("n").alias("items"),
        F.count("order_id").alias("orders"),
        _money_sum("revenue").alias("revenue"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("delivered_orders"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_orders"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"))
    return agg.select(
        "seller_id", "items", "orders", "revenue", "delivered_orders", "late_orders",
        F.when(F.col("delivered_orders") > 0,
               F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"),
        F.when(F.col("score_n") > 0,
               F.round(F.col("score_sum") / F.col("score_n"), 6)).alias("avg_review_score"))


SELLER_SCORECARD_SQL = with_models(
    "WITH so AS (SELECT DISTINCT seller_id, order_id FROM silver_order_items), "
    "base AS (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM silver_order_items GROUP BY seller_id), "
    "fl AS (SELECT so.seller_id, count(*) FILTER (WHERE o.is_delivered) AS delivered_orders, "
    "count(*) FILTER (WHERE o.is_late) AS late_orders FROM so "
    "JOIN silver_orders o ON so.order_id = o.order_id GROUP BY so.seller_id), "
    "rv AS (SELECT so.seller_id, round(avg(r.review_score), 6) AS avg_review_score FROM so "
    "JOIN silver_order_reviews r ON so.order_id = r.order_id GROUP BY so.seller_id) "
    "SELECT b.seller_id, b.items, b.orders, b.revenue, "
    "coalesce(fl.delivered_orders, 0) AS delivered_orders, "
    "coalesce(fl.late_orders, 0) AS late_orders, "
    "CASE WHEN coalesce(fl.delivered_orders, 0) > 0 "
    "THEN fl.late_orders / fl.delivered_orders END AS late_rate, rv.avg_review_score "
    "FROM base b LEFT JOIN fl ON b.seller_id IS NOT DISTINCT FROM fl.seller_id "
    "LEFT JOIN rv ON b.seller_id IS NOT DISTINCT FROM rv.seller_id",
    ["silver_order_items", "silver_orders", "silver_order_reviews"])


def late_rate_by_state(w: Warehouse) -> DataFrame:
    """Delivered orders, late orders, late share and mean delivery days per state."""
    states = w["silver_customers"].select("customer_id", "customer_state")
    orders = left_join_on_present_keys(
        w["silver_orders"].select("customer_id", "is_delivered", "is_late", "delivery_days"),
        states, "customer_id")
    agg = orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("delivered"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
        F.avg("delivery_days").alias("avg_delivery_days"))
    return agg.select("customer_state", "orders", "delivered", "late",
                      F.when(F.col("delivered") > 0, F.col("late") / F.col("delivered"))
                      .alias("late_rate"), "avg_delivery_days")


LATE_RATE_BY_STATE_SQL = with_models(
    "SELECT c.customer_state, count(*) AS orders, "
    "count(*) FILTER (WHERE o.is_delivered) AS delivered, "
    "count(*) FILTER (WHERE o.is_late) AS late, "
    "CASE WHEN count(*) FILTER (WHERE o.is_delivered) > 0 THEN "
    "count(*) FILTER (WHERE o.is_late) / count(*) FILTER (WHERE o.is_delivered) END AS late_rate, "
    "avg(o.delivery_days) AS avg_delivery_days FROM silver_orders o "
    "LEFT JOIN silver_customers c ON o.customer_id = c.customer_id GROUP BY 1",
    ["silver_orders", "silver_customers"])


def top_sellers_by_revenue(w: Warehouse, n: int = 10) -> DataFrame:
    """The n sellers with the highest item revenue (a top-k report)."""
    per_seller = (w["silver_order_items"].where(F.col("seller_id") != UNKNOWN)
                  .groupBy("seller_id")
                  .agg(_money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("items")))
    top = per_seller.orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id")).limit(n)
    # At most n rows remain, so the single-partition ranking window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(),
                                              F.col("seller_id")))
    return top.select(rank.alias("rank"), "seller_id", "revenue", "items")


TOP_SELLERS_BY_REVENUE_SQL = with_models(
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) "
    "AS rank, seller_id, revenue, items FROM (SELECT seller_id, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(*) AS items FROM silver_order_items "
    "WHERE seller_id <> 'Unknown' GROUP BY seller_id) "
    "ORDER BY revenue DESC NULLS LAST, seller_id LIMIT 10", ["silver_order_items"])


def top_products_per_category(w: Warehouse, n: int = 3) -> DataFrame:
    """The n best-selling products in each English category (top-k per group)."""
    counts = (_items_with_category(w)
              .where((F.col("product_id") != UNKNOWN) & F.col("category_english").isNotNull())
              .groupBy("category_english", "product_id")
              .agg(F.count(F.lit(1)).alias("items")))
    # One row per (category, product): the window sorts products, not items.
    rank = F.row_number().over(Window.partitionBy("category_english")
                               .orderBy(F.col("items").desc(), F.col("product_id")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("category_english", "rank", "product_id", "items"))


TOP_PRODUCTS_PER_CATEGORY_SQL = with_models(
    "SELECT category_english, CAST(rank AS INTEGER) AS rank, product_id, items FROM ("
    "SELECT p.product_category_name_english AS category_english, i.product_id, "
    "count(*) AS items, row_number() OVER (PARTITION BY p.product_category_name_english "
    "ORDER BY count(*) DESC, i.product_id) AS rank FROM silver_order_items i "
    "JOIN dim_products p ON i.product_id = p.product_id "
    "WHERE i.product_id <> 'Unknown' AND p.product_category_name_english IS NOT NULL "
    "GROUP BY 1, 2) WHERE rank <= 3", ["silver_order_items", "dim_products"])


# ---------------------------------------------------------------- shoppers

def repeat_buyers(w: Warehouse) -> DataFrame:
    """Shoppers (customer_unique_id) with at least two orders."""
    customers = w["silver_customers"].select("customer_id", "customer_unique_id")
    orders = order_rollup(w).join(customers, "customer_id", "inner")
    agg = orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        _money_sum("total_payment_value").alias("paid"))
    return agg.where(F.col("orders") >= 2)


REPEAT_BUYERS_SQL = with_models(
    "SELECT c.customer_unique_id, count(*) AS orders, "
    "min(o.order_purchase_timestamp) AS first_purchase, "
    "max(o.order_purchase_timestamp) AS last_purchase, "
    "CAST(sum(f.total_payment_value) AS DECIMAL(20,2)) AS paid "
    "FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id "
    "JOIN fact_orders f ON f.order_id = o.order_id "
    "GROUP BY 1 HAVING count(*) >= 2", ["silver_orders", "silver_customers", "fact_orders"])


def customer_rfm(w: Warehouse) -> DataFrame:
    """Recency (days before the latest purchase date), frequency and monetary value."""
    customers = w["silver_customers"].select("customer_id", "customer_unique_id")
    orders = (order_rollup(w).where(F.col("order_purchase_timestamp").isNotNull())
              .join(customers, "customer_id", "inner"))
    agg = orders.groupBy("customer_unique_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        _money_sum("total_payment_value").alias("monetary"))
    # The reference date is one value: a lazy scalar subquery, not a join.
    reference = agg.select(F.max("last_date")).scalar()
    return agg.select("customer_unique_id",
                      F.datediff(reference, F.col("last_date")).alias("recency_days"),
                      "frequency", "monetary")


CUSTOMER_RFM_SQL = with_models(
    "WITH a AS (SELECT c.customer_unique_id, "
    "max(CAST(o.order_purchase_timestamp AS DATE)) AS last_date, count(*) AS frequency, "
    "CAST(sum(f.total_payment_value) AS DECIMAL(20,2)) AS monetary "
    "FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id "
    "JOIN fact_orders f ON f.order_id = o.order_id "
    "WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1) "
    "SELECT customer_unique_id, CAST(date_diff('day', last_date, "
    "(SELECT max(last_date) FROM a)) AS INTEGER) AS recency_days, frequency, monetary FROM a",
    ["silver_orders", "silver_customers", "fact_orders"])


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def cohort_retention(w: Warehouse) -> DataFrame:
    """Active shoppers per first-purchase cohort and months since it."""
    active = (_shoppers(w).where(F.col("order_purchase_timestamp").isNotNull())
              .select("customer_unique_id",
                      _month_index(F.col("order_purchase_timestamp")).alias("m"))
              .distinct())
    first = active.groupBy(F.col("customer_unique_id").alias("_shopper")) \
        .agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    # Null-safe, as the cohort sizes count shoppers without an id too.
    same_shopper = active["customer_unique_id"].eqNullSafe(first["_shopper"])
    counts = (active.join(first, same_shopper)
              .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    cohort_text = F.format_string("%04d-%02d", (F.col("cohort") / 12).cast("int"),
                                  F.col("cohort") % 12 + 1)
    return (counts.join(sizes, "cohort")
            .select(cohort_text.alias("cohort_month"),
                    F.col("month_offset").cast("int").alias("month_offset"),
                    "cohort_size", "active"))


COHORT_RETENTION_SQL = with_models(
    "WITH a AS (SELECT DISTINCT c.customer_unique_id AS u, "
    "date_trunc('month', o.order_purchase_timestamp) AS m FROM silver_orders o "
    "JOIN silver_customers c ON o.customer_id = c.customer_id "
    "WHERE o.order_purchase_timestamp IS NOT NULL), "
    "f AS (SELECT u, min(m) AS cohort FROM a GROUP BY u), "
    "s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort) "
    "SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, "
    "CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS month_offset, "
    "s.cohort_size, count(*) AS active FROM a JOIN f ON a.u IS NOT DISTINCT FROM f.u "
    "JOIN s ON s.cohort = f.cohort GROUP BY 1, 2, 3",
    ["silver_orders", "silver_customers"])


def purchase_gaps(w: Warehouse) -> DataFrame:
    """Mean and longest gap in days between a repeat shopper's consecutive purchases.

    The mean telescopes to (last - first) / (n - 1), an aggregate. For the
    longest gap every purchase gets its global position in (shopper, time)
    order, and each is paired with the one just before it by an equi-join on
    that unique position; no shopper's purchases ever need to sit in one task.
    """
    from emporium.operators.ordering import with_positions
    seconds = epoch_seconds("order_purchase_timestamp")
    orders = (_shoppers(w).where(F.col("order_purchase_timestamp").isNotNull())
              .select("customer_unique_id", seconds.alias("t")))
    placed = with_positions(orders, [F.col("customer_unique_id"), F.col("t")]) \
        .select("customer_unique_id", "t", "_position")
    before = placed.select(F.col("customer_unique_id").alias("prev_shopper"),
                           F.col("t").alias("prev_t"),
                           (F.col("_position") + 1).alias("_position"))
    gaps = (placed.join(before, "_position", "left")
            .withColumn("gap", F.when(
                F.col("prev_shopper").eqNullSafe(F.col("customer_unique_id"))
                & F.col("prev_t").isNotNull(), (F.col("t") - F.col("prev_t")) / 86400.0)))
    agg = gaps.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last"),
        F.max("gap").alias("max_gap_days"))
    return (agg.where(F.col("n") >= 2)
            .select("customer_unique_id", (F.col("n") - 1).alias("gaps"),
                    ((F.col("last") - F.col("first")) / 86400.0 / (F.col("n") - 1))
                    .alias("mean_gap_days"), "max_gap_days"))


PURCHASE_GAPS_SQL = with_models(
    "WITH t AS (SELECT c.customer_unique_id AS u, epoch(o.order_purchase_timestamp) AS t "
    "FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id "
    "WHERE o.order_purchase_timestamp IS NOT NULL), "
    "g AS (SELECT u, (t - lag(t) OVER (PARTITION BY u ORDER BY t)) / 86400.0 AS gap FROM t) "
    "SELECT u AS customer_unique_id, count(gap) AS gaps, avg(gap) AS mean_gap_days, "
    "max(gap) AS max_gap_days FROM g GROUP BY u HAVING count(gap) >= 1",
    ["silver_orders", "silver_customers"])


def approx_distinct_buyers_by_month(w: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct shoppers per purchase month (HyperLogLog++ sketches)."""
    orders = _shoppers(w).where(F.col("order_purchase_timestamp").isNotNull())
    return (orders.groupBy(month_text("order_purchase_timestamp").alias("purchase_month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers")))


APPROX_DISTINCT_BUYERS_BY_MONTH_SQL = with_models(
    "SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, "
    "count(DISTINCT c.customer_unique_id) AS buyers FROM silver_orders o "
    "JOIN silver_customers c ON o.customer_id = c.customer_id "
    "WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1",
    ["silver_orders", "silver_customers"])


# ---------------------------------------------------------------- payments, reviews

def payment_mix(w: Warehouse) -> DataFrame:
    """Count, value, value share and mean installments per payment type."""
    p = w["silver_order_payments"]
    agg = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), _money_sum("payment_value").alias("value"),
        F.avg("payment_installments").alias("avg_installments"))
    total = p.select(F.sum("payment_value").cast("double")).scalar()
    return agg.select("payment_type", "payments", "value",
                      (F.col("value").cast("double") / total).alias("value_share"),
                      "avg_installments")


PAYMENT_MIX_SQL = with_models(
    "SELECT payment_type, count(*) AS payments, "
    "CAST(sum(payment_value) AS DECIMAL(20,2)) AS value, "
    "CAST(sum(payment_value) AS DOUBLE) / "
    "(SELECT CAST(sum(payment_value) AS DOUBLE) FROM silver_order_payments) AS value_share, "
    "avg(payment_installments) AS avg_installments FROM silver_order_payments GROUP BY 1",
    ["silver_order_payments"])


def review_score_by_delay(w: Warehouse) -> DataFrame:
    """Mean review score by how many days after the estimate an order arrived."""
    r = order_rollup(w).where(F.col("avg_review_score").isNotNull())
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    delay = F.datediff(F.to_date(delivered), F.to_date(estimate))
    bucket = (F.when(delivered.isNull(), "undelivered")
              .when(estimate.isNull(), "no_estimate")
              .when(delay <= 0, "early_or_on_time")
              .when(delay <= 3, "1_3").when(delay <= 7, "4_7").when(delay <= 14, "8_14")
              .otherwise("over_14"))
    return (r.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("avg_review_score").alias("avg_score")))


REVIEW_SCORE_BY_DELAY_SQL = with_models(
    "SELECT CASE WHEN o.order_delivered_customer_date IS NULL THEN 'undelivered' "
    "WHEN o.order_estimated_delivery_date IS NULL THEN 'no_estimate' "
    "WHEN d <= 0 THEN 'early_or_on_time' WHEN d <= 3 THEN '1_3' WHEN d <= 7 THEN '4_7' "
    "WHEN d <= 14 THEN '8_14' ELSE 'over_14' END AS bucket, count(*) AS orders, "
    "avg(f.avg_review_score) AS avg_score FROM fact_orders f JOIN ("
    "SELECT *, date_diff('day', CAST(order_estimated_delivery_date AS DATE), "
    "CAST(order_delivered_customer_date AS DATE)) AS d FROM silver_orders) o "
    "ON f.order_id = o.order_id WHERE f.avg_review_score IS NOT NULL GROUP BY 1",
    ["fact_orders", "silver_orders"])


# ---------------------------------------------------------------- logistics

def _items_with_states(w: Warehouse) -> DataFrame:
    sellers = w["silver_sellers"].select("seller_id", "seller_state")
    customers = w["silver_customers"].select("customer_id", "customer_state")
    orders = left_join_on_present_keys(w["silver_orders"].select("order_id", "customer_id"),
                                       customers, "customer_id")
    items = left_join_on_present_keys(w["silver_order_items"], orders, "order_id")
    return items.join(sellers, "seller_id", "left")


def freight_ratio_by_route(w: Warehouse) -> DataFrame:
    """Freight relative to price per (seller state, customer state) route."""
    agg = _items_with_states(w).groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), _money_sum("price").alias("price"),
        _money_sum("freight_value").alias("freight"))
    return agg.select("seller_state", "customer_state", "items", "price", "freight",
                      F.when(F.col("price") != 0,
                             F.col("freight").cast("double") / F.col("price").cast("double"))
                      .alias("freight_ratio"))


FREIGHT_RATIO_BY_ROUTE_SQL = with_models(
    "SELECT s.seller_state, c.customer_state, count(*) AS items, "
    "CAST(sum(i.price) AS DECIMAL(20,2)) AS price, "
    "CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight, "
    "CASE WHEN sum(i.price) <> 0 THEN CAST(sum(i.freight_value) AS DOUBLE) / "
    "CAST(sum(i.price) AS DOUBLE) END AS freight_ratio FROM silver_order_items i "
    "LEFT JOIN silver_orders o ON i.order_id = o.order_id "
    "LEFT JOIN silver_customers c ON o.customer_id = c.customer_id "
    "LEFT JOIN silver_sellers s ON i.seller_id = s.seller_id GROUP BY 1, 2",
    ["silver_order_items", "silver_orders", "silver_customers", "silver_sellers"])


def zip_centroids(w: Warehouse) -> DataFrame:
    """Mean coordinates per zip code prefix, outliers included."""
    return (w["silver_geolocation"]
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.count(F.lit(1)).alias("points"), F.avg("geolocation_lat").alias("lat"),
                 F.avg("geolocation_lng").alias("lng")))


ZIP_CENTROIDS_SQL = with_models(
    "SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points, "
    "avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM silver_geolocation "
    "GROUP BY 1", ["silver_geolocation"])


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lng1, lat2, lng2) -> F.Column:
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def seller_customer_distance(w: Warehouse) -> DataFrame:
    """Great-circle distance between each item's seller and customer zip centroids."""
    cent = zip_centroids(w).where(F.col("zip_code_prefix") != UNKNOWN)
    seller_loc = (w["silver_sellers"]
                  .join(cent, w["silver_sellers"]["seller_zip_code_prefix"]
                        == cent["zip_code_prefix"], "inner")
                  .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    cust_loc = (w["silver_customers"]
                .join(cent, w["silver_customers"]["customer_zip_code_prefix"]
                      == cent["zip_code_prefix"], "inner")
                .select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")))
    orders = left_join_on_present_keys(w["silver_orders"].select("order_id", "customer_id"),
                                       cust_loc, "customer_id")
    items = left_join_on_present_keys(
        w["silver_order_items"].select("order_id", "order_item_id", "seller_id"),
        orders, "order_id")
    items = items.join(seller_loc, "seller_id", "left")
    return items.select("order_id", "order_item_id",
                        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"),
                                     F.col("c_lng")).alias("distance_km"))


SELLER_CUSTOMER_DISTANCE_SQL = with_models(
    "WITH z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, "
    "avg(geolocation_lng) AS lng FROM silver_geolocation "
    "WHERE geolocation_zip_code_prefix <> 'Unknown' GROUP BY 1) "
    "SELECT i.order_id, i.order_item_id, 2 * 6371.0 * asin(least(1.0, sqrt("
    "pow(sin(radians(zc.lat - zs.lat) / 2), 2) + cos(radians(zs.lat)) * cos(radians(zc.lat)) "
    "* pow(sin(radians(zc.lng - zs.lng) / 2), 2)))) AS distance_km FROM silver_order_items i "
    "LEFT JOIN silver_sellers s ON i.seller_id = s.seller_id "
    "LEFT JOIN z zs ON s.seller_zip_code_prefix = zs.zip "
    "LEFT JOIN silver_orders o ON i.order_id = o.order_id "
    "LEFT JOIN silver_customers c ON o.customer_id = c.customer_id "
    "LEFT JOIN z zc ON c.customer_zip_code_prefix = zc.zip",
    ["silver_order_items", "silver_sellers", "silver_geolocation", "silver_orders",
     "silver_customers"])


def approx_delivery_quantiles(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of at most orders / accuracy, and returns observed values.
    """
    states = w["silver_customers"].select("customer_id", "customer_state")
    orders = left_join_on_present_keys(
        w["silver_orders"].where(F.col("delivery_days").isNotNull())
        .select("customer_id", "delivery_days"), states, "customer_id")
    agg = orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("customer_state", "orders", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


def order_status_by_month(w: Warehouse) -> DataFrame:
    """Order counts per purchase month and cleaned status."""
    return (w["silver_orders"]
            .groupBy(month_text("order_purchase_timestamp").alias("purchase_month"),
                     "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


ORDER_STATUS_BY_MONTH_SQL = with_models(
    "SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, order_status, "
    "count(*) AS orders FROM silver_orders GROUP BY 1, 2", ["silver_orders"])


def daily_orders_running_total(w: Warehouse) -> DataFrame:
    """Orders and revenue per purchase day, with running totals."""
    daily = (order_rollup(w).where(F.col("order_purchase_timestamp").isNotNull())
             .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.sum(F.coalesce(F.col("total_price"), F.lit(0))).cast(MONEY).alias("revenue")))
    # One row per calendar day remains, so the running window's single
    # partition holds days, not orders.
    running = Window.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("purchase_date", "orders", "revenue",
                        F.sum("orders").over(running).alias("cumulative_orders"),
                        F.sum("revenue").over(running).cast(MONEY).alias("cumulative_revenue"))


DAILY_ORDERS_RUNNING_TOTAL_SQL = with_models(
    "WITH d AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, "
    "count(*) AS orders, CAST(sum(coalesce(f.total_price, 0)) AS DECIMAL(20,2)) AS revenue "
    "FROM fact_orders f JOIN silver_orders o ON f.order_id = o.order_id "
    "WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1) "
    "SELECT purchase_date, orders, revenue, "
    "CAST(sum(orders) OVER (ORDER BY purchase_date) AS BIGINT) AS cumulative_orders, "
    "CAST(sum(revenue) OVER (ORDER BY purchase_date) AS DECIMAL(20,2)) AS cumulative_revenue "
    "FROM d", ["fact_orders", "silver_orders"])


def seller_monthly_rank(w: Warehouse, n: int = 5) -> DataFrame:
    """Top n sellers by revenue in each purchase month."""
    months = (w["silver_orders"].where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", month_text("order_purchase_timestamp").alias("purchase_month")))
    revenue = (w["silver_order_items"].where(F.col("seller_id") != UNKNOWN)
               .join(months, "order_id", "inner")
               .groupBy("purchase_month", "seller_id")
               .agg(_money_sum("price").alias("revenue")))
    rank = F.row_number().over(Window.partitionBy("purchase_month")
                               .orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id")))
    return (revenue.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("purchase_month", "rank", "seller_id", "revenue"))


SELLER_MONTHLY_RANK_SQL = with_models(
    "SELECT purchase_month, CAST(rank AS INTEGER) AS rank, seller_id, revenue FROM ("
    "SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, i.seller_id, "
    "CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue, row_number() OVER (PARTITION BY "
    "strftime(o.order_purchase_timestamp, '%Y-%m') ORDER BY sum(i.price) DESC NULLS LAST, "
    "i.seller_id) AS rank FROM silver_order_items i JOIN silver_orders o "
    "ON i.order_id = o.order_id WHERE o.order_purchase_timestamp IS NOT NULL "
    "AND i.seller_id <> 'Unknown' GROUP BY 1, 2) WHERE rank <= 5",
    ["silver_order_items", "silver_orders"])


def category_pairs_in_orders(w: Warehouse) -> DataFrame:
    """How many orders hold each unordered pair of English categories.

    An order's category set is drawn from the fixed-size translation
    vocabulary, so the pairs generated per order are bounded by a constant,
    however many items the order has.
    """
    sets = (_items_with_category(w).where(F.col("category_english").isNotNull())
            .groupBy("order_id")
            .agg(F.array_sort(F.collect_set("category_english")).alias("cats")))
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "cats", lambda a: F.transform(F.filter("cats", lambda b: b > a),
                                      lambda b: F.struct(a.alias("category_a"),
                                                         b.alias("category_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.category_a").alias("category_a"),
                          F.col("p.category_b").alias("category_b"))
            .agg(F.count(F.lit(1)).alias("orders")))


CATEGORY_PAIRS_IN_ORDERS_SQL = with_models(
    "WITH c AS (SELECT DISTINCT i.order_id, p.product_category_name_english AS cat "
    "FROM silver_order_items i JOIN dim_products p ON i.product_id = p.product_id "
    "WHERE p.product_category_name_english IS NOT NULL) "
    "SELECT a.cat AS category_a, b.cat AS category_b, count(*) AS orders FROM c a "
    "JOIN c b ON a.order_id = b.order_id AND a.cat < b.cat GROUP BY 1, 2",
    ["silver_order_items", "dim_products"])


def approx_top_products(w: Warehouse, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of all known-product items.

    Counts are exact (partial aggregation before the shuffle keeps this one
    pass), which satisfies any approximate heavy-hitter bound; the total is a
    lazy scalar subquery.
    """
    items = w["silver_order_items"].where(F.col("product_id") != UNKNOWN)
    total = items.select(F.count(F.lit(1))).scalar()
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    return counts.where(F.col("items") >= F.lit(share) * total)


APPROX_TOP_PRODUCTS_SQL = with_models(
    "SELECT product_id, count(*) AS items FROM silver_order_items "
    "WHERE product_id <> 'Unknown' GROUP BY 1 HAVING count(*) >= 0.005 * "
    "(SELECT count(*) FROM silver_order_items WHERE product_id <> 'Unknown')",
    ["silver_order_items"])


def buyer_seller_components(w: Warehouse) -> DataFrame:
    """Connected groups of shoppers ('c:' + unique id) and sellers ('s:' + seller id).

    An edge links an item's seller to the shopper behind its order; items with
    seller 'Unknown' or no resolvable shopper add none. Edges are reduced to
    distinct pairs before the iterative labelling.
    """
    from emporium.operators.components import connected_components
    orders = _shoppers(w).select("order_id", "customer_unique_id")
    edges = (w["silver_order_items"].where(F.col("seller_id") != UNKNOWN)
             .select("order_id", "seller_id")
             .join(orders, "order_id", "inner")
             .select(F.concat(F.lit("c:"), "customer_unique_id").alias("src"),
                     F.concat(F.lit("s:"), "seller_id").alias("dst"))
             .distinct())
    return connected_components(edges)
