"""Reports on single orders and baskets: versions, money, waiting times and recommendations.

Like the other reports they read full builds of the models, and each report's
cross-check SQL (DuckDB) sits next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import UNKNOWN, month_text
from emporium.operators.joins import left_join_on_present_keys
from emporium.operators.pairs import pairs_within
from emporium.plans.bronze import ORDER_TIMES, bronze_orders
from emporium.plans.catalog import Warehouse
from emporium.plans.model_sql import with_models

ORDER_VALUES = ("customer_id", "order_status", *ORDER_TIMES)


def order_history(w: Warehouse) -> DataFrame:
    """Every version of each order with the time span in which it was current.

    Landings that change no value continue the version before them.
    """
    landings = bronze_orders(w["raw_orders"], newest=False).dropDuplicates(["order_id", "ingested_at"])
    by_time = Window.partitionBy("order_id").orderBy("ingested_at")
    values = F.struct(*ORDER_VALUES)
    versions = landings.withColumn("_before", F.lag(values).over(by_time)) \
        .where(~F.col("_before").eqNullSafe(values))
    until = F.lead("ingested_at").over(by_time)
    return versions.select("order_id", *ORDER_VALUES, F.col("ingested_at").alias("valid_from"),
                           until.alias("valid_to"), until.isNull().alias("is_current"))


def _lenient_time_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            "([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,6})?)?') "
            f"THEN TRY_CAST({column} AS TIMESTAMP) END AS {column}")


ORDER_HISTORY_SQL = (
    "WITH typed AS (SELECT DISTINCT order_id, customer_id, order_status, "
    + ", ".join(map(_lenient_time_sql, ORDER_TIMES)) + ", _ingested_at AS landed FROM raw_orders), "
    f"runs AS (SELECT *, row({', '.join(ORDER_VALUES)}) AS v, "
    f"lag(row({', '.join(ORDER_VALUES)})) OVER t AS before, row_number() OVER t AS n FROM typed "
    "WINDOW t AS (PARTITION BY order_id ORDER BY landed)), "
    "starts AS (SELECT *, lead(landed) OVER (PARTITION BY order_id ORDER BY landed) AS valid_to FROM runs "
    "WHERE n = 1 OR v IS DISTINCT FROM before) "
    f"SELECT order_id, {', '.join(ORDER_VALUES)}, landed AS valid_from, valid_to, "
    "valid_to IS NULL AS is_current FROM starts")


def payment_reconciliation(w: Warehouse) -> DataFrame:
    """Orders whose payments differ from their items plus freight.

    Items and payments are added up in one aggregation, and only orders that
    differ are looked up. Money without a known order is reported as well.
    """
    def amount(*columns: str):
        return sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0)).cast("decimal(20,2)")

    nothing = F.lit(0).cast("decimal(20,2)")
    money = w["silver_order_items"].select(
        "order_id", amount("price", "freight_value").alias("due"), nothing.alias("paid")) \
        .unionByName(w["silver_order_payments"].select(
            "order_id", nothing.alias("due"), amount("payment_value").alias("paid")))
    differing = money.groupBy("order_id").agg(
        F.sum("due").cast("decimal(20,2)").alias("amount_due"),
        F.sum("paid").cast("decimal(20,2)").alias("amount_paid")).where("amount_due <> amount_paid")
    known = w["silver_orders"].select("order_id", F.lit(True).alias("known"))
    return left_join_on_present_keys(differing, known, "order_id").select(
        "order_id", F.coalesce("known", F.lit(False)).alias("is_known"), "amount_due", "amount_paid",
        (F.col("amount_paid") - F.col("amount_due")).cast("decimal(20,2)").alias("difference"))


PAYMENT_RECONCILIATION_SQL = with_models(
    "WITH due AS (SELECT order_id, sum(coalesce(price, 0)) + sum(coalesce(freight_value, 0)) AS due "
    "FROM silver_order_items GROUP BY 1), paid AS (SELECT order_id, sum(coalesce(payment_value, 0)) "
    "AS paid FROM silver_order_payments GROUP BY 1), both_sides AS (SELECT coalesce(due.order_id, "
    "paid.order_id) AS order_id, coalesce(due, 0) AS due, coalesce(paid, 0) AS paid "
    "FROM due FULL JOIN paid ON due.order_id = paid.order_id) "
    "SELECT order_id, order_id IN (SELECT order_id FROM silver_orders) AS is_known, "
    "CAST(due AS DECIMAL(20,2)) AS amount_due, CAST(paid AS DECIMAL(20,2)) AS amount_paid, "
    "CAST(paid - due AS DECIMAL(20,2)) AS difference FROM both_sides WHERE due <> paid",
    ["silver_order_items", "silver_order_payments", "silver_orders"])

STAGES = (("approval", "order_purchase_timestamp", "order_approved_at"),
          ("handover", "order_approved_at", "order_delivered_carrier_date"),
          ("transport", "order_delivered_carrier_date", "order_delivered_customer_date"))


def order_stage_times(w: Warehouse) -> DataFrame:
    """Mean, median and 90th percentile of each stage's hours, per purchase month.

    The exact percentiles keep one count per different duration, which a
    month's range of seconds bounds however many orders there are.
    """
    stages = [F.struct(F.lit(name).alias("stage"),
                       (F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3.6e9).alias("hours"))
              for name, start, end in STAGES]
    waits = w["silver_orders"].select(month_text("order_purchase_timestamp").alias("purchase_month"),
                                      F.inline(F.array(*stages))).where("hours IS NOT NULL")
    return waits.groupBy("purchase_month", "stage").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("hours").alias("mean_hours"),
        F.percentile("hours", 0.5).alias("median_hours"), F.percentile("hours", 0.9).alias("p90_hours"))


ORDER_STAGE_TIMES_SQL = with_models(
    "WITH waits AS (" + " UNION ALL ".join(
        f"SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, '{name}' AS stage, "
        f"(epoch_us({end}) - epoch_us({start})) / 3.6e9 AS hours FROM silver_orders "
        f"WHERE {start} IS NOT NULL AND {end} IS NOT NULL" for name, start, end in STAGES)
    + ") SELECT purchase_month, stage, count(*) AS orders, avg(hours) AS mean_hours, "
    "quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours "
    "FROM waits GROUP BY 1, 2", ["silver_orders"])


def product_recommendations(w: Warehouse, most: int = 10) -> DataFrame:
    """For each product, the other products that most of its shoppers bought too.

    Pairs form only within what one shopper bought, each once, and are counted
    before they reach the ranking. A shopper with very many products is shared by
    many tasks.
    """
    customers = w["silver_customers"].where("customer_unique_id IS NOT NULL") \
        .select("customer_id", "customer_unique_id")
    orders = w["silver_orders"].select("order_id", "customer_id").join(customers, "customer_id")
    bought = w["silver_order_items"].where(F.col("product_id") != UNKNOWN) \
        .select("order_id", "product_id").join(orders, "order_id") \
        .select("customer_unique_id", "product_id").distinct()
    pairs = pairs_within(bought, "customer_unique_id", "product_id") \
        .groupBy("product_id", F.col("other").alias("other_product_id")).agg(F.count(F.lit(1)).alias("shoppers"))
    both_ways = pairs.select("shoppers", F.inline(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))))
    best = Window.partitionBy("product_id").orderBy(F.desc("shoppers"), "other_product_id")
    return both_ways.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most) \
        .select("product_id", "position", "other_product_id", "shoppers")


PRODUCT_RECOMMENDATIONS_SQL = with_models(
    "WITH bought AS (SELECT DISTINCT c.customer_unique_id AS shopper, i.product_id "
    "FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id "
    "JOIN silver_customers c ON o.customer_id = c.customer_id "
    "WHERE c.customer_unique_id IS NOT NULL AND i.product_id <> 'Unknown'), "
    "pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shoppers "
    "FROM bought a JOIN bought b ON a.shopper = b.shopper AND a.product_id <> b.product_id GROUP BY 1, 2), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shoppers DESC, "
    "other_product_id) AS position FROM pairs) "
    "SELECT product_id, position, other_product_id, shoppers FROM ranked WHERE position <= 10",
    ["silver_order_items", "silver_orders", "silver_customers"])
