"""Plan shapes that matter at scale: pushdown, pruning, no Python in model plans."""

import datetime
import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.bronze import bronze_orders
from emporium.plans.catalog import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_models_and_reports_run_without_python(spark, sf001):
    w = Warehouse(spark, sf001)
    for df in (w["fact_orders"], w["fact_order_items"], w["dim_products"],
               jobs.quality_report(spark, sf001), jobs.seller_scorecard(spark, sf001)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(jobs.payment_mix(spark, sf001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("payment_value" in r for r in read)
    assert not any("review" in r for r in read)


def test_newest_per_key_reads_and_shuffles_only_used_columns(spark, sf001):
    text = plan(jobs.order_status_by_month(spark, sf001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all(r.count(":") <= 5 for r in read) and "WindowGroupLimit" in text
    assert not any("customer_id" in r or "delivered" in r for r in read)


def test_purchase_gaps_uses_no_window(spark, sf001):
    text = plan(jobs.purchase_gaps(spark, sf001))
    assert "Window" not in text


def test_translation_join_broadcasts_only_under_the_size_threshold(spark, sf001):
    small = Warehouse(spark, sf001)["silver_products"]
    small.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in plan(small)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = Warehouse(spark, sf001)["silver_products"]
        large.write.format("noop").mode("overwrite").save()
        text = plan(large)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" not in text and "SortMergeJoin" in text
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
