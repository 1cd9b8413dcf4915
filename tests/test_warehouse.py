import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for
from emporium.plans import changes, warehouse
from emporium.plans.catalog import Warehouse
from emporium.plans.models import MODEL_NAMES
from emporium.session import new_run_dir
from emporium.sources import versions
from emporium.sources.tables import read_all_raw


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_all_raw(spark, sf001)


@pytest.fixture(scope="module")
def cut(raw):
    return warehouse.midpoint_cut(raw["raw_orders"])


@pytest.fixture(scope="module")
def full(spark, sf001):
    return Warehouse(spark, sf001)


@pytest.fixture(scope="module")
def incremental(spark, raw, cut):
    store = new_run_dir(spark, "test-warehouse")
    warehouse.refresh(spark, warehouse.up_to(raw, cut), store, 1)
    first_fact = warehouse.read_model(spark, store, "fact_orders")
    first_mark = first_fact.agg(F.max("ingested_at")).first()[0]
    warehouse.refresh(spark, raw, store, 2)
    return store, first_fact, first_mark


def test_full_build_writes_all_models(spark, raw, full):
    store = new_run_dir(spark, "test-full")
    report = {r.model: r.row_count for r in warehouse.refresh(spark, raw, store, 1).collect()}
    assert list(report) == list(MODEL_NAMES)
    for name in ("fact_orders", "silver_products", "bronze_order_items"):
        assert report[name] == full[name].count()


@pytest.mark.parametrize("name", [n for n in MODEL_NAMES if not n.startswith("fact")
                                  and n not in ("silver_products", "dim_products")])
def test_wave_equals_full_build(spark, incremental, full, name):
    store = incremental[0]
    assert _same(warehouse.read_model(spark, store, name), full[name])


def test_fact_orders_keeps_rows_of_untouched_orders(spark, incremental, full):
    store, first_fact, first_mark = incremental
    after = warehouse.read_model(spark, store, "fact_orders")
    silver = full["silver_orders"].select("order_id", F.col("ingested_at").alias("o_at"))
    fresh = after.join(silver, "order_id").where(F.col("o_at") > F.lit(first_mark)) \
                 .drop("o_at")
    stale = after.join(fresh.select("order_id"), "order_id", "left_anti")
    assert _same(fresh, full["fact_orders"].join(fresh.select("order_id"), "order_id",
                                                 "left_semi"))
    assert _same(stale, first_fact.join(fresh.select("order_id"), "order_id", "left_anti"))


def test_rerun_with_no_new_rows_changes_nothing(spark, raw, incremental):
    store = incremental[0]
    before = {n: versions.latest(store, n) for n in MODEL_NAMES}
    warehouse.refresh(spark, raw, store, 3)
    after = {n: versions.latest(store, n) for n in MODEL_NAMES}
    assert before == after


def test_stopped_wave_resumes_to_the_uninterrupted_result(spark, raw, cut, incremental):
    uninterrupted = incremental[0]
    store = new_run_dir(spark, "test-stop")
    warehouse.refresh(spark, warehouse.up_to(raw, cut), store, 1)

    def stop(model):
        if model == "silver_orders":
            raise InterruptedError(model)

    with pytest.raises(InterruptedError):
        warehouse.refresh(spark, raw, store, 2, after_write=stop)
    assert versions.latest(store, "silver_orders").wave == 2
    assert versions.latest(store, "fact_orders").wave == 1
    warehouse.refresh(spark, raw, store, 2)
    for name in MODEL_NAMES:
        assert _same(warehouse.read_model(spark, store, name),
                     warehouse.read_model(spark, uninterrupted, name)), name


def test_refresh_affected_equals_full_build(spark, raw, cut, full):
    store = new_run_dir(spark, "test-affected")
    warehouse.refresh(spark, warehouse.up_to(raw, cut), store, 1)
    warehouse.refresh(spark, raw, store, 2, refresh_affected=True)
    for name in ("fact_orders", "fact_order_items", "silver_products", "dim_products"):
        assert _same(warehouse.read_model(spark, store, name), full[name]), name


def test_incremental_job_matches_cross_check_sql(spark, sf001, duck):
    from emporium import jobs
    assert_same_rows(jobs.refresh_warehouse_incremental(spark, sf001), duck,
                     warehouse.INCREMENTAL_FACT_ORDERS_SQL)


def test_a_wave_with_few_new_rows_writes_few_rows(spark, raw):
    store = new_run_dir(spark, "test-layers")
    last = raw["raw_orders"].agg(F.max("_ingested_at")).first()[0]
    small = {"raw_orders": raw["raw_orders"].where(F.col("_ingested_at") == F.lit(last))}
    before = {n: df.where(F.col("_ingested_at") < F.lit(last)) for n, df in raw.items()}
    warehouse.refresh(spark, before, store, 1, report=False)
    warehouse.refresh(spark, before | {"raw_orders": raw["raw_orders"]}, store, 2, report=False)
    new = small["raw_orders"].select("order_id").distinct().count()
    for name in ("bronze_orders", "silver_orders", "fact_orders"):
        written = versions.read_version(spark, versions.latest(store, name)).count()
        assert written == new < versions.read_version(spark, versions.latest(store, name, 1)).count() / 5
    assert versions.latest(store, "silver_customers").wave == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_changes_match_cross_check_sql(spark, data_root, folder):
    from emporium import jobs
    root = f"{data_root}/{folder}"
    assert_same_rows(jobs.warehouse_changes(spark, root), duck_for(root), changes.WAREHOUSE_CHANGES_SQL)


def test_a_wave_looks_for_new_rows_only_in_what_was_written_since(spark, sf001):
    raw = read_all_raw(spark, sf001)
    store = new_run_dir(spark, "warehouse")
    warehouse.refresh(spark, warehouse.up_to(raw, warehouse.midpoint_cut(raw["raw_orders"])), store, 1, report=False)
    warehouse.refresh(spark, raw, store, 2, report=False)
    run = warehouse._Run(spark, raw, store, 3, True)
    new = run.new_rows("silver_orders", 1)
    assert not new.isEmpty() and all("-changes-" in f for f in new.inputFiles())
    assert run.new_rows("silver_orders", 2).isEmpty()


def test_a_wave_reads_earlier_models_only_where_their_rows_are_needed(spark, sf001, monkeypatch):
    raw = read_all_raw(spark, sf001)
    store = new_run_dir(spark, "warehouse")
    warehouse.refresh(spark, warehouse.up_to(raw, warehouse.midpoint_cut(raw["raw_orders"])), store, 1, report=False)
    marks, replaced = [], []
    mark_at, replaced_rows = warehouse._Run.mark_at, warehouse._Run.replaced_rows
    monkeypatch.setattr(warehouse._Run, "mark_at", lambda self, name, wave: (
        marks.append(name), mark_at(self, name, wave))[1])
    monkeypatch.setattr(warehouse._Run, "replaced_rows", lambda self, name, *others: (
        replaced.append(name), replaced_rows(self, name, *others))[1])
    warehouse.refresh(spark, raw, store, 2, refresh_affected=True, report=False)
    assert sorted(marks) == sorted(n for n in MODEL_NAMES if n.startswith("bronze_"))
    assert set(replaced) == {"silver_order_payments", "silver_order_reviews", "bronze_category_translation"}


def test_items_without_a_number_stay_out_of_the_facts_that_follow_their_order(spark, sf001):
    raw = read_all_raw(spark, sf001)
    last = raw["raw_orders"].agg(F.max("_ingested_at")).first()[0]
    nameless = F.when(F.crc32("order_id") % 3 > 0, F.col("order_item_id"))
    raw["raw_order_items"] = raw["raw_order_items"].withColumn("order_item_id", nameless)
    store = new_run_dir(spark, "warehouse")
    warehouse.refresh(spark, {n: df.where(F.col("_ingested_at") < F.lit(last)) for n, df in raw.items()}, store, 1,
                      report=False)
    warehouse.refresh(spark, raw, store, 2, refresh_affected=True, report=False)
    written = versions.read_version(spark, versions.latest(store, "fact_order_items"))
    assert written.count() > 0 and written.where("order_item_id IS NULL").isEmpty()


def test_changed_rows_are_shuffled_once_and_compared_by_key(spark):
    def rows(*found):
        return spark.createDataFrame(
            [(v, k, datetime.datetime(2020, 1, d)) for k, v, d in found], "v string, k string, ingested_at timestamp_ntz")

    before = rows(("same", "a", 1), ("null", None, 1), ("two", "a", 1), ("two", "b", 1), ("twice", "a", 1),
                  ("other", "a", 1), ("gone", "a", 1), (None, "a", 1))
    after = rows(("same", "a", 2), ("null", None, 2), ("two", "b", 2), ("two", "a", 2), ("twice", "a", 2),
                 ("twice", "a", 2), ("other", None, 2), ("fresh", "a", 2), (None, "b", 2))
    changed = changes.changed_rows(before, after, ["k"])
    assert changed.columns == ["k", "v", "ingested_at", "change"]
    assert sorted((r.k, r.v, r.ingested_at.day, r.change) for r in changed.where("v IS NOT NULL").collect()) == [
        ("fresh", "a", 2, "new"), ("twice", "a", 2, "changed"), ("twice", "a", 2, "changed")]
    assert [(r.k, r.change) for r in changed.where("v IS NULL").collect()] == [("other", "changed")]
    plan = changed._jdf.queryExecution().executedPlan().toString()
    # One shuffle on each side to match the keys, and one to compare the rows.
    assert plan.count("- Exchange hashpartitioning") == 3
