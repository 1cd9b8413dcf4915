import pytest

from emporium import jobs
from emporium.plans import warehouse

from compare import assert_same_rows


def test_full_build_row_counts(spark, odd, duck_odd):
    assert_same_rows(jobs.refresh_warehouse_full(spark, odd), duck_odd,
                     warehouse.FULL_BUILD_ROW_COUNTS_SQL)


def test_extract_run_numbers_and_marks(spark, sf001):
    from pyspark.sql import functions as F
    run = jobs._extract_run(spark, sf001)
    per_batch = run.extracted.groupBy("table_name", "batch_number").count().collect()
    by_table = {}
    for r in per_batch:
        by_table.setdefault(r.table_name, []).append((r.batch_number, r["count"]))
    marks = {r.table_name: r for r in run.state.collect()}
    for table, batches in by_table.items():
        batches.sort()
        numbers = [b for b, _ in batches]
        assert numbers == list(range(numbers[0], numbers[-1] + 1))
        assert all(n == 5000 for _, n in batches[:-1])
        assert marks[table].batch_number == numbers[-1]
    manifest = run.manifest.agg(F.sum("records")).first()[0]
    assert manifest == run.extracted.count()
