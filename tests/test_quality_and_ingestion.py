import pytest

from emporium import jobs


def test_report_has_all_26_checks(spark, sf001):
    rows = jobs.quality_report(spark, sf001).collect()
    assert len(rows) == 26
    kinds = sorted(r.check_name for r in rows)
    assert kinds.count("unique") == 7 and kinds.count("not_null") == 13
    assert kinds.count("relationships") == 6


def test_failures_add_up_to_report(spark, sf001):
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in jobs.quality_report(spark, sf001).collect()}
    sums = {}
    counts = {}
    for r in jobs.quality_failures(spark, sf001).collect():
        k = (r.table_name, r.column_name, r.check_name)
        sums[k] = sums.get(k, 0) + r.occurrences
        counts[k] = counts.get(k, 0) + 1
    for k, failures in report.items():
        expected = counts.get(k, 0) if k[2] == "unique" else sums.get(k, 0)
        assert failures == expected, k
