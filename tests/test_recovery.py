"""Late files, unreadable tables and cohorts with unknown shoppers."""

import os

import pytest

from emporium import jobs
from emporium.sources.tables import read_if_present


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none") is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("this text is no Parquet file")
    with pytest.raises(Exception):
        read_if_present(spark, str(broken)).collect()


def test_every_cohort_is_fully_active_in_its_first_month(spark, odd):
    rows = jobs.cohort_retention(spark, odd).where("month_offset = 0").collect()
    assert rows and all(r.active == r.cohort_size for r in rows)
