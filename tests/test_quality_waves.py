"""The quality report by wave and by day against full reports."""

import datetime
import os

import pytest
from emporium.plans import quality_waves
from emporium.sources import versions


def test_only_rows_of_repeated_keys_are_compared_to_find_daily_versions(spark, monkeypatch):
    def at(day, hour=0):
        return datetime.datetime(2020, 1, day, hour)

    compared = []
    latest_per_key = quality_waves.latest_per_key
    monkeypatch.setattr(quality_waves, "latest_per_key", lambda df, *others: (
        compared.extend(r.k for r in df.collect()), latest_per_key(df, *others))[1])
    rows = [("once", "a", at(1)), ("null", None, at(2)), ("undated", "b", None),
            ("again", "a", at(1)), ("again", "b", at(1, 5)), ("again", "c", at(3)), ("again", "c", at(3)),
            (None, "x", at(2)), (None, "y", at(4))]
    found = quality_waves.daily_versions(spark.createDataFrame(rows, "k string, v string, ingested_at timestamp_ntz"),
                                         ["k"])
    days = {(r.k, r.v, r.since and r.since.day, r.until and r.until.day) for r in found.collect()}
    assert days == {("once", "a", 1, None), ("null", None, 2, None), ("undated", "b", None, None),
                    ("again", "b", 1, 3), ("again", "c", 3, None), (None, "x", 2, 4), (None, "y", 4, None)}
    assert found.count() == len(days) and set(compared) == {"again", None}
