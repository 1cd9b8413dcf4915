"""Operators on small hand-made tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from emporium.operators.dedup import latest_per_key, newest_rows, repeats_apart
from emporium.plans import gold
from emporium.specs import spec

T0 = datetime.datetime(2026, 8, 5, 12, 30)


def test_newest_per_key_with_tie_break(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("b", 1, "z")],
                               "k string, t int, v string")
    got = sorted(map(tuple, latest_per_key(df, ["k"], "t").collect()))
    assert got == [("a", 2, "y"), ("b", 1, "z")]


def test_newest_per_key_with_a_hot_key_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        # A third of all rows share one key; the rest spread over many keys.
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(800)}"
        t = rnd.choice([None, 1, 2, 3]) if key != "hot" else rnd.randrange(50)
        rows.append((key, t, rnd.choice([None, "x", "y", "z"])))
    rows += rows[:500]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(8)

    def rank(row):
        return tuple((0,) if x is None else (1, x) for x in row[1:])

    want = {}
    for row in rows:
        if row[0] not in want or rank(row) > rank(want[row[0]]):
            want[row[0]] = row
    got = sorted(map(tuple, latest_per_key(df, ["k"], "t", break_ties=True).collect()))
    assert got == sorted(want.values())


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), (None, 1, "n"), (None, 3, "m"), ("c", None, "w")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    single, repeated = repeats_apart(df, ["k"])
    assert sorted(r.k for r in single.collect()) == ["b", "c"] and repeated.count() == 4
    assert "hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
    assert repeats_apart(df, ["k"], most=1)[0] is None
    assert set(map(tuple, newest_rows(df, ["k"], "t").collect())) == {rows[1], rows[2], rows[4], rows[5]}


def test_installments_count_payment_rows_and_scores_average(spark):
    payments = spark.createDataFrame([("o1", 10, 1.0), ("o1", 3, 2.0)],
                                     "order_id string, payment_installments int, "
                                     "payment_value double")
    assert payments_count(gold.payments_per_order(payments)) == 2
    reviews = spark.createDataFrame([("o1", 5, True), ("o1", 4, False), ("o1", 4, False),
                                     ("o1", None, False)],
                                    "order_id string, review_score bigint, has_comment boolean")
    r = gold.reviews_per_order(reviews).first()
    assert r.avg_review_score == 4.333333 and r.has_any_comment is True


def payments_count(df):
    return df.first().installment_count


def _geo(spark, n):
    s = spec("raw_geolocation")
    rows = [(i, "z", "1", "2", "c", "s") for i in range(n)]
    return spark.createDataFrame(rows, "geolocation_id bigint, geolocation_zip_code_prefix "
                                 "string, geolocation_lat string, geolocation_lng string, "
                                 "geolocation_city string, geolocation_state string"), s


def test_unknown_table_is_an_error():
    import pytest

    from emporium.specs import spec as lookup
    with pytest.raises(ValueError):
        lookup("raw_refunds")


def test_pairs_of_a_heavy_group_spread_over_many_tasks(spark):
    from itertools import combinations

    from emporium.operators.pairs import pairs_within
    groups = {"heavy": [f"p{i}" for i in range(300)], "one": ["a"], **{f"g{i}": ["x", "y", f"z{i}"] for i in range(200)}}
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g string, i string")
    found = pairs_within(rows, "g", "i", block=30)
    got = sorted(map(tuple, found.collect()))
    assert got == sorted((g, *sorted(pair)) for g, items in groups.items() for pair in combinations(items, 2))

    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would merge tasks as small as these
    try:
        per_task = [r[1] for r in pairs_within(rows, "g", "i", block=30).where("g = 'heavy'")
                    .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(per_task) < 0.5 * sum(per_task)


def test_only_earlier_events_are_known(spark):
    import random

    from emporium.operators.point_in_time import known_before
    rng = random.Random(2)

    def moment():
        return T0 + datetime.timedelta(hours=rng.randrange(120))

    asked = [(i, rng.choice("aab"), moment()) for i in range(200)] + [(900, None, T0), (901, "a", None), (902, "z", T0)]
    events = [(rng.choice("aac"), moment(), rng.randrange(3)) for _ in range(400)] + [(None, T0, 5), ("a", None, 5)]
    found = known_before(spark.createDataFrame(asked, "id int, k string, t timestamp_ntz"),
                         spark.createDataFrame(events, "k string, t timestamp_ntz, n int"), "k", "t", ["n"])
    want = {i: sum(n for ek, et, n in events if k and t and ek == k and et and et < t) for i, k, t in asked}
    assert {r.id: r.n for r in found.collect()} == want
