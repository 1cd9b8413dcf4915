"""Column rules on small hand-made values, odd ones included."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions import columns as c


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_city_rule(spark):
    got = _one(spark, [None, "4o centenario", " 3 rios", "", "  sao paulo ", "a\n1",
                       "1\nabc"], c.city_rule)
    # Digit-led text counts only without a line break; " 3 rios" starts with a space.
    assert got == ["Unknown", "Unknown", "3 Rios", "", "Sao Paulo", "A\n1", "1\nAbc"]


def test_title_case(spark):
    got = _one(spark, ["cama_mesa_banho", "mogi-guaçu", "santa bárbara d'oeste", "SÃO JOSÉ",
                       "a\tb", "x(y)z", "ab.cd"], c.title_case)
    assert got == ["Cama_Mesa_Banho", "Mogi-Guaçu", "Santa Bárbara D'oeste", "São José",
                   "A\tB", "X(Y)Z", "Ab.Cd"]


def test_state_rule_keeps_tabs(spark):
    assert _one(spark, [" sp ", "35", "\trj", None], c.state_rule) == ["SP", "Unknown", "\tRJ",
                                                                     "Unknown"]


def test_lenient_integer(spark):
    got = _one(spark, ["12.5", "-12.5", "40.0", "1e2", "", "n/a", " 7", None],
               c.lenient_integer)
    assert got == [13, -13, 40, 100, None, None, 7, None]


def test_strict_money_rounds_and_fails(spark):
    assert _one(spark, ["19.995", "35", "12.345"], c.strict_money) == [
        Decimal("20.00"), Decimal("35.00"), Decimal("12.35")]
    with pytest.raises(Exception):
        _one(spark, ["abc"], c.strict_money)
    with pytest.raises(Exception):
        _one(spark, ["123456789.00"], c.strict_money)


def test_lenient_timestamp(spark):
    got = _one(spark, ["2018-01-02T03:04:05", "", "2018-02-30", "0000-00-00 00:00:00",
                       "13/05/2021 15:02", "2021-05-02 13:23:30.250000", "2022-01-04", "2018",
                       "2018-01-02 24:00:00", "n/a"], c.lenient_timestamp)
    assert got == [datetime.datetime(2018, 1, 2, 3, 4, 5), None, None, None, None,
                   datetime.datetime(2021, 5, 2, 13, 23, 30, 250000),
                   datetime.datetime(2022, 1, 4), None, None, None]


def test_delivery_days_and_lateness(spark):
    rows = [(datetime.datetime(2020, 1, 1, 23, 59), datetime.datetime(2020, 1, 2, 0, 1),
             datetime.datetime(2020, 1, 2, 0, 1)),
            (datetime.datetime(2020, 1, 2, 12), datetime.datetime(2020, 1, 1, 12),
             datetime.datetime(2020, 1, 1, 11, 59, 59)),
            (datetime.datetime(2020, 1, 2, 12), None, None)]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, e timestamp_ntz")
    got = df.select(c.delivery_days("p", "d"), c.is_late("d", "e"), c.is_delivered("d")).collect()
    assert [tuple(r) for r in got] == [(1, False, True), (-1, True, True), (None, False, False)]


def test_has_comment(spark):
    assert _one(spark, [None, "", "   ", "\t", " ok "], c.has_comment) == [
        False, False, False, True, True]


def test_surrogate_key(spark):
    assert _one(spark, [42, None], c.surrogate_key, "bigint") == [
        "a1d0c6e83f027327d8461063f4ac58a6", None]
    assert _one(spark, ["Unknown"], c.surrogate_key) == ["88183b946cc5f0e8c96b2e66e1c74a7e"]


def test_results_do_not_depend_on_the_session_zone_or_ansi(spark):
    import datetime as dt

    from emporium.functions.columns import epoch_seconds, ntz_literal
    zone = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        df = spark.createDataFrame([(dt.datetime(2021, 3, 13, 12), dt.datetime(2021, 3, 14, 12))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select((epoch_seconds("b") - epoch_seconds("a")).alias("d"),
                      ntz_literal(dt.datetime(2026, 7, 15, 5, 6, 0, 896350)).alias("t")).first()
        # A day across a daylight-saving change is still 24 hours of wall clock.
        assert r.d == 86400 and r.t == dt.datetime(2026, 7, 15, 5, 6, 0, 896350)
        with pytest.raises(Exception):
            _one(spark, ["abc"], c.strict_integer)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
