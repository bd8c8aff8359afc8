"""Column expressions on small made-up inputs, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.dates import date_from_parts, date_problem, weekday_name_of_number
from ridelens.functions.measures import wind_number
from ridelens.functions.text import as_text, normalised_name, normalised_station_name

DATE_CASES = [
    (("2013", "07", "01"), None, dt.date(2013, 7, 1)),
    (("2013", "7", "2"), None, dt.date(2013, 7, 2)),
    (("2012", "02", "29"), None, dt.date(2012, 2, 29)),
    (("2000", "02", "29"), None, dt.date(2000, 2, 29)),
    (("1900", "02", "29"), "bad_day", None),
    (("2013", "02", "29"), "bad_day", None),
    (("2013", "04", "31"), "bad_day", None),
    (("2013", "06", "31"), "bad_day", None),
    (("2013", "07", "00"), "bad_day", None),
    (("2013", "13", "01"), "bad_month", None),
    (("2013", "00", "01"), "bad_month", None),
    (("2013", " 7", "01"), "not_a_number", None),
    (("20x3", "01", "01"), "not_a_number", None),
    ((None, "01", "01"), "missing_part", None),
    (("2013", None, "01"), "missing_part", None),
]


def test_date_problem_and_lenient_date(spark):
    df = spark.createDataFrame([p for p, _, _ in DATE_CASES], "y string, m string, d string")
    got = df.select(date_problem("y", "m", "d").alias("p"), date_from_parts("y", "m", "d", "null").alias("dt")).collect()
    assert [(r.p, r.dt) for r in got] == [(p, d) for _, p, d in DATE_CASES]


def test_strict_date_fails_only_on_impossible_parts(spark):
    ok = spark.createDataFrame([("2013", "7", "2"), (None, "1", "1")], "y string, m string, d string")
    assert [r.dt for r in ok.select(date_from_parts("y", "m", "d").alias("dt")).collect()] == [dt.date(2013, 7, 2), None]
    bad = spark.createDataFrame([("2013", "02", "30")], "y string, m string, d string")
    with pytest.raises(Exception, match="no real date"):
        bad.select(date_from_parts("y", "m", "d")).collect()


def test_numbers_and_timestamps_render_as_plain_text(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("t", T.TimestampNTZType())])
    rows = [(1e-5, dt.datetime(2013, 7, 1, 0, 37, 58)), (12345678.0, dt.datetime(2013, 7, 1, 0, 37, 58, 362000)), (-74.025932, None)]
    df = spark.createDataFrame(rows, schema)
    got = df.select(as_text(F.col("x"), T.DoubleType()).alias("x"), as_text(F.col("t"), T.TimestampNTZType()).alias("t")).collect()
    assert [(r.x, r.t) for r in got] == [
        ("0.00001", "2013-07-01 00:37:58"),
        ("12345678.0", "2013-07-01 00:37:58.362"),
        ("-74.025932", None),
    ]


def test_name_normalisation(spark):
    df = spark.createDataFrame([("  la  guardia\tmuni ",), ("Park Ave and 3 St",), (None,)], "n string")
    got = df.select(normalised_name(F.col("n")).alias("a"), normalised_station_name(F.col("n")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [
        ("LA GUARDIA MUNI", "LA GUARDIA MUNI"),
        ("PARK AVE AND 3 ST", "PARK AVE & 3 ST"),
        (None, None),
    ]


def test_wind_text_read_as_number(spark):
    df = spark.createDataFrame([(" 5.3",), ("999.9",), ("abc",), (None,), ("12",)], "w string")
    assert [r.w for r in df.select(wind_number("w").alias("w")).collect()] == [5.3, None, None, None, 12.0]


def test_weekday_names_of_numbers(spark):
    df = spark.range(1, 8).select(weekday_name_of_number(F.col("id")).alias("n"))
    assert [r.n for r in df.collect()] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def test_rounded_mean_equals_exact_rational_rounding(spark):
    from fractions import Fraction

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from ridelens.functions.means import mean_minutes

    cases = []

    @settings(max_examples=300, deadline=None)
    @given(st.integers(min_value=-(10**15), max_value=10**15), st.integers(min_value=0, max_value=10**9))
    def collect(s, n):
        cases.append((s, n))

    collect()
    # Exact ties such as 603 s over 10 trips (1.005 min) are added on purpose.
    cases += [(603, 10), (-603, 10), (3, 1), (30, 1), (90, 1), (1, 120), (0, 5)]
    df = spark.createDataFrame(cases, "s long, n long").select("s", "n", mean_minutes("s", "n").alias("m"))

    def expected(s, n):
        if n == 0:
            return None
        x = Fraction(abs(s), 60 * n) * 100
        q = (x + Fraction(1, 2)).__floor__()
        return (q if s >= 0 else -q) / 100

    for r in df.collect():
        assert r.m == expected(r.s, r.n), (r.s, r.n, r.m)


def test_date_rule_matches_the_calendar(spark):
    import random

    rng = random.Random(17)
    cases = []
    for _ in range(400):
        y, m, d = rng.randint(1, 9999), rng.randint(0, 13), rng.randint(0, 32)
        pad = rng.random() < 0.5
        cases.append((f"{y:04d}", f"{m:02d}" if pad else str(m), f"{d:02d}" if pad else str(d)))
    df = spark.createDataFrame(cases, "y string, m string, d string")
    got = df.select("y", "m", "d", date_from_parts("y", "m", "d", "null").alias("dt")).collect()
    for r in got:
        try:
            want = dt.date(int(r.y), int(r.m), int(r.d))
        except ValueError:
            want = None
        assert r.dt == want, (r.y, r.m, r.d)
