"""Scalar expressions: epoch conversions, boundary-counting durations, text."""

import datetime as dt

from pyspark.sql import functions as F

from changelane.functions import (
    OPEN_END_MICROS,
    calendar_columns,
    has_text,
    hours_between,
    micros_to_date,
    micros_to_timestamp,
    minutes_between,
    normalize_status,
)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_minutes_count_boundaries(spark):
    rows = [
        (ts("2024-01-01 10:00:59"), ts("2024-01-01 10:01:00")),
        (ts("1969-12-31 23:59:59"), ts("1970-01-01 00:00:01")),
        (ts("2024-01-01 10:05:00"), ts("2024-01-01 10:00:00")),
        (None, ts("2024-01-01 10:00:00")),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    assert got == [1, 1, -5, None]


def test_minutes_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(ts("2024-03-10 01:59:59"), ts("2024-03-10 03:00:00"))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(minutes_between("a", "b")).collect()[0][0] == 61
        m = spark.range(1).select(micros_to_timestamp(F.lit("1710036000000000")).alias("t")).collect()[0][0]
        assert m == ts("2024-03-10 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hours_are_doubles_of_whole_seconds(spark):
    df = spark.createDataFrame(
        [(ts("2023-01-02 10:00:00.900"), ts("2023-01-02 12:00:00.100"))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(hours_between("a", "b")).collect()[0][0] == 2.0


def test_open_end_and_dates(spark):
    df = spark.createDataFrame([(str(OPEN_END_MICROS),), ("-1",), (None,)], "m string")
    got = df.select(micros_to_timestamp("m"), micros_to_date("m")).collect()
    assert got[0][0] == ts("2272-11-25 02:23:59")
    assert got[1][1] == dt.date(1969, 12, 31)
    assert got[2][0] is None and got[2][1] is None


def test_status_and_text(spark):
    df = spark.createDataFrame([("__A_B__",), ("___",), (None,), ("x_",)], "s string")
    assert [r[0] for r in df.select(normalize_status("s")).collect()] == ["A_B", "", None, "x"]
    df = spark.createDataFrame([("  ",), (None,), (" why ",)], "s string")
    assert [r[0] for r in df.select(has_text("s")).collect()] == [False, False, True]


def test_calendar_edges(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2023, 1, 1),)], "date date")
    r = df.select(*calendar_columns("date")).collect()
    assert r[0]["week"] == 53
    assert r[1]["day_of_week"] == 0 and r[1]["day_name"] == "Sun" and r[1]["is_weekend"]
