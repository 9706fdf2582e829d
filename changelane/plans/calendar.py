"""The date dimension: one row per day, generated by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.functions.calendar import calendar_columns

# The calendar covers 2020-01-01 to 2029-12-31.
CALENDAR_START = "2020-01-01"
CALENDAR_DAYS = 3653


def date_spine(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``, ``days`` rows, in a ``date`` column."""
    return spark.range(days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date")
    )


def stg_date(spark: SparkSession) -> DataFrame:
    """The calendar with year, quarter, month, day, ISO week, weekday and names."""
    return date_spine(spark).select(*calendar_columns("date"))
