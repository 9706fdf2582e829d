"""Calendar attributes of a DATE column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date_col: str = "date") -> list[Column]:
    """Year, quarter, month, day, ISO week, weekday (Sunday = 0), names and flags.

    ``is_weekend`` is true on Saturday and Sunday; ``is_holiday`` is always false
    because no holiday calendar is configured.
    """
    d = F.col(date_col)
    return [
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.dayname(d).alias("day_name"),
        F.monthname(d).alias("month_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]
