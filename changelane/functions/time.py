"""Epoch-microsecond conversions and boundary-counting durations.

Times in the change logs are UTC epoch microseconds.  They become zoneless
timestamps (TIMESTAMP_NTZ) by adding microseconds to the zoneless epoch, which
never depends on the session time zone.  Durations count unit boundaries
crossed: 10:00:59 to 10:01:00 is one minute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound of an open validity interval, 2272-11-25 02:23:59 as epoch micros.
OPEN_END_MICROS = 9558613439000000

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zoneless timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def text_to_long(c: Column | str) -> Column:
    """Integer text (offsets, epoch micros) to BIGINT; blank or bad text gives NULL."""
    return _col(c).try_cast("bigint")


def text_to_number(c: Column | str) -> Column:
    """A NUMBER column: text rounded through DECIMAL(38,0) to BIGINT; blank gives NULL."""
    return F.nullif(F.trim(_col(c)), F.lit("")).try_cast("decimal(38,0)").try_cast("bigint")


def micros_to_timestamp(c: Column | str) -> Column:
    """Epoch microseconds (number or integer text) to a zoneless timestamp."""
    return F.timestamp_add("MICROSECOND", text_to_long(c), epoch_ntz())


def timestamp_to_micros(c: Column | str) -> Column:
    """Zoneless timestamp back to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(c))


def floor_units(micros: Column, unit: int) -> Column:
    """Floor division of epoch micros by a unit, correct for negative values."""
    unit_col = F.lit(unit).cast("bigint")
    return F.call_function("div", micros - F.pmod(micros, unit_col), unit_col)


def micros_to_date(c: Column | str) -> Column:
    """UTC calendar date of epoch micros; NULL stays NULL."""
    days = floor_units(text_to_long(c), MICROS_PER_DAY)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end; negative when end is earlier."""
    s = floor_units(timestamp_to_micros(start), MICROS_PER_MINUTE)
    e = floor_units(timestamp_to_micros(end), MICROS_PER_MINUTE)
    return (e - s).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from start to end, divided by 3600, as a double."""
    s = floor_units(timestamp_to_micros(start), MICROS_PER_SECOND)
    e = floor_units(timestamp_to_micros(end), MICROS_PER_SECOND)
    return (e - s).cast("double") / F.lit(3600.0)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or zoneless timestamp, as a DATE."""
    return F.trunc(_col(c).cast("date"), "month")
