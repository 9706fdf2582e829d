"""Column expressions used across the library; all built-in Spark functions."""

from changelane.functions.calendar import calendar_columns
from changelane.functions.text import has_text, normalize_status, to_boolean
from changelane.functions.time import (
    OPEN_END_MICROS,
    epoch_ntz,
    floor_units,
    hours_between,
    micros_to_date,
    micros_to_timestamp,
    minutes_between,
    month_start,
    text_to_long,
    text_to_number,
    timestamp_to_micros,
)

__all__ = [
    "OPEN_END_MICROS",
    "calendar_columns",
    "epoch_ntz",
    "floor_units",
    "has_text",
    "hours_between",
    "micros_to_date",
    "micros_to_timestamp",
    "minutes_between",
    "month_start",
    "normalize_status",
    "text_to_long",
    "text_to_number",
    "timestamp_to_micros",
    "to_boolean",
]
