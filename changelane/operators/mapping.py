"""Declarative column mapping: rename, cast and order raw text columns.

A mapping is a small seed table with one row per raw column: the raw table
and column, the target name, a target type and its position.  A non-blank
``custom_expression`` (Spark SQL over raw columns) replaces the cast.  The
mapping is configuration, a few dozen rows, so it is read once on the driver
and turned into one ``select`` of column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions.text import to_boolean
from changelane.functions.time import micros_to_date, micros_to_timestamp, text_to_number

# Target type names a mapping may declare.
KNOWN_TYPES = ("VARCHAR", "NUMBER", "BOOLEAN", "TIMESTAMP_NTZ", "DATE")


@dataclass(frozen=True)
class ColumnSpec:
    raw_column: str
    target_column: str
    target_type: str
    order: int
    expression: str | None = None


def cast_value(c: Column, target_type: str) -> Column:
    """Cast raw text to a declared type; an unknown type name keeps text."""
    t = (target_type or "").upper()
    if t == "NUMBER":
        return text_to_number(c)
    if t == "BOOLEAN":
        return to_boolean(c)
    if t == "TIMESTAMP_NTZ":
        return micros_to_timestamp(c)
    if t == "DATE":
        return micros_to_date(c)
    return c.cast("string")


def custom_expression(spec: ColumnSpec) -> Column:
    """The spec's column: its SQL expression when set, else the typed cast."""
    if spec.expression is not None and spec.expression.strip():
        return F.expr(spec.expression).alias(spec.target_column)
    return cast_value(F.col(spec.raw_column), spec.target_type).alias(spec.target_column)


def mapping_specs(mapping: DataFrame, raw_table: str) -> list[ColumnSpec]:
    """Read one table's mapping rows, in target order, as specs on the driver."""
    rows = (
        mapping.where(F.col("raw_table_name") == raw_table)
        .select(
            "raw_column_name",
            "target_column_name",
            "target_data_type",
            "target_order_num",
            "custom_expression",
        )
        .distinct()
        .collect()
    )
    specs = [
        ColumnSpec(r[0], r[1], r[2], int(r[3]), r[4])
        for r in rows
    ]
    return sorted(specs, key=lambda s: (s.order, s.target_column))


def apply_column_mapping(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Select, rename and cast the mapped columns in order; others are dropped."""
    return df.select(*[custom_expression(s) for s in specs])


def target_column_for(specs: Sequence[ColumnSpec], raw_column: str) -> str:
    for s in specs:
        if s.raw_column == raw_column:
            return s.target_column
    raise KeyError(f"raw column {raw_column!r} is not mapped")
