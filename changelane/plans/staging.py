"""Staging: raw change log to typed SCD2 version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions.time import text_to_long
from changelane.operators.history import (
    IS_ACTIVE,
    VALID_FROM,
    VALID_TO,
    dedup_replays,
    filter_versions,
    scd2_validity,
    superseded_rows,
)
from changelane.operators.mapping import ColumnSpec, cast_value, custom_expression
from changelane.operators.skew import DEFAULT_MAX_GROUP_ROWS, in_sample


def staging_model(
    raw: DataFrame,
    specs: Sequence[ColumnSpec],
    primary_key: str,
    filter_condition: Column | str | None = None,
    offset: str = "_offset",
    updated: str = "_updated_micros",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Turn any raw change log into typed version history.

    1. keep the latest row per queue offset (replays resolved); rows with
       equal offset and update time are copies of each other;
    2. order each entity's versions by update time, then offset, and give
       each a validity interval; NULL keys form one group;
    3. apply the optional filter on raw column names, after validity, so a
       dropped version still ends the one before it;
    4. return the mapped columns, renamed, cast and in order, then the three
       validity columns.

    Columns are cast before the shuffle, as typed rows are smaller than text.
    """
    place = [F.col(primary_key).alias("_stg_key"), text_to_long(updated).alias("_stg_u"), text_to_long(offset).alias("_stg_o")]
    places = raw.select(*place)
    # Replays share their offset, so removing them from a sample of offsets gives a sample of what is left.
    sample = places.where(F.col("_stg_o").isNotNull() & in_sample(F.col("_stg_o"), max_group_rows))
    sample = dedup_replays(sample, offset="_stg_o", updated="_stg_u")
    # The key and the update time travel once, and are cast afterwards.
    carried = {primary_key: "_stg_key"} | {updated: "_stg_u" for s in specs if s.target_type == "TIMESTAMP_NTZ" and s.raw_column == updated}
    late = {s: cast_value(F.col(carried[s.raw_column]), s.target_type) for s in specs if s.raw_column in carried and not (s.expression or "").strip()}
    blank = filter_condition is None or (isinstance(filter_condition, str) and not filter_condition.strip())
    condition = F.expr(filter_condition) if isinstance(filter_condition, str) and not blank else filter_condition
    kept = [] if blank else [condition.alias("_stg_kept")]
    typed = raw.select(*place, *kept, *[custom_expression(s) for s in specs if s not in late])
    d = scd2_validity(
        typed, "_stg_key", "_stg_u", "_stg_o", max_group_rows=max_group_rows, sample=sample,
        superseded=superseded_rows(places, "_stg_key", "_stg_u", "_stg_o"),
    )
    d = filter_versions(d, None if blank else "_stg_kept")
    mapped = [late.get(s, F.col(s.target_column)).alias(s.target_column) for s in specs]
    return d.select(*mapped, VALID_FROM, VALID_TO, IS_ACTIVE)
