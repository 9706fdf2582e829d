"""Joins over time: point-in-time dimension lookups and forward as-of matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelane.operators.skew import DEFAULT_MAX_GROUP_ROWS, NEXT, SEGMENT, cuts, in_sample, in_segments


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    at: str,
    valid_from: str,
    valid_to: str,
    dim_columns: dict[str, str],
) -> DataFrame:
    """Left join each fact row to the dimension version valid at ``at``.

    A version matches when its key equals the fact's and
    ``valid_from <= at < valid_to``; a version starting exactly at ``at``
    matches, one ending then does not.  With no match (NULL or unknown key,
    a time before the first version) the dimension columns are NULL and the
    fact row stays.  Versions of one key do not overlap, so the row count is
    unchanged.  ``dim_columns`` maps dimension columns to output names.

    The key equality drives a hash or sort-merge join with the range as a
    residual test; adaptive execution broadcasts the dimension when its
    measured size allows and splits skewed fact keys.
    """
    d = dim.select(
        F.col(dim_key).alias("_pit_key"),
        F.col(valid_from).alias("_pit_from"),
        F.col(valid_to).alias("_pit_to"),
        *[F.col(src).alias(dst) for src, dst in dim_columns.items()],
    ).where(F.col("_pit_key").isNotNull())
    cond = (
        (fact[fact_key] == d["_pit_key"])
        & (d["_pit_from"] <= fact[at])
        & (fact[at] < d["_pit_to"])
    )
    return fact.join(d, cond, "left").drop("_pit_key", "_pit_from", "_pit_to")


def next_event(
    starts: DataFrame,
    ends: DataFrame,
    by: str,
    start_at: str,
    end_at: str,
    end_payload: Sequence[str] = (),
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """For each start, the earliest end of the same ``by`` key strictly later.

    ``start_at`` and ``end_at`` are BIGINT (e.g. epoch micros).  Ends are
    ordered by ``(end_at, *end_payload)``; the first one after the start
    wins, so payload columns break ties.  Output: every start column plus
    ``_next_at`` and ``_next_<payload>``; starts without a later end are
    dropped.  One end may serve several starts.  NULL keys and times match
    nothing.

    Starts and ends are stacked and sorted per key, newest first, with a start
    placed before ends of the same time; the last end seen before a start is
    its match.  This is one sort per key instead of a join that pairs every
    start with every later end.  Keys with many ends are split into segments
    that each begin with an end, which serves all starts before it that have no
    later end in their own segment.  Starts between two ends stay together.
    """
    payload = [F.col(c).alias(f"p{i}") for i, c in enumerate(end_payload)]
    start = F.struct(*[F.col(c) for c in starts.columns])
    end = F.struct(F.col(end_at).alias("t"), F.lit(0).alias("is_start"), *payload)
    none = lambda df, value: F.lit(None).cast(df.select(value).schema[0].dataType)
    s = starts.where(F.col(by).isNotNull() & F.col(start_at).isNotNull()).select(
        F.col(by).alias("_ne_key"), F.col(start_at).alias("_ne_t"), start.alias("_ne_start"), none(ends, end).alias("_ne_end")
    )
    e = ends.where(F.col(by).isNotNull() & F.col(end_at).isNotNull()).select(
        F.col(by).alias("_ne_key"), F.col(end_at).alias("_ne_t"), none(starts, start).alias("_ne_start"), end.alias("_ne_end")
    )
    # A start stands behind all ends of its time, as only later ones match.
    no_payload = [none(e, F.col(f"_ne_end.p{i}")).alias(f"p{i}") for i in range(len(payload))]
    place = F.coalesce("_ne_end", F.struct(F.col("_ne_t").alias("t"), F.lit(1).alias("is_start"), *no_payload))
    begins = cuts(e.where(in_sample(F.col("_ne_end"), max_group_rows)), "_ne_key", F.col("_ne_end"), max_group_rows)
    both = in_segments(s.unionByName(e).withColumn("_ne_place", place), begins, "_ne_key", F.col("_ne_place"))
    newest_first = Window.partitionBy("_ne_key", SEGMENT).orderBy(F.desc("_ne_place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    match = F.coalesce(F.last("_ne_end", ignorenulls=True).over(newest_first), NEXT)
    return both.withColumn("_m", match).where(F.col("_ne_start").isNotNull() & F.col("_m").isNotNull()).select(
        "_ne_start.*", F.col("_m.t").alias("_next_at"), *[F.col(f"_m.p{i}").alias(f"_next_{c}") for i, c in enumerate(end_payload)]
    )
