"""Replay removal and type-2 version history over raw change logs.

A change log holds one full row image per change.  ``dedup_replays`` keeps
the most recently updated row per queue offset; ``scd2_validity`` gives every
surviving version a validity interval ``[row_valid_from, row_valid_to)``
running from its own update time to the next version's, or to an open end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.functions.time import OPEN_END_MICROS, text_to_long
from changelane.operators.skew import DEFAULT_MAX_GROUP_ROWS, NEXT, SEGMENT, cuts, in_sample, in_segments

VALID_FROM = "row_valid_from"
VALID_TO = "row_valid_to"
IS_ACTIVE = "row_is_active"
SUPERSEDED = "_superseded"


def dedup_replays(
    df: DataFrame,
    offset: str = "_offset",
    updated: str = "_updated_micros",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per numeric offset: the one with the greatest numeric update time.

    This holds across entity keys: an offset replayed under another key keeps
    only its later-updated row.  Remaining ties are broken on ``tie_break``
    (default: every other column in schema order) so the result is
    deterministic.  Rows with a NULL offset are kept as they are.  The
    ``row_number() == 1`` form lets Spark cut each offset to one row before
    and after the shuffle.
    """
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in (offset, updated)]
    off = text_to_long(offset)
    order = [text_to_long(updated).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in tie_break
    ]
    # Rows without an offset are groups of their own.
    w = Window.partitionBy(off, F.when(off.isNull(), F.monotonically_increasing_id())).orderBy(*order)
    ranked = df.withColumn("_replay_rank", F.row_number().over(w))
    return ranked.where(F.col("_replay_rank") == 1).drop("_replay_rank")


def superseded_rows(df: DataFrame, key: str, updated: str, offset: str) -> DataFrame:
    """(key, updated, offset) of the rows that lose their offset to a later update, under whatever key.

    ``updated`` and ``offset`` are BIGINT columns; of equal updates the smallest
    key wins.  Only these three columns are shuffled.
    """
    w = Window.partitionBy(offset).orderBy(F.col(updated).desc_nulls_last(), F.col(key).asc_nulls_last())
    same = F.col(updated).eqNullSafe(F.first(updated).over(w)) & F.col(key).eqNullSafe(F.first(key).over(w))
    rows = df.select(key, updated, offset).where(F.col(offset).isNotNull())
    return rows.withColumn("_wins", same).where(~F.col("_wins")).drop("_wins")


def scd2_validity(
    df: DataFrame,
    key: str,
    updated: str,
    offset: str,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    sample: DataFrame | None = None,
    superseded: DataFrame | None = None,
) -> DataFrame:
    """Add ``row_valid_from``, ``row_valid_to`` and ``row_is_active``.

    ``updated`` and ``offset`` are BIGINT columns.  A key's versions are
    ordered by update time, then offset; each is valid from its update time
    to the next version's, the last one to ``OPEN_END_MICROS``.  Unchanged
    versions are not merged and tied update times give empty intervals.  NULL
    keys form one group.  Keys with many versions are split into segments (see
    ``changelane.operators.skew``); the last version of a segment takes the
    update time with which the next one begins.

    ``sample`` holds the rows of ``df`` whose offset is ``in_sample``, for
    callers that get these more cheaply than from ``df``.

    A log that still has its replays comes with its ``superseded_rows`` and
    with a ``sample`` that has none.  The superseded rows travel to the versions
    of their key, where they and all copies but one are left out, so that whole
    rows are shuffled once only.
    """
    cols = df.columns
    if superseded is not None:
        df = df.unionByName(superseded.withColumn(SUPERSEDED, F.lit(True)), allowMissingColumns=True)
    place = F.struct(F.col(updated).alias("at"), F.col(offset).alias("offset"))
    if sample is None:
        sample = df.where(F.col(offset).isNotNull() & in_sample(F.col(offset), max_group_rows))
    d = in_segments(df, cuts(sample, key, place, max_group_rows), key, place)
    order = [F.col(updated).asc(), F.col(offset).asc()]
    if superseded is not None:
        order.append(F.col(SUPERSEDED).asc_nulls_last())
    w = Window.partitionBy(key, SEGMENT).orderBy(*order)
    if superseded is not None:
        again = F.lag(offset).over(w).eqNullSafe(F.col(offset)) & F.lag(updated).over(w).eqNullSafe(F.col(updated))
        d = d.withColumn("_again", again & F.col(offset).isNotNull()).where(F.col(SUPERSEDED).isNull() & ~F.col("_again"))
    following = F.coalesce(F.lead(updated).over(w), F.col(NEXT)["at"])
    valid_to = F.coalesce(following, F.lit(OPEN_END_MICROS))
    return d.select(
        *[F.col(c) for c in cols],
        F.col(updated).alias(VALID_FROM),
        valid_to.alias(VALID_TO),
        (valid_to == F.lit(OPEN_END_MICROS)).cast("int").alias(IS_ACTIVE),
    )


def flag_active(df: DataFrame) -> DataFrame:
    """Recompute ``row_is_active`` from ``row_valid_to``: 1 at the open end, else 0."""
    return df.withColumn(IS_ACTIVE, (F.col(VALID_TO) == F.lit(OPEN_END_MICROS)).cast("int"))


def latest_versions(history: DataFrame) -> DataFrame:
    """The current version of every entity: rows whose ``row_is_active`` is 1."""
    return history.where(F.col(IS_ACTIVE) == 1)


def filter_versions(history: DataFrame, condition: Column | str | None) -> DataFrame:
    """Keep versions matching ``condition`` after validity is computed.

    Filtering after validity means a dropped version still ends the one
    before it.  A blank or missing condition keeps every row.
    """
    if condition is None or (isinstance(condition, str) and not condition.strip()):
        return history
    return history.where(F.expr(condition) if isinstance(condition, str) else condition)


def intervals_at(history: DataFrame, at: Column, valid_from: str, valid_to: str) -> DataFrame:
    """Versions valid at a moment: ``valid_from <= at < valid_to``."""
    return history.where((F.col(valid_from) <= at) & (at < F.col(valid_to)))
