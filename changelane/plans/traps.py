"""Funnel time traps: named durations between interview lifecycle events.

A ``within_interview`` trap measures hours between two statuses of one
interview.  A ``between_interviews`` trap measures hours from a status of one
interview type to the creation of the same candidate's next interview of
another type.  Traps are configuration; any number of each kind may be set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelane.functions.time import hours_between, micros_to_timestamp, timestamp_to_micros
from changelane.operators.pivot import status_pivot
from changelane.operators.skew import DEFAULT_MAX_GROUP_ROWS
from changelane.operators.temporal import next_event

WITHIN = "within_interview"
BETWEEN = "between_interviews"

TRAP_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.StringType()),
        T.StructField("interview_time_trap_name", T.StringType()),
        T.StructField("trap_duration", T.DoubleType()),
        T.StructField("trap_start_datetime", T.TimestampNTZType()),
        T.StructField("trap_end_datetime", T.TimestampNTZType()),
        T.StructField("trap_start_interview_id", T.StringType()),
    ]
)

GROUP_KEYS = ("id", "candidate_id", "type")


@dataclass(frozen=True)
class TimeTrap:
    name: str
    trap_type: str
    start_status: str
    end_status: str | None = None
    start_interview_type: str | None = None
    end_interview_type: str | None = None

    def __post_init__(self):
        if self.trap_type not in (WITHIN, BETWEEN):
            raise ValueError(f"unknown trap type {self.trap_type!r} for trap {self.name!r}")
        if self.trap_type == WITHIN and not self.end_status:
            raise ValueError(f"within-interview trap {self.name!r} needs an end status")
        if self.trap_type == BETWEEN and not (self.start_interview_type and self.end_interview_type):
            raise ValueError(f"between-interviews trap {self.name!r} needs both interview types")


def traps_from_table(df: DataFrame) -> list[TimeTrap]:
    """Read trap definitions from a configuration table (a handful of rows)."""
    rows = df.select(
        "trap_name",
        "trap_type",
        "start_status",
        "end_status",
        "start_interview_type",
        "end_interview_type",
    ).collect()
    return [TimeTrap(*r) for r in sorted(rows, key=lambda r: r[0])]


def status_column(status: str) -> str:
    return f"{status.lower()}_at"


# Interview lifecycle order; pivot columns follow it, other statuses come after by name.
LIFECYCLE_ORDER = ["DRAFT", "REQUESTED", "SCHEDULED", "IN_PROGRESS", "PENDING_FEEDBACK", "COMPLETED", "CANCELLED"]


def trap_statuses(traps: Sequence[TimeTrap]) -> list[str]:
    """Distinct statuses the traps name, in lifecycle order."""
    seen = {s for t in traps for s in (t.start_status, t.end_status) if s is not None}
    rank = {s: i for i, s in enumerate(LIFECYCLE_ORDER)}
    return sorted(seen, key=lambda s: (rank.get(s, len(rank)), s))


def trap_status_pivot(history: DataFrame, traps: Sequence[TimeTrap]) -> DataFrame:
    """Per (id, candidate_id, type): least created_at and last time per trap status."""
    statuses = {s: status_column(s) for s in trap_statuses(traps)}
    return status_pivot(
        history, list(GROUP_KEYS), "status", "updated_at", statuses, created_col="created_at"
    )


def empty_trap_relation(spark: SparkSession) -> DataFrame:
    """The trap table with no traps configured: six typed columns, no rows."""
    return spark.createDataFrame([], TRAP_SCHEMA)


def within_interview_traps(pivot: DataFrame, traps: Sequence[TimeTrap]) -> DataFrame:
    """All within-interview traps in one pass over the pivot.

    Each pivot row emits one row per trap whose start and end times are both
    set; negative durations are kept.
    """
    items = []
    for t in traps:
        s, e = F.col(status_column(t.start_status)), F.col(status_column(t.end_status))
        items.append(
            F.when(
                s.isNotNull() & e.isNotNull(),
                F.struct(
                    F.lit(t.name).alias("interview_time_trap_name"),
                    hours_between(s, e).alias("trap_duration"),
                    s.alias("trap_start_datetime"),
                    e.alias("trap_end_datetime"),
                ),
            )
        )
    exploded = pivot.select(
        "candidate_id",
        F.col("id").alias("trap_start_interview_id"),
        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_t"),
    )
    return exploded.select(
        "candidate_id",
        "_t.interview_time_trap_name",
        "_t.trap_duration",
        "_t.trap_start_datetime",
        "_t.trap_end_datetime",
        "trap_start_interview_id",
    )


def between_interviews_trap(
    pivot: DataFrame, trap: TimeTrap, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """Hours from a start-type group's status to the creation of the same
    candidate's next end-type group, created strictly later.

    Unmatched starts give no row; one end may close several starts; no time
    limit.  An interview id that starts several groups (its type or candidate
    changed) keeps one row, the one with the smallest candidate id.
    """
    start_col = status_column(trap.start_status)
    starts = pivot.where(
        (F.col("type") == F.lit(trap.start_interview_type)) & F.col(start_col).isNotNull()
    ).select(
        "id",
        "candidate_id",
        F.col(start_col).alias("_start_ts"),
        timestamp_to_micros(start_col).alias("_start_us"),
    )
    ends = pivot.where(F.col("type") == F.lit(trap.end_interview_type)).select(
        "candidate_id", timestamp_to_micros("created_at").alias("_end_us")
    )
    matched = next_event(
        starts, ends, "candidate_id", "_start_us", "_end_us", max_group_rows=max_group_rows
    )
    end_ts = micros_to_timestamp(F.col("_next_at"))
    rows = matched.select(
        "id",
        "candidate_id",
        F.lit(trap.name).alias("interview_time_trap_name"),
        hours_between(F.col("_start_ts"), end_ts).alias("trap_duration"),
        F.col("_start_ts").alias("trap_start_datetime"),
        end_ts.alias("trap_end_datetime"),
    )
    w = Window.partitionBy("id").orderBy(
        F.col("candidate_id").asc_nulls_last(), F.col("trap_start_datetime").asc()
    )
    one = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return one.select(
        "candidate_id",
        "interview_time_trap_name",
        "trap_duration",
        "trap_start_datetime",
        "trap_end_datetime",
        F.col("id").alias("trap_start_interview_id"),
    )


def interview_time_trap(
    spark: SparkSession,
    history: DataFrame,
    traps: Sequence[TimeTrap],
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """All configured traps stacked in one long table, duplicates kept."""
    if not traps:
        return empty_trap_relation(spark)
    pivot = trap_status_pivot(history, traps)
    parts = []
    within = [t for t in traps if t.trap_type == WITHIN]
    if within:
        parts.append(within_interview_traps(pivot, within))
    for t in traps:
        if t.trap_type == BETWEEN:
            parts.append(between_interviews_trap(pivot, t, max_group_rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in TRAP_SCHEMA.fields])
