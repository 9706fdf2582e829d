"""Dimensions and the interview fact, built from staged history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.functions.time import micros_to_timestamp, minutes_between
from changelane.operators.history import latest_versions
from changelane.operators.pivot import status_pivot
from changelane.operators.temporal import point_in_time_join

# Interview status -> milestone name; the last time in a status wins.
MILESTONES = {
    "REQUESTED": "requested",
    "SCHEDULED": "scheduled",
    "IN_PROGRESS": "started",
    "PENDING_FEEDBACK": "feedback_provided",
    "COMPLETED": "finished",
    "CANCELLED": "cancelled",
}


def versioned_dimension(stg: DataFrame, columns: list[str]) -> DataFrame:
    """Every staged version keyed by offset, with timestamp validity bounds."""
    return stg.select(
        F.col("offset").alias("_offset"),
        *columns,
        micros_to_timestamp(F.col("row_valid_from")).alias("valid_from_datetime"),
        micros_to_timestamp(F.col("row_valid_to")).alias("valid_to_datetime"),
    )


CANDIDATE_COLUMNS = ["id", "primary_skill_id", "staffing_status", "english_level", "job_function_id"]
EMPLOYEE_COLUMNS = [
    "id",
    "job_function_id",
    "primary_skill_id",
    "production_category",
    "employment_status",
    "org_category",
    "org_category_type",
    "work_start_date",
    "work_end_date",
    "is_active",
]
JOB_FUNCTION_COLUMNS = [
    "id",
    "base_name",
    "category",
    "is_active",
    "level",
    "track",
    "seniority_level",
    "seniority_index",
]
SKILL_COLUMNS = ["id", "is_active", "type", "name", "url", "parent_id"]


def dim_candidate(stg_candidate: DataFrame) -> DataFrame:
    return versioned_dimension(stg_candidate, CANDIDATE_COLUMNS)


def dim_employee(stg_employee: DataFrame) -> DataFrame:
    return versioned_dimension(stg_employee, EMPLOYEE_COLUMNS)


def dim_job_function(stg_job_function: DataFrame) -> DataFrame:
    """Current job functions, whatever their ``is_active`` value."""
    return latest_versions(stg_job_function).select(*JOB_FUNCTION_COLUMNS)


def dim_primary_skill(stg_skill: DataFrame) -> DataFrame:
    """All current skills; no filter on ``is_primary`` or ``is_active``."""
    return latest_versions(stg_skill).select(*SKILL_COLUMNS)


def milestone_pivot(stg_interview: DataFrame) -> DataFrame:
    """Per interview id: least created_at and the last time in each milestone status."""
    return status_pivot(
        stg_interview,
        ["id"],
        "status",
        "updated_at",
        {s: f"{m}_at" for s, m in MILESTONES.items()},
        created_col="created_at",
    )


def interview_creation(stg_interview: DataFrame) -> DataFrame:
    """Current interview rows with ``created_datetime``, the least created_at of the id."""
    created = stg_interview.groupBy("id").agg(F.min("created_at").alias("created_datetime"))
    return latest_versions(stg_interview).join(created, on="id", how="left")


def fct_interview(stg_interview: DataFrame, dim_cand: DataFrame, dim_emp: DataFrame) -> DataFrame:
    """One row per current interview: latest attributes, milestone times,
    durations in minutes and the candidate and interviewer versions valid at
    creation.

    ``interview_duration`` runs from started to feedback provided and
    ``feedback_delay`` from feedback provided to finished; negatives are kept.
    A NULL id matches no versions, so its milestone columns stay NULL.
    """
    pivot = milestone_pivot(stg_interview).withColumnRenamed("created_at", "created_datetime")
    current = latest_versions(stg_interview)
    f = current.join(pivot, on="id", how="left")
    f = point_in_time_join(
        f, dim_cand, "candidate_id", "id", "created_datetime",
        "valid_from_datetime", "valid_to_datetime", {"_offset": "candidate_offset"},
    )
    f = point_in_time_join(
        f, dim_emp, "interviewer_id", "id", "created_datetime",
        "valid_from_datetime", "valid_to_datetime", {"_offset": "interviewer_offset"},
    )
    return f.select(
        "id",
        "candidate_type",
        "candidate_offset",
        "status",
        "interviewer_offset",
        "location",
        "is_logged",
        "is_media_available",
        "run_type",
        "type",
        "media_status",
        "invite_answer_status",
        F.col("created_datetime").cast("date").alias("created_date"),
        "created_datetime",
        F.col("requested_at").alias("requested_datetime"),
        F.col("scheduled_at").alias("scheduled_datetime"),
        F.col("started_at").alias("started_datetime"),
        F.col("finished_at").alias("finished_datetime"),
        F.col("feedback_provided_at").alias("feedback_provided_datetime"),
        F.col("cancelled_at").alias("cancelled_datetime"),
        minutes_between("started_at", "feedback_provided_at").alias("interview_duration"),
        minutes_between("feedback_provided_at", "finished_at").alias("feedback_delay"),
    )
