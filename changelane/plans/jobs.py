"""Runnable jobs: each takes a SparkSession and the folder holding the raw
parquet tables, runs one model or report and returns its DataFrame.

Jobs that publish stored tables write them to a fresh folder under the
session's ``spark.checkpoint.dir`` and return the stored rows.  Reports that
read many columns of staged interviews several times use a stored pipeline
so the history is computed once and read back; the other reports return a
lazy DataFrame whose plan starts at the raw scans, so that only the columns
they need are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from changelane.plans import activity, reports, traps
from changelane.plans.pipeline import HiringPipeline
from changelane.sources.raw import RawTables
from changelane.sources.tables import Warehouse

# Moments used by the point-in-time reports.
CANDIDATE_SNAPSHOT_AT = dt.datetime(2024, 7, 1)
FRESHNESS_AS_OF = dt.datetime(2025, 6, 1)

# The single traps some reports measure on their own.
SCHEDULED_TO_STARTED = traps.TimeTrap("scheduled_to_started", traps.WITHIN, "SCHEDULED", "IN_PROGRESS")
GENERAL_DONE_TO_TECHNICAL = traps.TimeTrap(
    "GI_completed_to_TI_created", traps.BETWEEN, "COMPLETED", None, "General", "Technical"
)


def lazy_pipeline(spark: SparkSession, source_dir: str) -> HiringPipeline:
    return HiringPipeline(RawTables(spark, source_dir))


def stored_pipeline(spark: SparkSession, source_dir: str, store_staging: bool = False) -> HiringPipeline:
    return HiringPipeline(RawTables(spark, source_dir), Warehouse(spark), store_staging=store_staging)


def raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


# ---------------------------------------------------------------- staging and marts
def stg_candidate(spark, source_dir):
    return stored_pipeline(spark, source_dir).stg_candidate()


def stg_employee(spark, source_dir):
    return stored_pipeline(spark, source_dir).stg_employee()


def stg_interview(spark, source_dir):
    return stored_pipeline(spark, source_dir).stg_interview()


def stg_skill(spark, source_dir):
    return stored_pipeline(spark, source_dir).stg_skill()


def stg_job_function(spark, source_dir):
    return stored_pipeline(spark, source_dir).stg_job_function()


def latest_stg_candidate(spark, source_dir):
    return stored_pipeline(spark, source_dir).latest("stg_candidate")


def latest_stg_employee(spark, source_dir):
    return stored_pipeline(spark, source_dir).latest("stg_employee")


def latest_stg_interview(spark, source_dir):
    return stored_pipeline(spark, source_dir).latest("stg_interview")


def latest_stg_skill(spark, source_dir):
    return stored_pipeline(spark, source_dir).latest("stg_skill")


def latest_stg_job_function(spark, source_dir):
    return stored_pipeline(spark, source_dir).latest("stg_job_function")


def dim_candidate(spark, source_dir):
    return stored_pipeline(spark, source_dir).dim_candidate()


def dim_employee(spark, source_dir):
    return stored_pipeline(spark, source_dir).dim_employee()


def dim_job_function(spark, source_dir):
    return stored_pipeline(spark, source_dir).dim_job_function()


def dim_primary_skill(spark, source_dir):
    return stored_pipeline(spark, source_dir).dim_primary_skill()


def fct_interview(spark, source_dir):
    return stored_pipeline(spark, source_dir).fct_interview()


def interview_time_trap(spark, source_dir):
    return stored_pipeline(spark, source_dir).interview_time_trap()


def build_hiring_marts(spark, source_dir):
    return stored_pipeline(spark, source_dir, store_staging=True).build_all()


# ---------------------------------------------------------------- operators on their own
def dedup_replays(spark, source_dir):
    return reports.raw_dedup_interviews(raw(spark, source_dir))


def scd2_validity(spark, source_dir):
    return reports.employee_validity(raw(spark, source_dir))


def apply_column_mapping(spark, source_dir):
    return reports.mapped_job_functions(raw(spark, source_dir))


def filter_versions(spark, source_dir):
    return reports.available_candidate_versions(lazy_pipeline(spark, source_dir))


def milestone_pivot(spark, source_dir):
    return lazy_pipeline(spark, source_dir).milestone_pivot()


def trap_status_pivot(spark, source_dir):
    p = lazy_pipeline(spark, source_dir)
    return traps.trap_status_pivot(p.stg_interview(), p.time_traps)


def within_interview_trap(spark, source_dir):
    p = lazy_pipeline(spark, source_dir)
    return p.interview_time_trap([SCHEDULED_TO_STARTED])


def between_interviews_trap(spark, source_dir):
    p = lazy_pipeline(spark, source_dir)
    return p.interview_time_trap([GENERAL_DONE_TO_TECHNICAL])


def candidate_as_of_interview(spark, source_dir):
    return reports.candidate_as_of_interview(lazy_pipeline(spark, source_dir))


def interviewer_as_of_interview(spark, source_dir):
    return reports.interviewer_as_of_interview(lazy_pipeline(spark, source_dir))


def next_interview_per_candidate(spark, source_dir):
    return reports.next_interview_per_candidate(lazy_pipeline(spark, source_dir))


def first_interview_per_candidate(spark, source_dir):
    return reports.first_interview_per_candidate(lazy_pipeline(spark, source_dir))


def normalize_status_values(spark, source_dir):
    return reports.normalize_status_values(raw(spark, source_dir))


# ---------------------------------------------------------------- reports
def candidate_state_as_of(spark, source_dir):
    return reports.candidate_state_as_of(lazy_pipeline(spark, source_dir), CANDIDATE_SNAPSHOT_AT)


def employee_headcount_by_month(spark, source_dir):
    return reports.employee_headcount_by_month(lazy_pipeline(spark, source_dir))


def interview_funnel_by_month(spark, source_dir):
    return reports.interview_funnel_by_month(lazy_pipeline(spark, source_dir))


def interviewer_workload_by_month(spark, source_dir):
    return reports.interviewer_workload_by_month(stored_pipeline(spark, source_dir))


def candidate_funnel_summary(spark, source_dir):
    return reports.candidate_funnel_summary(lazy_pipeline(spark, source_dir))


def replay_audit(spark, source_dir):
    return reports.replay_audit(raw(spark, source_dir))


def late_change_report(spark, source_dir):
    return reports.late_change_report(lazy_pipeline(spark, source_dir))


def status_order_violations(spark, source_dir):
    return reports.status_order_violations(lazy_pipeline(spark, source_dir))


def trap_duration_stats(spark, source_dir):
    return reports.trap_duration_stats(stored_pipeline(spark, source_dir))


def candidate_change_log(spark, source_dir):
    return reports.candidate_change_log(lazy_pipeline(spark, source_dir))


def interviews_by_english_level(spark, source_dir):
    return reports.interviews_by_english_level(stored_pipeline(spark, source_dir))


def interviews_by_weekday(spark, source_dir):
    return reports.interviews_by_weekday(lazy_pipeline(spark, source_dir))


def approx_distinct_candidates_by_month(spark, source_dir):
    return reports.approx_distinct_candidates_by_month(lazy_pipeline(spark, source_dir))


def approx_trap_duration_quantiles(spark, source_dir):
    return reports.approx_trap_duration_quantiles(stored_pipeline(spark, source_dir))


def approx_top_interviewers(spark, source_dir):
    return reports.approx_top_interviewers(lazy_pipeline(spark, source_dir))


def skill_root_rollup(spark, source_dir):
    return reports.skill_root_rollup(lazy_pipeline(spark, source_dir))


def skill_subtree_candidates(spark, source_dir):
    return reports.skill_subtree_candidates(lazy_pipeline(spark, source_dir))


# ---------------------------------------------------------------- checks
def check_interview_durations(spark, source_dir):
    return reports.check_interview_durations(lazy_pipeline(spark, source_dir))


def check_dirty_statuses(spark, source_dir):
    return reports.check_dirty_statuses(lazy_pipeline(spark, source_dir))


def check_status_pattern(spark, source_dir):
    return reports.check_status_pattern(raw(spark, source_dir))


def check_work_dates(spark, source_dir):
    return reports.check_work_dates(lazy_pipeline(spark, source_dir))


def check_null_keys(spark, source_dir):
    return reports.check_null_keys(raw(spark, source_dir))


def check_duplicate_offsets(spark, source_dir):
    return reports.check_duplicate_offsets(raw(spark, source_dir))


def check_accepted_run_type(spark, source_dir):
    return reports.check_accepted_run_type(lazy_pipeline(spark, source_dir))


def check_orphan_interview_refs(spark, source_dir):
    return reports.check_orphan_interview_refs(raw(spark, source_dir))


def check_job_function_ranges(spark, source_dir):
    return reports.check_job_function_ranges(lazy_pipeline(spark, source_dir))


def quality_report(spark, source_dir):
    """Evaluate every rule over stored models (each model is built once)."""
    p = stored_pipeline(spark, source_dir, store_staging=True)
    return p.warehouse.write_table(reports.quality_report(p), "quality_report")


def max_loaded_at(spark, source_dir):
    return reports.max_loaded_at(raw(spark, source_dir))


def source_freshness(spark, source_dir):
    return reports.source_freshness(raw(spark, source_dir), FRESHNESS_AS_OF)


def validate_column_mapping(spark, source_dir):
    return reports.validate_column_mapping(raw(spark, source_dir).table("column_mapping"))


# ---------------------------------------------------------------- activity
def dim_date(spark, source_dir):
    """The stored calendar with the interviews created per day and week."""
    return activity.calendar_activity(stored_pipeline(spark, source_dir))


def interview_cycle_time_by_type(spark, source_dir):
    return activity.interview_cycle_time_by_type(lazy_pipeline(spark, source_dir))


def skill_subtree_interviews(spark, source_dir):
    return activity.skill_subtree_interviews(lazy_pipeline(spark, source_dir))


def interview_report_table(spark, source_dir):
    """The wide interview report, replaced on each run."""
    p = stored_pipeline(spark, source_dir)
    return p.warehouse.write_table(activity.interview_report_table(p), "interview_report_table")


def interview_backlog_by_day(spark, source_dir):
    return activity.interview_backlog_by_day(stored_pipeline(spark, source_dir))
