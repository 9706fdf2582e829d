"""Golden cases of the fact and a trap, and point-in-time edge cases."""

import datetime as dt

from changelane.functions.time import OPEN_END_MICROS
from changelane.plans import jobs, marts
from changelane.plans.traps import TimeTrap, interview_time_trap, TRAP_SCHEMA
from tests.conftest import data_dir

STG = (
    "offset long, id string, candidate_type string, candidate_id string, status string, "
    "interviewer_id string, location string, is_logged boolean, is_media_available boolean, "
    "run_type string, type string, media_status string, invite_answer_status string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, row_valid_from long, row_valid_to long, row_is_active int"
)
T = dt.datetime


def stg_rows(statuses):
    out = []
    for i, (status, at, active) in enumerate(statuses):
        out.append((i + 1, "i1", "Applicant", "c1", status, "e1", "room", True, False, "ONLINE", "Technical",
                    "NO_MEDIA", "ACCEPTED", T(2023, 1, 1, 9), at, 0, 0 if not active else OPEN_END_MICROS, active))
    return out


def dims(spark):
    dc = spark.createDataFrame(
        [(100, "c1", "s", "Available", "B2", "j", T(2020, 1, 1), T(2099, 12, 31))],
        "_offset long, id string, primary_skill_id string, staffing_status string, english_level string, "
        "job_function_id string, valid_from_datetime timestamp_ntz, valid_to_datetime timestamp_ntz",
    )
    de = spark.createDataFrame(
        [(200, "e1", T(2020, 1, 1), T(2099, 12, 31))],
        "_offset long, id string, valid_from_datetime timestamp_ntz, valid_to_datetime timestamp_ntz",
    )
    return dc, de


def test_fact_golden_case(spark):
    stg = spark.createDataFrame(stg_rows([
        ("SCHEDULED", T(2023, 1, 2, 10), 0), ("IN_PROGRESS", T(2023, 1, 2, 12), 0),
        ("PENDING_FEEDBACK", T(2023, 1, 2, 14), 1)]), STG)
    dc, de = dims(spark)
    rows = marts.fct_interview(stg, dc, de).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["interview_duration"] == 120 and r["feedback_delay"] is None
    assert r["candidate_offset"] == 100 and r["interviewer_offset"] == 200
    assert r["scheduled_datetime"] == T(2023, 1, 2, 10) and r["started_datetime"] == T(2023, 1, 2, 12)


def test_trap_golden_case(spark):
    stg = spark.createDataFrame(stg_rows([("SCHEDULED", T(2023, 1, 2, 10), 0), ("IN_PROGRESS", T(2023, 1, 2, 12), 1)]), STG)
    traps = [TimeTrap("scheduled_to_started", "within_interview", "SCHEDULED", "IN_PROGRESS")]
    rows = interview_time_trap(spark, stg, traps).collect()
    assert [(r["candidate_id"], r["interview_time_trap_name"], r["trap_duration"]) for r in rows] == [
        ("c1", "scheduled_to_started", 2.0)
    ]


def test_no_traps_gives_typed_empty_table(spark):
    stg = spark.createDataFrame([], STG)
    out = interview_time_trap(spark, stg, [])
    assert out.count() == 0 and out.schema == TRAP_SCHEMA


def test_unknown_trap_type_is_rejected():
    import pytest

    with pytest.raises(ValueError):
        TimeTrap("x", "sideways", "A", "B")


def test_point_in_time_boundaries(spark):
    from changelane.operators.temporal import point_in_time_join

    fact = spark.createDataFrame(
        [("f1", "c1", T(2024, 1, 1)), ("f2", "c1", T(2023, 1, 1)), ("f3", None, T(2024, 1, 1)), ("f4", "zz", T(2024, 1, 1))],
        "id string, k string, at timestamp_ntz",
    )
    dim = spark.createDataFrame(
        [(1, "c1", T(2023, 6, 1), T(2024, 1, 1)), (2, "c1", T(2024, 1, 1), T(2272, 11, 25))],
        "o long, k string, lo timestamp_ntz, hi timestamp_ntz",
    )
    got = {r["id"]: r["o"] for r in point_in_time_join(fact, dim, "k", "k", "at", "lo", "hi", {"o": "o"}).collect()}
    assert got == {"f1": 2, "f2": None, "f3": None, "f4": None}


def test_reports_of_few_columns_store_no_history(spark):
    """Their input is the raw logs alone, of which Spark reads and shuffles only what a report needs."""
    for report in (jobs.interviews_by_weekday, jobs.interview_funnel_by_month, jobs.candidate_funnel_summary, jobs.skill_subtree_interviews):
        assert all(data_dir("sf0.001") in f for f in report(spark, data_dir("sf0.001")).inputFiles())
