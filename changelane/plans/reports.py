"""Reports over the hiring models: funnels, workloads, audits and checks.

Each function takes a ``HiringPipeline`` (or raw tables) and returns a lazy
DataFrame; nothing is collected.  Grouped counts rely on Spark's partial
aggregation, so a heavily skewed key (one candidate with a tenth of all
interviews) is combined on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelane.functions.text import normalize_status
from changelane.functions.time import (
    hours_between,
    micros_to_timestamp,
    month_start,
    text_to_long,
    timestamp_to_micros,
)
from changelane.operators import quality
from changelane.operators.history import dedup_replays, scd2_validity
from changelane.operators.mapping import apply_column_mapping, mapping_specs
from changelane.operators.skew import DEFAULT_MAX_GROUP_ROWS
from changelane.operators.taxonomy import root_rollup, walk_ancestors
from changelane.operators.temporal import next_event, point_in_time_join
from changelane.plans.activity import subtree_counts
from changelane.plans.marts import MILESTONES
from changelane.plans.pipeline import HiringPipeline
from changelane.sources.raw import CHANGE_LOG_KEYS, RawTables

# ---------------------------------------------------------------- building blocks


def raw_dedup_interviews(raw: RawTables) -> DataFrame:
    """The raw interview log without replays: one row per offset, all text."""
    return dedup_replays(raw.table("interviews"))


def employee_validity(raw: RawTables, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Validity intervals of the deduplicated employee log, no filter, NULL ids kept."""
    d = dedup_replays(raw.table("employees"))
    d = d.select(
        text_to_long("_offset").alias("_offset"),
        "employee_id",
        text_to_long("_updated_micros").alias("_u"),
    )
    v = scd2_validity(d, "employee_id", "_u", "_offset", max_group_rows)
    return v.select("_offset", "employee_id", "row_valid_from", "row_valid_to", "row_is_active")


def mapped_job_functions(raw: RawTables) -> DataFrame:
    """Raw job function rows renamed, cast and ordered by the mapping; no history."""
    specs = mapping_specs(raw.table("column_mapping"), "job_functions")
    return apply_column_mapping(raw.table("job_functions"), specs)


def available_candidate_versions(p: HiringPipeline) -> DataFrame:
    """Candidate versions whose staffing status is exactly 'Available', with
    intervals computed over every version before the filter."""
    from changelane.operators.history import filter_versions

    stg = p.stg_candidate()
    kept = filter_versions(stg, F.col("staffing_status") == F.lit("Available"))
    return kept.select("offset", "id", "staffing_status", "row_valid_from", "row_valid_to", "row_is_active")


def candidate_as_of_interview(p: HiringPipeline) -> DataFrame:
    """Each current interview with the candidate version valid at its creation."""
    cur = p.interview_creation()
    j = point_in_time_join(
        cur, p.dim_candidate(), "candidate_id", "id", "created_datetime",
        "valid_from_datetime", "valid_to_datetime",
        {"_offset": "candidate_offset", "staffing_status": "staffing_status", "english_level": "english_level"},
    )
    return j.select("id", "candidate_id", "created_datetime", "candidate_offset", "staffing_status", "english_level")


def interviewer_as_of_interview(p: HiringPipeline) -> DataFrame:
    """Each current interview with the interviewer's employee version valid at creation."""
    cur = p.interview_creation()
    j = point_in_time_join(
        cur, p.dim_employee(), "interviewer_id", "id", "created_datetime",
        "valid_from_datetime", "valid_to_datetime",
        {"_offset": "interviewer_offset", "org_category": "org_category", "job_function_id": "job_function_id"},
    )
    return j.select("id", "interviewer_id", "created_datetime", "interviewer_offset", "org_category", "job_function_id")


def next_interview_per_candidate(p: HiringPipeline) -> DataFrame:
    """For each current interview, the same candidate's next one created strictly
    later (ties to the smallest id) and the gap in hours."""
    cur = p.interview_creation().where(F.col("candidate_id").isNotNull()).select(
        "id", "candidate_id", "created_datetime", timestamp_to_micros("created_datetime").alias("_t")
    )
    ends = cur.select("candidate_id", "_t", F.col("id").alias("_end_id"))
    m = next_event(cur, ends, "candidate_id", "_t", "_t", ["_end_id"], max_group_rows=p.max_group_rows)
    return m.select(
        "id",
        "candidate_id",
        F.col("_next__end_id").alias("next_interview_id"),
        hours_between(F.col("created_datetime"), micros_to_timestamp(F.col("_next_at"))).alias("gap_hours"),
    )


def first_interview_per_candidate(p: HiringPipeline) -> DataFrame:
    """Per candidate: first interview by creation time (ties to the smallest id) and the count."""
    cur = p.interview_creation().where(F.col("candidate_id").isNotNull())
    g = cur.groupBy("candidate_id").agg(
        F.min(F.when(F.col("created_datetime").isNotNull(), F.struct("created_datetime", "id"))).alias("_first"),
        F.count_distinct("id").alias("interviews"),
    )
    return g.select(
        "candidate_id",
        F.col("_first.id").alias("first_interview_id"),
        F.col("_first.created_datetime").alias("first_created_datetime"),
        F.col("interviews").cast("bigint"),
    )


def normalize_status_values(raw: RawTables) -> DataFrame:
    """Each distinct raw status, its cleaned form and how many raw rows carry it."""
    return (
        raw.table("interviews")
        .groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("raw_status", normalize_status("raw_status").alias("normalized_status"), "row_count")
    )


def candidate_state_as_of(p: HiringPipeline, as_of: dt.datetime) -> DataFrame:
    """Every candidate's version valid at ``as_of`` (zoneless)."""
    at = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    d = p.dim_candidate()
    return d.where(
        F.col("id").isNotNull() & (F.col("valid_from_datetime") <= at) & (at < F.col("valid_to_datetime"))
    ).select("id", "_offset", "primary_skill_id", "staffing_status", "english_level", "job_function_id")


def employee_headcount_by_month(p: HiringPipeline, first_month: str = "2023-01-01", months: int = 24) -> DataFrame:
    """Active employees per organisation unit at 00:00 on the first of each month.

    Each employee version is expanded to the month starts it is valid at
    (at most ``months`` per version), so no version is paired with moments
    outside its interval.
    """
    lo_month = F.lit(first_month).cast("date")
    hi_month = F.add_months(lo_month, months - 1)
    d = p.dim_employee().where(F.col("is_active") == F.lit(True))
    vf, vt = F.col("valid_from_datetime"), F.col("valid_to_datetime")
    first_start = F.trunc(vf.cast("date"), "month")
    first = F.when(first_start.cast("timestamp_ntz") < vf, F.add_months(first_start, 1)).otherwise(first_start)
    last_start = F.trunc(vt.cast("date"), "month")
    last = F.when(last_start.cast("timestamp_ntz") < vt, last_start).otherwise(F.add_months(last_start, -1))
    lo = F.greatest(first, lo_month)
    hi = F.least(last, hi_month)
    months_col = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    e = d.select("id", "org_category", F.explode(months_col).alias("month_start"))
    return e.groupBy("month_start", "org_category").agg(F.count_distinct("id").cast("bigint").alias("headcount"))


def interview_funnel_by_month(p: HiringPipeline) -> DataFrame:
    """Per creation month and current type: interviews and how many reached each milestone."""
    f = p.fct_interview()
    return f.groupBy(month_start("created_date").alias("month_start"), "type").agg(
        F.count(F.lit(1)).alias("interviews"),
        *[F.count(f"{m}_datetime").alias(m) for m in MILESTONES.values()],
    )


def interviewer_workload_by_month(p: HiringPipeline) -> DataFrame:
    """Per creation month and interviewer unit (as recorded then): interviews and interviewers."""
    a = interviewer_as_of_interview(p)
    return a.groupBy(month_start("created_datetime").alias("month_start"), "org_category").agg(
        F.count(F.lit(1)).alias("interviews"),
        F.count_distinct("interviewer_id").cast("bigint").alias("interviewers"),
    )


def _fact_with_candidate(p: HiringPipeline) -> DataFrame:
    cur = p.latest("stg_interview").where(F.col("id").isNotNull()).select("id", "candidate_id")
    return p.fct_interview().where(F.col("id").isNotNull()).join(cur, "id")


def candidate_funnel_summary(p: HiringPipeline) -> DataFrame:
    """Per candidate: interviews, completed, cancelled and the span of creation times."""
    f = _fact_with_candidate(p).where(F.col("candidate_id").isNotNull())
    return f.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("interviews"),
        F.count("finished_datetime").alias("completed"),
        F.count("cancelled_datetime").alias("cancelled"),
        F.min("created_datetime").alias("first_created"),
        F.max("created_datetime").alias("last_created"),
    )


def replay_audit(raw: RawTables) -> DataFrame:
    """Per raw log: replayed offsets, offsets whose copies differ, offsets that moved
    to another entity, and surplus rows."""
    parts = []
    for table, key in CHANGE_LOG_KEYS.items():
        df = raw.table(table)
        image = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        per_offset = df.groupBy("_offset").agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(key).alias("_nk"),
            F.min(image).alias("_img_lo"),
            F.max(image).alias("_img_hi"),
            F.min(key).alias("_key_lo"),
            F.max(key).alias("_key_hi"),
        )
        moved = (F.col("_key_lo") != F.col("_key_hi")) | ((F.col("_nk") > 0) & (F.col("_nk") < F.col("_n")))
        parts.append(
            per_offset.agg(
                F.count_if(F.col("_n") > 1).alias("replayed_offsets"),
                F.count_if(F.col("_img_lo") != F.col("_img_hi")).alias("differing_offsets"),
                F.count_if(F.coalesce(moved, F.lit(False))).alias("moved_offsets"),
                (F.sum("_n") - F.count(F.lit(1))).alias("extra_rows"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("replayed_offsets", "differing_offsets", "moved_offsets", "extra_rows")],
    )


def late_change_report(p: HiringPipeline) -> DataFrame:
    """Interview versions with an older update time than some version of the same
    id with a smaller offset, and the newest such earlier time."""
    stg = p.stg_interview().where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    d = stg.select("offset", "id", "updated_at", F.max("updated_at").over(w).alias("newest_earlier_at"))
    return d.where(F.col("newest_earlier_at") > F.col("updated_at"))


LIFECYCLE = [
    ("REQUESTED", "requested_at"),
    ("SCHEDULED", "scheduled_at"),
    ("IN_PROGRESS", "started_at"),
    ("PENDING_FEEDBACK", "feedback_provided_at"),
    ("COMPLETED", "finished_at"),
]


def status_order_violations(p: HiringPipeline) -> DataFrame:
    """Per interview, every ordered pair of lifecycle stages whose times are reversed."""
    pv = p.milestone_pivot()
    pairs = []
    for i, (s1, c1) in enumerate(LIFECYCLE):
        for s2, c2 in LIFECYCLE[i + 1:]:
            pairs.append(
                F.when(
                    F.col(c1).isNotNull() & F.col(c2).isNotNull() & (F.col(c1) > F.col(c2)),
                    F.struct(
                        F.lit(s1).alias("earlier_status"),
                        F.lit(s2).alias("later_status"),
                        F.col(c1).alias("earlier_at"),
                        F.col(c2).alias("later_at"),
                    ),
                )
            )
    e = pv.select("id", F.explode(F.filter(F.array(*pairs), lambda x: x.isNotNull())).alias("_v"))
    return e.select("id", "_v.earlier_status", "_v.later_status", "_v.earlier_at", "_v.later_at")


def trap_duration_stats(p: HiringPipeline) -> DataFrame:
    """Per trap and month of its start: count, negatives, min, mean and max hours."""
    t = p.interview_time_trap()
    return t.groupBy(
        "interview_time_trap_name", month_start("trap_start_datetime").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("traps"),
        F.count_if(F.col("trap_duration") < 0).alias("negative"),
        F.min("trap_duration").alias("min_hours"),
        F.avg("trap_duration").alias("avg_hours"),
        F.max("trap_duration").alias("max_hours"),
    )


CANDIDATE_ATTRIBUTES = ["primary_skill_id", "staffing_status", "english_level", "job_function_id"]


def candidate_change_log(p: HiringPipeline) -> DataFrame:
    """For each candidate version with a predecessor, which attributes changed."""
    stg = p.stg_candidate().where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy("updated_at", "offset")
    prev = F.lag(F.struct("offset", *CANDIDATE_ATTRIBUTES)).over(w)
    d = stg.select("offset", "id", *CANDIDATE_ATTRIBUTES, prev.alias("_prev")).where(F.col("_prev").isNotNull())
    changed = F.filter(
        F.array(
            *[F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in CANDIDATE_ATTRIBUTES]
        ),
        lambda x: x.isNotNull(),
    )
    return d.select("offset", "id", F.col("_prev.offset").alias("previous_offset"), changed.alias("changed_columns"))


def interviews_by_english_level(p: HiringPipeline) -> DataFrame:
    """Interviews and completions by the candidate's English level at creation."""
    a = candidate_as_of_interview(p).where(F.col("id").isNotNull()).select("id", "english_level")
    f = p.fct_interview().where(F.col("id").isNotNull()).select("id", "finished_datetime")
    return a.join(f, "id").groupBy("english_level").agg(
        F.count(F.lit(1)).alias("interviews"), F.count("finished_datetime").alias("completed")
    )


def interviews_by_weekday(p: HiringPipeline) -> DataFrame:
    """Interview creation by weekday (Sunday = 0) through the date dimension."""
    f = p.fct_interview().select("created_date", "finished_datetime")
    # The calendar has a fixed 3,653 rows, so broadcasting it is bounded.
    d = F.broadcast(p.dim_date().select("date", "day_of_week", "day_name", "is_weekend"))
    j = f.join(d, f["created_date"] == d["date"], "inner")
    return j.groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("interviews"), F.count("finished_datetime").alias("completed")
    ).select(F.col("day_of_week").cast("int"), "day_name", "is_weekend", "interviews", "completed")


# ---------------------------------------------------------------- checks


def check_interview_durations(p: HiringPipeline) -> DataFrame:
    """Fact rows whose duration or feedback delay is negative (warn)."""
    f = p.fct_interview()
    return f.where((F.col("interview_duration") < 0) | (F.col("feedback_delay") < 0)).select(
        "id", "interview_duration", "feedback_delay"
    )


def check_dirty_statuses(p: HiringPipeline) -> DataFrame:
    """Staged interview versions whose status still starts or ends with '_' (error)."""
    return quality.check_not_match_regex(p.stg_interview(), "status", "^_|_$").select("id", "status")


def check_status_pattern(raw: RawTables) -> DataFrame:
    """Raw interview rows whose status starts or ends with an underscore."""
    return quality.check_not_match_regex(raw.table("interviews"), "status", "^_|_$").select("_offset", "id", "status")


def check_work_dates(p: HiringPipeline) -> DataFrame:
    """Current employee records that end before they start (warn)."""
    cur = p.latest("stg_employee")
    return cur.where(F.col("work_end_date") < F.col("work_start_date")).select("id", "work_start_date", "work_end_date")


def check_null_keys(raw: RawTables) -> DataFrame:
    """Raw change rows of every log whose entity key is NULL."""
    parts = [
        quality.check_not_null(raw.table(t), k).select(F.lit(t).alias("table_name"), "_offset")
        for t, k in CHANGE_LOG_KEYS.items()
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def check_duplicate_offsets(raw: RawTables) -> DataFrame:
    """Raw offsets occurring more than once, per change log."""
    parts = [
        quality.check_unique(raw.table(t), "_offset").select(
            F.lit(t).alias("table_name"), "_offset", F.col("occurrences").cast("bigint")
        )
        for t in CHANGE_LOG_KEYS
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


ACCEPTED_RUN_TYPES = ("ONLINE", "ONSITE", "MIXED")


def check_accepted_run_type(p: HiringPipeline) -> DataFrame:
    """Delivery modes outside the accepted set, with their number of staged versions (warn)."""
    return quality.check_accepted_values(p.stg_interview(), "run_type", ACCEPTED_RUN_TYPES).select(
        "run_type", F.col("row_count").cast("bigint")
    )


def check_orphan_interview_refs(raw: RawTables) -> DataFrame:
    """Raw interview rows naming a candidate or interviewer the raw logs never mention."""
    iv = raw.table("interviews")
    cand = quality.check_relationships(iv, "candidate_id", raw.table("candidates"), "candidate_id")
    emp = quality.check_relationships(iv, "interviewer_id", raw.table("employees"), "employee_id")
    return cand.select(F.lit("candidate_id").alias("column_name"), "_offset", F.col("candidate_id").alias("value")).unionByName(
        emp.select(F.lit("interviewer_id").alias("column_name"), "_offset", F.col("interviewer_id").alias("value"))
    )


def check_job_function_ranges(p: HiringPipeline) -> DataFrame:
    """Staged job function versions with level outside 0-10 or seniority index outside 0-100."""
    stg = p.stg_job_function()
    lvl = quality.check_between(stg, "level", 0, 10).select(
        "offset", "id", F.lit("level").alias("column_name"), F.col("level").alias("value")
    )
    idx = quality.check_between(stg, "seniority_index", 0, 100).select(
        "offset", "id", F.lit("seniority_index").alias("column_name"), F.col("seniority_index").alias("value")
    )
    return lvl.unionByName(idx)


def quality_report(p: HiringPipeline) -> DataFrame:
    """Every declared rule over raw logs and built models: failures and verdict."""
    rules = quality.rules_from_table(p.raw.table("check_rules"))

    def model(name: str) -> DataFrame:
        if name in CHANGE_LOG_KEYS:
            return p.raw.table(name)
        return p.model(name)

    return quality.evaluate_rules(p.spark, rules, model)


def max_loaded_at(raw: RawTables) -> DataFrame:
    """Newest change time of each raw change log."""
    parts = [
        quality.max_loaded_at(raw.table(t), "_updated_micros").select(F.lit(t).alias("source_table"), "max_loaded_at")
        for t in CHANGE_LOG_KEYS
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def source_freshness(raw: RawTables, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness verdict per configured source as of a moment (default: now, UTC)."""
    rules = raw.table("freshness_rules").where(
        F.col("warn_after_days").isNotNull() | F.col("error_after_days").isNotNull()
    ).collect()
    at = (
        F.lit(as_of.isoformat()).cast("timestamp_ntz")
        if as_of is not None
        else F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    )
    parts = []
    for r in sorted(rules, key=lambda r: r["source_table"]):
        m = quality.max_loaded_at(raw.table(r["source_table"]), r["loaded_at_field"])
        warn = F.lit(r["warn_after_days"]).cast("int")
        err = F.lit(r["error_after_days"]).cast("int")
        parts.append(
            m.select(
                F.lit(r["source_table"]).alias("source_table"),
                "max_loaded_at",
                at.alias("snapshotted_at"),
                quality.freshness_verdict(F.col("max_loaded_at"), at, warn, err).alias("verdict"),
            )
        )
    if not parts:
        return raw.spark.createDataFrame(
            [], "source_table STRING, max_loaded_at TIMESTAMP_NTZ, snapshotted_at TIMESTAMP_NTZ, verdict STRING"
        )
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def validate_column_mapping(mapping: DataFrame) -> DataFrame:
    """Mapping rows with missing fields, unknown types or clashing order or target."""
    from changelane.operators.mapping import KNOWN_TYPES

    required = ["raw_table_name", "raw_column_name", "target_column_name", "target_data_type", "target_order_num"]
    m = mapping.select(*required)
    null_field = m.where(F.greatest(*[F.col(c).isNull() for c in required])).select(
        "raw_table_name", "raw_column_name", F.lit("null_field").alias("problem")
    )
    unknown = m.where(
        F.col("target_data_type").isNotNull() & ~F.col("target_data_type").isin(list(KNOWN_TYPES))
    ).select("raw_table_name", "raw_column_name", F.lit("unknown_type").alias("problem"))

    def clash(cols: list[str], problem: str) -> DataFrame:
        w = Window.partitionBy(*cols)
        return (
            m.where(F.greatest(*[F.col(c).isNotNull() for c in cols]) & F.least(*[F.col(c).isNotNull() for c in cols]))
            .withColumn("_n", F.count(F.lit(1)).over(w))
            .where(F.col("_n") > 1)
            .select("raw_table_name", "raw_column_name", F.lit(problem).alias("problem"))
        )

    return (
        null_field.unionByName(unknown)
        .unionByName(clash(["raw_table_name", "target_order_num"], "duplicate_order"))
        .unionByName(clash(["raw_table_name", "target_column_name"], "duplicate_target"))
    )


# ---------------------------------------------------------------- approximate


def approx_distinct_candidates_by_month(p: HiringPipeline, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct candidates per interview creation month."""
    cur = p.interview_creation().where(F.col("candidate_id").isNotNull())
    return cur.groupBy(month_start("created_datetime").alias("month_start")).agg(
        F.approx_count_distinct("candidate_id", rsd).cast("double").alias("distinct_candidates_estimate")
    )


def approx_trap_duration_quantiles(p: HiringPipeline, accuracy: int = 10000) -> DataFrame:
    """Exact trap counts and approximate median and 90th percentile of hours per trap."""
    t = p.interview_time_trap()
    return t.groupBy("interview_time_trap_name").agg(
        F.count(F.lit(1)).alias("traps"),
        F.percentile_approx("trap_duration", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "interview_time_trap_name",
        "traps",
        F.col("_q")[0].cast("double").alias("p50_hours"),
        F.col("_q")[1].cast("double").alias("p90_hours"),
    )


def approx_top_interviewers(p: HiringPipeline, k: int = 10) -> DataFrame:
    """The ``k`` busiest interviewers by current interviews.

    Counts are exact: a partially aggregated ``groupBy`` shrinks even the
    hottest interviewer to one row per map task, and the top ``k`` are taken
    with a distributed take-ordered, so the estimate has no error.
    """
    cur = p.latest("stg_interview").where(F.col("interviewer_id").isNotNull())
    counts = cur.groupBy("interviewer_id").agg(F.count(F.lit(1)).alias("estimated_interviews"))
    return counts.orderBy(F.col("estimated_interviews").desc(), F.col("interviewer_id").asc()).limit(k)


# ---------------------------------------------------------------- taxonomy


def skill_walk(p: HiringPipeline) -> DataFrame:
    return walk_ancestors(p.dim_primary_skill(), "id", "parent_id")


def skill_root_rollup(p: HiringPipeline) -> DataFrame:
    """Each current skill's root, depth and chain status ('root', 'broken', 'cycle')."""
    return root_rollup(skill_walk(p))


def skill_subtree_candidates(p: HiringPipeline) -> DataFrame:
    """Current candidates per skill, directly and including every skill beneath it."""
    candidates = p.latest("stg_candidate").where(F.col("id").isNotNull())
    direct = candidates.groupBy(F.col("primary_skill_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return subtree_counts(p.dim_primary_skill().where(F.col("id").isNotNull()), direct, "candidates")
