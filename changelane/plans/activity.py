"""Reports that follow interviews through time and across the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelane.functions.time import hours_between, month_start
from changelane.operators.taxonomy import walk_ancestors
from changelane.plans.calendar import CALENDAR_DAYS, CALENDAR_START
from changelane.plans.pipeline import HiringPipeline

CLOSED = ["COMPLETED", "CANCELLED"]
MICROS_PER_DAY = 86_400_000_000


def calendar_activity(p: HiringPipeline) -> DataFrame:
    """Every calendar day with the interviews created on it and in its Monday-to-Sunday week."""
    created = p.interview_creation().where(F.col("id").isNotNull())
    by_day = created.groupBy(F.col("created_datetime").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("interviews_created")
    )
    days = p.dim_date().join(by_day, "date", "left").withColumn(
        "interviews_created", F.coalesce("interviews_created", F.lit(0)).cast("bigint")
    )
    week = Window.partitionBy(F.trunc("date", "week"))
    return days.withColumn("interviews_created_in_week", F.sum("interviews_created").over(week))


def interview_cycle_time_by_type(p: HiringPipeline) -> DataFrame:
    """Hours from creation to completion per current type and creation month."""
    done = p.fct_interview().where(F.col("finished_datetime").isNotNull())
    hours = hours_between("created_datetime", "finished_datetime")
    return done.groupBy("type", month_start("created_datetime").alias("month_start")).agg(
        F.count(F.lit(1)).alias("completed"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours")
    )


def subtree_counts(skills: DataFrame, direct: DataFrame, what: str) -> DataFrame:
    """Per skill: ``direct_<what>`` and ``subtree_<what>``, which adds those of every skill beneath it.

    ``direct`` has one row per skill id with its count ``n``, so the taxonomy
    is joined to one row per skill, however many things are counted.
    """
    walk = walk_ancestors(skills, "id", "parent_id").select(F.col("node").alias("id"), "ancestor").distinct()
    subtree = walk.join(direct, "id").groupBy(F.col("ancestor").alias("id")).agg(F.sum("n").alias("_subtree"))
    return (
        skills.select("id")
        .join(direct, "id", "left")
        .join(subtree, "id", "left")
        .select(
            "id",
            F.coalesce("n", F.lit(0)).cast("bigint").alias(f"direct_{what}"),
            F.coalesce("_subtree", F.lit(0)).cast("bigint").alias(f"subtree_{what}"),
        )
    )


def skill_subtree_interviews(p: HiringPipeline) -> DataFrame:
    """Interviews per skill family, by the skill the candidate had when the interview was created."""
    versions = p.fct_interview().where("id IS NOT NULL").groupBy(F.col("candidate_offset").alias("_offset")).count()
    skilled = versions.join(p.dim_candidate().select("_offset", "primary_skill_id"), "_offset")
    direct = skilled.groupBy(F.col("primary_skill_id").alias("id")).agg(F.sum("count").alias("n"))
    return subtree_counts(p.dim_primary_skill(), direct, "interviews")


def interview_report_table(p: HiringPipeline) -> DataFrame:
    """One wide row per interview: who took part, with skill and job function as recorded at its creation.

    The assignment is that of the time; the names of skills and job functions are today's.
    """
    skills = p.dim_primary_skill().select(F.col("id").alias("primary_skill_id"), F.col("name").alias("skill"))
    functions = p.dim_job_function().select(
        F.col("id").alias("job_function_id"), F.col("base_name").alias("job_function"), "seniority_index"
    )

    def people(versions: DataFrame, who: str, own: str) -> DataFrame:
        named = versions.select("_offset", "primary_skill_id", "job_function_id", own)
        named = named.join(skills, "primary_skill_id", "left").join(functions, "job_function_id", "left")
        return named.select(
            F.col("_offset").alias(f"{who}_offset"),
            *[F.col(c).alias(f"{who}_{c}") for c in (own, "skill", "job_function", "seniority_index")],
        )

    return (
        p.fct_interview()
        .join(people(p.dim_candidate(), "candidate", "english_level"), "candidate_offset", "left")
        .join(people(p.dim_employee(), "interviewer", "org_category"), "interviewer_offset", "left")
        .select(
            "id", "type", "status", "created_date", "interview_duration", "feedback_delay",
            "candidate_english_level", "candidate_skill", "candidate_job_function", "candidate_seniority_index",
            "interviewer_org_category", "interviewer_skill", "interviewer_job_function", "interviewer_seniority_index",
        )
    )


def interview_backlog_by_day(p: HiringPipeline) -> DataFrame:
    """Open interviews per status at 00:00 UTC of every calendar day.

    Each version adds one on the first midnight it is valid at and takes it
    back on the first it is not, so versions are summed per day before any
    running total, and no version is expanded into its days.
    """
    start = F.unix_date(F.lit(CALENDAR_START).cast("date")).cast("long")
    versions = p.stg_interview().where(
        F.col("id").isNotNull() & ~F.coalesce(F.col("status").isin(CLOSED), F.lit(False))
    )

    def first_midnight(column: str):
        day = F.expr(f"({column} + {MICROS_PER_DAY - 1}) div {MICROS_PER_DAY}")
        return F.least(F.greatest(day, start), start + CALENDAR_DAYS)

    spans = versions.where("row_valid_from < row_valid_to").select(
        "status", first_midnight("row_valid_from").alias("opened"), first_midnight("row_valid_to").alias("left")
    ).where(F.col("opened") < F.col("left"))
    changes = spans.select(
        "status", F.inline(F.array(
            F.struct(F.col("opened").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("left").alias("day"), F.lit(-1).alias("change")),
        ))
    ).groupBy("status", "day").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("status").orderBy("day")
    open_from = changes.select(
        "status", "day", F.sum("change").over(in_order).alias("interviews"), F.lead("day").over(in_order).alias("until")
    ).where("interviews > 0")
    days = F.explode(F.sequence(F.col("day"), F.col("until") - 1))
    return open_from.select("status", "interviews", days.alias("day")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "status", "interviews"
    )
