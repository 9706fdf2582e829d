"""The hiring pipeline: raw change logs to staged history, snapshots, marts.

``HiringPipeline`` builds each model on first use and keeps it for the rest
of the run.  Without a warehouse every model is a lazy DataFrame, so a report
compiles to one Catalyst plan from the raw scans.  With a warehouse the
models are published as the pipeline declares: staging as views, employees
and dates as tables, interview history merged by offset, marts replaced on
each run, dimensions before the fact.  Stored models are read back from
shared storage, which also cuts lineage for everything built on them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.operators.history import latest_versions
from changelane.operators.mapping import mapping_specs
from changelane.operators.skew import DEFAULT_MAX_GROUP_ROWS
from changelane.plans import marts, traps
from changelane.plans.calendar import stg_date
from changelane.plans.examples import example_first_model, example_second_model
from changelane.plans.staging import staging_model
from changelane.sources.raw import RawTables
from changelane.sources.tables import OFFSETS_PER_BUCKET, Warehouse

# Staged model -> (raw change log, entity key, filter applied after validity).
STAGING = {
    "stg_candidate": ("candidates", "candidate_id", None),
    "stg_employee": ("employees", "employee_id", "employee_id IS NOT NULL"),
    "stg_interview": ("interviews", "id", None),
    "stg_skill": ("skills", "id", "name IS NOT NULL"),
    "stg_job_function": ("job_functions", "job_function_id", None),
}
# How each staged model is published when a warehouse is used.
STORED_STAGING = {"stg_employee": "table", "stg_interview": "merge"}

MODEL_ORDER = [
    "stg_candidate", "stg_employee", "stg_interview", "stg_skill", "stg_job_function",
    "latest_stg_candidate", "latest_stg_employee", "latest_stg_interview",
    "latest_stg_skill", "latest_stg_job_function",
    "stg_date", "dim_date",
    "dim_candidate", "dim_employee", "dim_job_function", "dim_primary_skill",
    "fct_interview", "interview_time_trap",
    "example_first_model", "example_second_model",
]


class HiringPipeline:
    def __init__(
        self,
        raw: RawTables,
        warehouse: Warehouse | None = None,
        time_traps: Sequence[traps.TimeTrap] | None = None,
        max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
        merge: bool = True,
        store_staging: bool = False,
    ):
        """``merge=False`` replaces stored history as well, so that versions gone from the raw log go too.

        ``store_staging`` stores every staged model, for runs that read them more than once.
        """
        self.raw = raw
        self.spark = raw.spark
        self.warehouse = warehouse
        self._traps = list(time_traps) if time_traps is not None else None
        self.max_group_rows = max_group_rows
        self.merge = merge
        self.store_staging = store_staging
        self._models: dict[str, DataFrame] = {}

    # -- helpers -------------------------------------------------------------
    def _memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._models:
            self._models[name] = build()
        return self._models[name]

    def _table(self, df: DataFrame, name: str) -> DataFrame:
        return self.warehouse.write_table(df, name) if self.warehouse else df

    def _view(self, df: DataFrame, name: str) -> DataFrame:
        return self.warehouse.publish_view(df, name) if self.warehouse else df

    @property
    def time_traps(self) -> list[traps.TimeTrap]:
        if self._traps is None:
            self._traps = traps.traps_from_table(self.raw.table("time_traps"))
        return self._traps

    # -- staging -------------------------------------------------------------
    def staged(self, name: str) -> DataFrame:
        """Typed version history of one change log (stg_candidate, ...)."""
        raw_table, key, condition = STAGING[name]

        def build() -> DataFrame:
            specs = mapping_specs(self.raw.table("column_mapping"), raw_table)
            df = staging_model(
                self.raw.table(raw_table), specs, key, condition,
                max_group_rows=self.max_group_rows,
            )
            how = STORED_STAGING.get(name, "table" if self.store_staging else None)
            if self.warehouse is None:
                return df
            if how == "table":
                return self.warehouse.write_table(df, name)
            if how == "merge" and not self.merge:
                return self.warehouse.write_table(df, name)
            if how == "merge":
                return self.warehouse.merge_by_key(df, name, "offset", F.floor(F.col("offset") / OFFSETS_PER_BUCKET))
            return self.warehouse.publish_view(df, name)

        return self._memo(name, build)

    def latest(self, name: str) -> DataFrame:
        """Current versions of a staged model (``latest_stg_candidate`` ...)."""
        return self._memo(
            f"latest_{name}", lambda: self._view(latest_versions(self.staged(name)), f"latest_{name}")
        )

    def stg_candidate(self) -> DataFrame:
        return self.staged("stg_candidate")

    def stg_employee(self) -> DataFrame:
        return self.staged("stg_employee")

    def stg_interview(self) -> DataFrame:
        return self.staged("stg_interview")

    def stg_skill(self) -> DataFrame:
        return self.staged("stg_skill")

    def stg_job_function(self) -> DataFrame:
        return self.staged("stg_job_function")

    def stg_date(self) -> DataFrame:
        return self._memo("stg_date", lambda: self._table(stg_date(self.spark), "stg_date"))

    # -- marts ---------------------------------------------------------------
    def dim_date(self) -> DataFrame:
        return self._memo("dim_date", lambda: self._table(self.stg_date(), "dim_date"))

    def dim_candidate(self) -> DataFrame:
        return self._memo(
            "dim_candidate", lambda: self._table(marts.dim_candidate(self.stg_candidate()), "dim_candidate")
        )

    def dim_employee(self) -> DataFrame:
        return self._memo(
            "dim_employee", lambda: self._table(marts.dim_employee(self.stg_employee()), "dim_employee")
        )

    def dim_job_function(self) -> DataFrame:
        return self._memo(
            "dim_job_function",
            lambda: self._table(marts.dim_job_function(self.stg_job_function()), "dim_job_function"),
        )

    def dim_primary_skill(self) -> DataFrame:
        return self._memo(
            "dim_primary_skill",
            lambda: self._table(marts.dim_primary_skill(self.stg_skill()), "dim_primary_skill"),
        )

    def milestone_pivot(self) -> DataFrame:
        return self._memo("milestone_pivot", lambda: marts.milestone_pivot(self.stg_interview()))

    def interview_creation(self) -> DataFrame:
        """Current interviews with the least created_at of each id."""
        return self._memo("interview_creation", lambda: marts.interview_creation(self.stg_interview()))

    def fct_interview(self) -> DataFrame:
        def build() -> DataFrame:
            cand, emp = self.dim_candidate(), self.dim_employee()  # dimensions first
            return self._table(marts.fct_interview(self.stg_interview(), cand, emp), "fct_interview")

        return self._memo("fct_interview", build)

    def interview_time_trap(self, time_traps: Sequence[traps.TimeTrap] | None = None) -> DataFrame:
        if time_traps is not None:
            return traps.interview_time_trap(self.spark, self.stg_interview(), time_traps, self.max_group_rows)
        return self._memo(
            "interview_time_trap",
            lambda: self._table(
                traps.interview_time_trap(
                    self.spark, self.stg_interview(), self.time_traps, self.max_group_rows
                ),
                "interview_time_trap",
            ),
        )

    def example_first_model(self) -> DataFrame:
        return self._memo(
            "example_first_model", lambda: self._table(example_first_model(self.spark), "example_first_model")
        )

    def example_second_model(self) -> DataFrame:
        return self._memo(
            "example_second_model",
            lambda: self._table(example_second_model(self.example_first_model()), "example_second_model"),
        )

    # -- everything ------------------------------------------------------------
    def model(self, name: str) -> DataFrame:
        if name in STAGING:
            return self.staged(name)
        if name.startswith("latest_") and name[len("latest_"):] in STAGING:
            return self.latest(name[len("latest_"):])
        return getattr(self, name)()

    def build_all(self) -> DataFrame:
        """Build every model in dependency order; one row per model with its row count."""
        counts = None
        for name in MODEL_ORDER:
            df = self.model(name)
            c = df.groupBy().count().select(F.lit(name).alias("model_name"), F.col("count").alias("row_count"))
            counts = c if counts is None else counts.unionByName(c)
        return counts
