"""Raw change logs and seed tables stored as parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five raw change logs and the column that identifies their entity.
CHANGE_LOG_KEYS = {
    "candidates": "candidate_id",
    "employees": "employee_id",
    "interviews": "id",
    "skills": "id",
    "job_functions": "job_function_id",
}


class RawTables:
    """Reads ``<folder>/<name>.parquet`` tables; each read is a lazy scan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
