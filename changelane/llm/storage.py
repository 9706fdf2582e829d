"""Folders for data that a job writes and reads again."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name not used before, below the shared checkpoint folder.

    Raises ValueError where the session names no checkpoint folder, since a
    folder on one machine would be out of reach for the others.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/{purpose}-{uuid4().hex}"
