"""Starter models kept for parity with the project template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def example_first_model(spark: SparkSession) -> DataFrame:
    """A literal 1 unioned with a NULL, keeping the non-null row."""
    one = spark.range(1).select(F.lit(1).cast("int").alias("id"))
    null = spark.range(1).select(F.lit(None).cast("int").alias("id"))
    return one.unionByName(null).where(F.col("id").isNotNull())


def example_second_model(first: DataFrame) -> DataFrame:
    """Rows of the first starter model whose id is 1."""
    return first.where(F.col("id") == 1)
