"""Streaming freshness monitor: newest change time per raw log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.functions.time import micros_to_timestamp, text_to_long


def newest_change_per_source(streams: Mapping[str, DataFrame], field: str = "_updated_micros") -> DataFrame:
    """A streaming aggregate: per source table, the greatest integer value of
    ``field`` seen so far as a zoneless timestamp.  Late rows never lower it.

    The running maximum lives in Spark's state store, one row per source, and
    the query runs in complete or update output mode.
    """
    parts = [
        df.select(F.lit(name).alias("source_table"), text_to_long(field).alias("_loaded_us"))
        for name, df in streams.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("source_table").agg(micros_to_timestamp(F.max("_loaded_us")).alias("max_loaded_at"))
