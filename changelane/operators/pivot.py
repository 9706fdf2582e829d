"""Status pivots: the last time each entity entered each status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def status_pivot(
    history: DataFrame,
    keys: Sequence[str],
    status_col: str,
    time_col: str,
    statuses: dict[str, str],
    created_col: str | None = None,
    created_alias: str = "created_at",
) -> DataFrame:
    """One row per group of ``keys``: the least creation time and, per status,
    the greatest ``time_col`` among the group's versions in that status.

    ``statuses`` maps a status value (compared exactly) to its output column;
    other statuses are ignored.  NULL keys form their own group.  Written as
    ``max(when(...))`` so Spark runs one partially aggregated hash aggregate,
    which also keeps a hot key from landing whole on one task.
    """
    aggs = []
    if created_col is not None:
        aggs.append(F.min(created_col).alias(created_alias))
    for value, name in statuses.items():
        aggs.append(F.max(F.when(F.col(status_col) == F.lit(value), F.col(time_col))).alias(name))
    return history.groupBy(*keys).agg(*aggs)
