"""Runs for a scheduler: ``python -m changelane <run> ...`` ends with exit code 1 when a check of severity error fails.

    refresh LANDING STORE CONFIG   load new files, rebuild all models, check them
    withdraw NUMBER STORE CONFIG   take one delivery back and rebuild
    quality SOURCE                 check the tables in a folder
    freshness SOURCE               judge how old a folder's change logs are

STORE is the lasting warehouse's folder; CONFIG holds time_traps.parquet and check_rules.parquet.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from changelane.operators.quality import QualityError, assert_no_errors
from changelane.plans import jobs, reports
from changelane.plans.refresh import HiringWarehouse
from changelane.sources.raw import RawTables
from changelane.sources.tables import Warehouse


def run(spark: SparkSession, name: str, *args: str) -> None:
    """Do one run; raises QualityError once everything is stored."""
    if name in ("refresh", "withdraw"):
        what, store, config = args
        tables = {t: RawTables(spark, config).table(t) for t in ("time_traps", "check_rules")}
        hiring = HiringWarehouse(Warehouse(spark, store), tables)
        hiring.refresh(what) if name == "refresh" else hiring.withdraw(int(what))
    elif name == "quality":
        assert_no_errors(jobs.quality_report(spark, *args))
    elif name == "freshness":
        report = reports.source_freshness(RawTables(spark, *args))
        report.show(truncate=False)
        assert_no_errors(report, by="source_table")
    else:
        raise SystemExit(__doc__)


if __name__ == "__main__":
    try:
        run(SparkSession.builder.getOrCreate(), *(sys.argv[1:] or ["help"]))
    except QualityError as error:
        sys.exit(str(error))
