"""changelane: change-data-capture logs to analysis-ready tables on Apache Spark.

Raw change logs (one full row image per change, every column text) are
deduplicated by queue offset, turned into type-2 version history with
validity intervals, projected into dimensions and an accumulating fact with
point-in-time joins, measured with configurable funnel durations and checked
for data quality and freshness.  Everything is expressed with DataFrame and
Spark SQL operators so Catalyst plans the work and it scales with the cluster.

Layout:

- ``functions``  column expressions (epoch conversions, durations, text, calendar)
- ``operators``  generic DataFrame operators (dedup, SCD2, as-of and
  point-in-time joins, pivots, data-quality checks, taxonomy walks)
- ``sources``    raw parquet sources, landing CSV folders, stored tables
- ``plans``      the hiring pipeline built from those operators
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
