"""Splitting long groups into ordered segments.

Window operators partition by an entity key.  When one key holds a large share
of all rows (one candidate with a tenth of all interviews, a NULL key
collecting every keyless row), a plain ``Window.partitionBy(key)`` sends that
whole group to one task.  Instead, a small sample of the rows is sorted within
each key, and every few sampled rows a segment begins.  So segments hold about
equally many rows however unevenly these lie, and short groups stay whole.

A segment begins with a row that is known from the sample.  What an operator
needs from beyond a segment's end is thus at hand in the segment itself, and no
second pass over the rows stitches segments together.

The table of segments has about ``rows / rows_per_segment`` entries, so it is
broadcast with a proven bound; everything else stays a distributed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows one window task should hold before its key is split.
DEFAULT_MAX_GROUP_ROWS = 2_000_000
# Sampled rows per segment; more make segments more even.
SAMPLED = 16
# Cuts of a long group that are searched together.
SEARCHED = 64

SEGMENT = "_segment"
NEXT = "_next_segment_starts_with"


def in_sample(value: Column, rows_per_segment: int) -> Column:
    """Whether rows with ``value`` belong to the sample from which segments are cut."""
    return F.pmod(F.xxhash64(value), F.lit(max(1, rows_per_segment // SAMPLED))) == 0


def cuts(sample: DataFrame, key: str, place: Column, rows_per_segment: int) -> DataFrame:
    """The places where segments begin, per key with more than one segment.

    ``place`` is a struct that orders the rows of a key and may begin a segment.
    """
    step = min(SAMPLED, rows_per_segment)
    places = sample.groupBy(F.col(key).alias("_cut_key")).agg(F.array_sort(F.collect_set(place)).alias("_places"))
    begins = F.filter("_places", lambda _, i: (i > 0) & (i % step == 0)).alias("_cuts")
    found = places.select("_cut_key", begins).where(F.size("_cuts") > 0)
    return found.withColumn("_heads", F.filter("_cuts", lambda _, i: i % SEARCHED == 0))


def in_segments(df: DataFrame, cuts: DataFrame, key: str, place: Column) -> DataFrame:
    """Add the number of each row's segment within its key, and the place with which the next one begins, if any."""
    # About one cut for every rows_per_segment rows, so the broadcast is bounded.
    joined = df.join(F.broadcast(cuts), df[key].eqNullSafe(cuts["_cut_key"]), "left").withColumn("_place", place)
    reached = lambda begins: F.size(F.filter(begins, lambda cut: cut <= F.col("_place")))
    before = F.greatest(reached("_heads") - 1, F.lit(0)) * SEARCHED
    number = before + reached(F.slice("_cuts", before + 1, F.lit(SEARCHED)))
    numbered = joined.withColumn(SEGMENT, F.when(F.col("_cuts").isNotNull(), number).otherwise(0))
    return numbered.withColumn(NEXT, F.get("_cuts", F.col(SEGMENT))).drop("_cut_key", "_cuts", "_heads", "_place")
