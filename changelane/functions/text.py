"""Text clean-up expressions for raw change-log values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_status(c: Column | str) -> Column:
    """Strip every leading and trailing underscore; inner ones and case stay.

    ``__A_B__`` gives ``A_B``, a value of only underscores gives the empty
    string and NULL stays NULL.
    """
    return F.regexp_replace(_col(c), r"^_+|_+$", "")


def has_text(c: Column | str) -> Column:
    """True when the space-trimmed text is non-empty; never NULL."""
    return F.nullif(F.trim(_col(c)), F.lit("")).isNotNull()


def to_boolean(c: Column | str) -> Column:
    """'true'/'false' text to BOOLEAN; NULL or unrecognised text gives NULL."""
    return _col(c).try_cast("boolean")
