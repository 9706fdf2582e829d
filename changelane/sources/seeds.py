"""Seed tables: small CSV files with declared column types that load whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.sources.landing import classify, fields, numbered_lines
from changelane.sources.tables import Warehouse, new_folder


class SeedError(ValueError):
    """A seed file has lines that don't fit; its table is as it was before."""


def load_seed(warehouse: Warehouse, root: str, file: str, name: str, types: dict[str, str] | None = None) -> DataFrame:
    """Load ``file`` below ``root`` as the table ``name``, replacing its rows, and return it.

    The first line names the columns.  ``types`` declares those that aren't
    text.  All lines are parsed and cast into a side table first.  If a line is
    malformed, has another number of fields than the header or a value that
    doesn't fit its type, SeedError says where, and the stored table stays as it
    was.  Blank lines are skipped; an unquoted empty field is NULL.
    """
    spark = warehouse.spark
    lines = numbered_lines(spark, root, [file])
    parsed = classify(lines, max_field_length=None)
    header = _header(lines, file)
    unknown = sorted(set(types or {}) - set(header))
    if unknown:
        raise SeedError(f"{file} has no column {', '.join(unknown)}")
    text = {c: F.get("_fields", F.lit(i)) for i, c in enumerate(header)}
    values = {c: text[c].try_cast((types or {}).get(c, "string")) for c in header}
    misfits = F.filter(F.array(*(F.when(text[c].isNotNull() & values[c].isNull(), F.lit(c)) for c in header)), lambda c: c.isNotNull())
    problem = F.coalesce("reason", F.when(F.size(misfits) > 0, F.concat(F.lit("type of "), F.array_join(misfits, ", "))))
    side = new_folder(spark, f"seed-{name}")
    parsed.select(F.struct(*(values[c].alias(c) for c in header)).alias("row"), "line_number", problem.alias("problem")).write.parquet(side)
    checked = spark.read.parquet(side)
    bad = checked.where("problem IS NOT NULL").orderBy("line_number").take(5)
    if bad:
        raise SeedError(f"{file} doesn't load: " + "; ".join(f"line {r.line_number}: {r.problem}" for r in bad))
    return warehouse.write_table(checked.select("row.*"), name)


def _header(lines: DataFrame, file: str) -> list[str]:
    first = lines.where("line_number = 1").select(fields(F.col("line")).alias("names")).first()
    names = first and first.names
    if not names or None in names or len(set(names)) < len(names):
        raise SeedError(f"{file} has no header with one name for each column")
    return names
