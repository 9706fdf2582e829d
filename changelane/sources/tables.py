"""Stored tables: views, replaced tables and offset merges.

Tables live under a storage root on shared storage.  By default that is a
fresh folder below the session's ``spark.checkpoint.dir`` so that every
executor sees it and lineage can be cut by reading a written table back.

Every full write goes to a new numbered version folder and the table then
points at it.  Parquet has no MERGE and a folder cannot be overwritten while it
is being read, so merged tables are kept in buckets, each in a folder of its own.
A merge writes new folders for the buckets that it touches and then publishes a
new list of the table's folders; all other buckets keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Ending of the table that lists another one's buckets, and the column that says which bucket a row is in.
BUCKETS = "__buckets"
BUCKET = "__bucket"
HASH_BUCKETS = 256
#: Tables of changes are kept in buckets of so many neighbouring offsets: new changes meet in the last ones.
OFFSETS_PER_BUCKET = 5_000_000
#: Stored tables are read again by the next step, so they are packed more tightly than Spark does by default.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises ValueError where the session names none: a folder on one machine
    would be out of reach for the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name not used before, for data that a job writes and reads again."""
    return f"{checkpoint_root(spark)}/changelane/{purpose}-{uuid.uuid4().hex}"


class _FileSystem:
    """The few Hadoop file-system calls needed to manage version folders."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def list_dirs(self, folder: str) -> list[str]:
        p = self._jvm.org.apache.hadoop.fs.Path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._jvm.org.apache.hadoop.fs.Path(path)))


class Warehouse:
    """A set of named tables and views under one storage root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/changelane/{uuid.uuid4().hex}").rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    # -- versions -----------------------------------------------------------
    def _versions(self, name: str) -> list[int]:
        out = []
        for d in self._fs.list_dirs(f"{self.root}/{name}"):
            if d.startswith("v") and d[1:].isdigit():
                if self._fs.exists(f"{self.root}/{name}/{d}/_SUCCESS"):
                    out.append(int(d[1:]))
        return sorted(out)

    def folders(self, path: str) -> list[str]:
        return self._fs.list_dirs(path)

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None or bool(self._buckets(name))

    def table(self, name: str) -> DataFrame:
        if buckets := self._buckets(name):
            schema = StructType.fromJson(json.loads(buckets[0].schema))
            return self.spark.read.schema(schema).parquet(*(b.path for b in buckets))
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"table {name!r} has not been written under {self.root}")
        return self.spark.read.parquet(path)

    def _buckets(self, name: str) -> list[Row]:
        """(bucket, path, version, schema) of a table kept in buckets; none if a full write has replaced it since."""
        path = self.current_path(f"{name}{BUCKETS}")
        rows = self.spark.read.parquet(path).collect() if path else []
        return sorted(rows) if rows and rows[0].version == len(self._versions(name)) else []

    # -- materialisations ----------------------------------------------------
    def write_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a stored table with ``df`` and return the stored rows.

        The schema is kept even when ``df`` has no rows.
        """
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 0
        path = f"{self.root}/{name}/v{nxt}"
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.createOrReplaceTempView(name)
        return stored

    def append_table(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to a stored table, creating it when missing."""
        path = self.current_path(name)
        if path is None:
            return self.write_table(df, name)
        df.write.mode("append").parquet(path)
        stored = self.spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        return stored

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a lazily computed model under ``name`` for SQL users."""
        df.createOrReplaceTempView(name)
        return df

    def merge_by_key(self, batch: DataFrame, name: str, key: str, bucket: Column | None = None) -> DataFrame:
        """Upsert ``batch`` into a stored table on ``key``.

        Stored rows whose key appears in the batch are replaced, new keys are
        inserted and no stored row is deleted.  Creates the table if missing.
        ``bucket`` is as in ``replace_by_key`` and has to follow from ``key``.
        """
        if not self.exists(name):
            return self.write_table(batch, name)
        number = self._number(key, bucket)
        # The batch is computed once, straight into the new buckets; what stays of the old ones is added to it.
        folder = f"{self.root}/{name}/b{uuid.uuid4().hex}"
        self._write_buckets(batch, number, folder)
        written = self._written(folder)
        stored = {b.bucket: b.path for b in self._buckets(name)}
        old = [path for b, path in stored.items() if b in written]
        if old or not stored:
            current = self.spark.read.schema(batch.schema).parquet(*old) if old else self.table(name).select(batch.columns)
            if written:
                keys = self.spark.read.schema(batch.schema).parquet(*written.values()).select(key)
                current = current.join(keys.where(F.col(key).isNotNull()), key, "left_anti").select(batch.columns)
            self._write_buckets(current, number, folder)
        return self._publish(name, batch.schema, stored | self._written(folder))

    def replace_by_key(
        self, rows: DataFrame, name: str, key: str, keys: DataFrame, bucket: Column | None = None, places: DataFrame | None = None
    ) -> DataFrame:
        """Put ``rows`` in place of all stored rows whose ``key`` is among ``keys``, NULL included.

        ``bucket`` is a whole number that says where a row is kept: ranges suit
        growing numbers, whose new rows then meet in the last bucket; without it
        keys are spread by their hash.  It has to be the same for every change
        of a table.  Where it doesn't follow from ``key``, ``places`` holds the
        columns that it needs of all rows to be replaced.  A table that was
        written whole is put into buckets by its first change.
        """
        number = self._number(key, bucket)
        changed = keys.select(key).distinct()

        def replaced(current: DataFrame) -> DataFrame:
            kept = current.alias("c").join(changed.alias("k"), F.col(f"c.{key}").eqNullSafe(F.col(f"k.{key}")), "left_anti")
            return kept.unionByName(rows)

        return self._rewrite(rows, name, number, [changed if places is None else places, rows], replaced)

    def resolve(self, rows: DataFrame, name: str, bucket: Column, resolved: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Add ``rows`` to a stored table and let ``resolved`` say what remains, for instance one row per key.

        ``resolved`` sees whole buckets, new and stored rows together, so rows
        that it has to compare need the same ``bucket``.  Others stay untouched.
        """
        return self._rewrite(rows, name, F.coalesce(bucket.cast("long"), F.lit(-1)), [rows], lambda current: resolved(current.unionByName(rows)))

    def _rewrite(
        self, rows: DataFrame, name: str, number: Column, places: list[DataFrame], change: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write ``change(stored rows)`` in place of the buckets in which ``places`` lie."""
        stored = {b.bucket: b.path for b in self._buckets(name)}
        if stored:
            touched = {r[0] for p in places for r in p.select(number).distinct().collect()}
            old = [path for b, path in stored.items() if b in touched]
            current = self.spark.read.schema(rows.schema).parquet(*old) if old else rows.where("false")
        else:
            touched = set()
            current = self.table(name).select(rows.columns) if self.exists(name) else rows.where("false")
        folder = f"{self.root}/{name}/b{uuid.uuid4().hex}"
        self._write_buckets(change(current), number, folder)
        paths = {b: path for b, path in stored.items() if b not in touched} | self._written(folder)
        return self._publish(name, rows.schema, paths)

    def _number(self, key: str, bucket: Column | None) -> Column:
        number = F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS)) if bucket is None else bucket
        return F.coalesce(number.cast("long"), F.lit(-1))

    def _write_buckets(self, rows: DataFrame, number: Column, folder: str) -> None:
        """Add ``rows`` to the buckets in a folder that no table lists yet."""
        numbered = rows.withColumn(BUCKET, number).hint("rebalance", F.col(BUCKET))
        numbered.write.mode("append").partitionBy(BUCKET).option("compression", COMPRESSION).parquet(folder)

    def _written(self, folder: str) -> dict[int, str]:
        return {int(d.split("=")[1]): f"{folder}/{d}" for d in self._fs.list_dirs(folder) if d.startswith(f"{BUCKET}=")}

    def _publish(self, name: str, schema: StructType, paths: dict[int, str]) -> DataFrame:
        """Let the table consist of these buckets from now on."""
        if not paths:
            return self.write_table(self.spark.createDataFrame([], schema), name)
        listed = [(b, path, len(self._versions(name)), schema.json()) for b, path in paths.items()]
        self.write_table(self.spark.createDataFrame(listed, "bucket LONG, path STRING, version INT, schema STRING").coalesce(1), f"{name}{BUCKETS}")
        table = self.table(name)
        table.createOrReplaceTempView(name)
        return table
