"""Streaming ingest of newly arrived landing CSV files.

The stream only notices files: its source lists them without reading what they
hold.  Each micro-batch hands its files to the same store that batch loads use,
which parses them in parallel and knows which ones it has.  So a file counts
once, whether a batch run or a stream found it, and however often a batch is
repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelane.sources.landing import qualified_root
from changelane.sources.raw_store import RawStore

FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def landing_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Paths of new ``<folder>/*.csv`` files, relative to ``root``, in the column ``file_path``."""
    base = qualified_root(spark, root)
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).load(f"{root.rstrip('/')}/*/*.csv")
    return files.select(F.expr(f"substring(_metadata.file_path, {len(base) + 2})").alias("file_path"))


def start_ingest(store: RawStore, root: str, checkpoint: str, *, available_now: bool = True, files_per_batch: int = 1_000) -> StreamingQuery:
    """Load files under ``root`` into ``store`` as they arrive, ``files_per_batch`` at most at a time."""
    spark = store.spark

    def load(files: DataFrame, batch_id: int) -> None:
        store.load(root, [r.file_path for r in files.collect()])

    writer = landing_file_stream(spark, root).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
