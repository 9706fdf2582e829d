"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns what the next one reads:
the documents it keeps, with their columns; the last stage returns where each
document's tokens go.  ``source_dir`` holds the table of labels from which the
first two stages learn.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.llm import jaccard_join, packing, pii, quality, toxicity
from changelane.llm.storage import new_folder

TOXIC_FROM = 0.3
#: Documents that Python workers get at a time; texts are long, so Spark's default would fill their memory.
DOCUMENTS_PER_BATCH = 1_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with ``DOCUMENTS_PER_BATCH`` set for the session, as Spark reads it when the result is written."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))
        return stage(spark, docs, source_dir)

    return run_stage


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def _rows(docs: DataFrame) -> DataFrame:
    """Each row as one value, so that its columns never meet a stage's own, with its text and a hash of that.

    The hash tells texts apart where ids are null or repeat.
    """
    return docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; a quarter of the labels is kept back for measuring.

    Null and empty texts hold nothing toxic, so they stay.
    """
    taught = _labels(spark, source_dir).where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    grammar = toxicity.fit(docs, taught)
    return docs.where(toxicity.score(F.col("text"), grammar) < TOXIC_FROM)


@in_small_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out short, repetitive and incompressible documents; null and empty texts are too short."""
    rows = _rows(docs)
    return quality.judge(rows, quality.fit_limits(rows, _labels(spark, source_dir))).where("kept").select("row.*")


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of similar texts, keep one row: that with the smallest id, or one without an id if none has any.

    All null and empty texts count as one group.
    """
    rows = _rows(docs)
    groups = jaccard_join.similar_documents(rows.select("text_hash", "text"), words=5, percent=80, id_col="text_hash").select("text_hash", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_hash")).alias("first")
    kept = rows.select("doc_id", "text_hash").join(groups, "text_hash").groupBy("component_id").agg(first).select("first.doc_id", "first.text_hash")
    same = F.expr("d.doc_id <=> k.doc_id AND d.text_hash = k.text_hash")
    return rows.alias("d").join(kept.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by the name of their kind; null texts stay null."""
    found = pii.find_personal_data(docs).where(F.size("spans") > 0).select("doc_id", "text_hash", "spans").dropDuplicates(["doc_id", "text_hash"])
    same = F.expr("d.doc_id <=> f.doc_id AND d.text_hash = f.text_hash")
    marked = _rows(docs).alias("d").join(found.alias("f"), same, "left").select("d.row", pii.masked(F.col("d.text"), F.col("f.spans")).alias("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return marked.select(row.alias("row")).select("row.*").select(docs.columns)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048; null and empty texts have the end token only."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each one's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
