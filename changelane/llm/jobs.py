"""Ready-made jobs over a folder of tables, one per operator: what each returns and with which settings.

Every job takes (spark, source_dir), reads whole tables from
``<source_dir>/<table>.parquet`` and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.llm import bpe, decontamination, divergence, html_text, jaccard_join, license_scan, packing, pii, quality, resampling, topk, toxicity, warc
from changelane.llm.storage import new_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both for comparison across runs."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode(_table(spark, source_dir, "documents"), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, storing equal pages once, and list what the archives then hold."""
    folder = new_folder(spark, "warc")
    warc.write_archives(_table(spark, source_dir, "pages"), folder, min_revisit_bytes=0)
    number = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return warc.read_records(spark, folder, keep_payload=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by repetition and by compression ratios for its length."""
    docs = _table(spark, source_dir, "documents")
    judged = quality.judge(docs, quality.fit_limits(docs, _table(spark, source_dir, "labels")))
    counts = [f"quality_measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector, over all vectors."""
    vectors = _table(spark, source_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantised(F.col("embedding"), 64).alias("vector")
    )
    return topk.top_k(vectors.where("id % 20 = 0"), vectors, 20)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose sets of 4-word shingles overlap by 85 per cent, directly or through others."""
    return jaccard_join.similar_documents(_table(spark, source_dir, "documents"), words=4, percent=85)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the documents never teaches the model."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    grammar = toxicity.fit(docs, _table(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data: counts per kind, a digest of the proven spans, and all spans."""
    found = pii.find_personal_data(_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    digest = F.sha2(listed("base"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, pii.KINDS), digest, listed("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names them."""
    return license_scan.scan_licenses(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """A place for every document's tokens in sequences of at most 2048."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those that look most like the benchmark's texts."""
    return resampling.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the words of each language's sources differ, and which words make the difference."""
    return divergence.source_divergence(_table(spark, source_dir, "documents"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = decontamination.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit")
    return found.select(
        "doc_id",
        "n_words",
        hit,
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
