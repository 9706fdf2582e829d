"""Byte-level BPE encoding and decoding of whole texts, long texts in parallel pieces.

A short text is encoded as it stands.  A text longer than ``chunk_chars`` is
cut into overlapping chunks that are pre-tokenised in parallel.  Wherever two
neighbouring chunks agree on a pre-token boundary inside their overlap, the
split pattern runs on identically from there, so the text can be cut at that
boundary; the pieces are then encoded independently and their ids joined in
order.  A text whose chunks do not agree somewhere (one endless word, say) is
encoded as one piece.  The ids always equal those of the text encoded whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match that ends this close to a chunk's end could differ in the whole text.
LOOKAHEAD = 4


@lru_cache(maxsize=2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    lines = Path(ranks_path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks_path: str) -> list[bytes]:
    encoding = _encoding(ranks_path)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def _encode(text: Column, ranks_path: str) -> Column:
    """Token ids of each text; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks_path)
        for texts in batches:
            ids = [encoding.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
            flat = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))

    return encode(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that a list of token ids stands for; null for null ids."""

    @F.arrow_udf("binary")
    def join_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _token_bytes(ranks_path).__getitem__
        for lists in batches:
            rows = (None if not row.is_valid else row.values.to_pylist() for row in lists)
            yield pa.array([None if r is None else b"".join(map(token, r)) for r in rows], pa.binary())

    return join_bytes(ids)


def _boundaries(chunk: Column, last: Column, chunk_chars: int, overlap_chars: int) -> Column:
    """Pre-token ends inside a chunk's first and last ``overlap_chars``, as chunk positions."""

    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def split(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pattern = regex.compile(SPLIT_PATTERN)
        for chunks, lasts in batches:
            out = []
            for text, final in zip(chunks.to_pylist(), lasts.to_pylist(), strict=True):
                sure = len(text) if final else len(text) - LOOKAHEAD
                ends = [end for m in pattern.finditer(text) if (end := m.end()) <= sure]
                out.append({"head": [e for e in ends if e <= overlap_chars], "tail": [e - chunk_chars for e in ends if e >= chunk_chars]})
            yield pa.array(out, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return split(chunk, last)


def _pieces(rows: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """(row, piece, text): texts cut at boundaries on which neighbouring chunks agree."""
    start = F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars)))
    chunks = rows.select("row", "text", F.length("text").alias("total"), start.alias("start")).select(
        "row",
        "total",
        "start",
        F.col("text").substr(F.col("start") + 1, F.lit(chunk_chars + overlap_chars)).alias("chunk"),
    )
    ends = _boundaries(F.col("chunk"), F.col("start") + chunk_chars + overlap_chars >= F.col("total"), chunk_chars, overlap_chars)
    by_row = Window.partitionBy("row").orderBy("start")
    shared = F.array_min(F.array_intersect("ends.head", F.lag("ends.tail").over(by_row)))
    cut = F.when(F.col("start") == 0, 0).otherwise(F.col("start") + shared)
    cuts = chunks.withColumn("ends", ends).withColumn("cut", cut).drop("ends")
    agreed = F.min(F.col("cut").isNotNull()).over(Window.partitionBy("row"))
    until = F.coalesce(F.lead("cut").over(by_row), F.col("total"))
    spans = cuts.withColumn("agreed", agreed).withColumn("until", until)
    return (
        spans.select(
            "row",
            "start",
            F.when(F.col("agreed"), F.col("start")).otherwise(0).alias("piece"),
            F.when(F.col("agreed"), F.col("chunk").substr(F.col("cut") - F.col("start") + 1, F.col("until") - F.col("cut")))
            .otherwise(F.col("chunk").substr(F.lit(1), F.lit(chunk_chars)))
            .alias("part"),
        )
        .groupBy("row", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts"))
        .select("row", "piece", F.array_join("parts.part", "").alias("text"))
    )


def encode(
    docs: DataFrame,
    ranks_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 512,
) -> DataFrame:
    """(id_col, ids): the token ids of every row's whole text, without special tokens.

    ``ranks_path`` names a tiktoken rank file that every executor can read.
    Each input row gives one output row, repeated and null ids included; a
    null or empty text gives an empty list.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = rows.where(~is_long).select("id", _encode(F.col("text"), ranks_path).alias("ids"))
    long = rows.where(is_long).select(F.struct("id", F.monotonically_increasing_id().alias("n")).alias("row"), "text")
    pieces = _pieces(long, chunk_chars, overlap_chars).repartition("row", "piece")
    joined = (
        pieces.select("row", "piece", _encode(F.col("text"), ranks_path).alias("ids"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
        .select("row.id", F.flatten("parts.ids").alias("ids"))
    )
    return short.unionByName(joined).withColumnRenamed("id", id_col)
