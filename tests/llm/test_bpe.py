"""Encoding in pieces must equal encoding whole, and decoding must give the bytes back."""

import os

import pytest
from pyspark.sql import functions as F

from changelane.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [
    None,
    "",
    " ",
    "It's they're  two   spaces\n\n and 12345 numbers!? ",
    "été naïve 日本語 العربية 🙂 " * 40,
    "we'll don't I've '" * 60,
    "word " * 300,
    " " * 700 + "x" + "\n" * 300,
    "x" * 900,
    "ab cd. " * 50 + "y" * 400 + " end of it " * 30,
    "<|endoftext|> is ordinary text here",
]


@pytest.mark.parametrize("chunk", [64, 97, 10_000])
def test_pieces_encode_like_the_whole_text(spark, chunk):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    docs = docs.unionByName(docs.where("doc_id = 6"))
    got = bpe.encode(docs, RANKS, chunk_chars=chunk, overlap_chars=24)
    rows = got.withColumn("raw", bpe.decode(F.col("ids"), RANKS)).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(TEXTS)), 6])
    whole = bpe._encoding(RANKS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == whole.encode_ordinary(text)
        assert bytes(r.raw) == text.encode()


def test_empty_table(spark):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
