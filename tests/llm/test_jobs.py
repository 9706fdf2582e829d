"""The ready-made jobs over a small made-up folder of tables: columns, settings and null rules."""

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from changelane.llm import jobs
from tests.llm import test_decontamination, test_divergence, test_jaccard_join, test_resampling

WORDS = "the cat sat on a mat and looked at green birds while some rain fell over old stone walls".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """(folder, documents as (doc_id, text, lang, source), benchmark as (item_id, text), vectors)."""
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    items = [(i, prose(rng.choice([3, 10, 14]))) for i in range(6)] + [(6, ""), (7, None)]
    texts = [None, "", "one mail: a.b@mail.example", "Under the MIT License, or CC BY."] + [prose(rng.randint(1, 60)) for _ in range(70)]
    texts += [f"{prose(30)} {items[i][1]} {prose(5)}" for i in range(6)] + [texts[-1], f"{texts[-1]} end"]
    docs = [(i, t, rng.choice(["en", "de"]), rng.choice("xyz")) for i, t in enumerate(texts)]
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(5)]) for i in range(60)] + [(60, None), (61, [0.1, None, 0.1, 0.1, 0.1]), (80, [float("nan")] * 5)]
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string"),
        ("benchmark", items, "item_id long, text string"),
        ("embeddings", vectors, "vec_id long, embedding array<float>"),
        ("labels", [(d[0], 1, d[0] % 2) for d in docs], "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, docs, items, vectors


def rows(frame, types):
    assert [t for _, t in frame.dtypes][: len(types.split())] == types.split()
    return frame.collect()


def test_resampled_documents(spark, tables):
    folder, docs, items, _ = tables
    got = rows(jobs.resampled_documents(spark, folder), "bigint bigint bigint bigint bigint")
    assert Counter(map(tuple, got)) == test_resampling.plain([d[:2] for d in docs], [t for _, t in items], 10_000, 25, 20)


def test_source_differences(spark, tables):
    folder, docs, _, _ = tables
    got = rows(jobs.source_differences(spark, folder), "string string string string bigint int")
    assert Counter(map(tuple, got)) == test_divergence.plain([(lang, source, t) for _, t, lang, source in docs], 10, 10)


def test_contaminated_documents(spark, tables):
    folder, docs, items, _ = tables
    want = {}
    for i, text, _, _ in docs:
        n, hit, found = test_decontamination.plain(text, items, 10)
        want[i] = (n, len(hit), len(found), sha256(",".join(found).encode()).hexdigest(), bool(hit))
    got = rows(jobs.contaminated_documents(spark, folder), "bigint bigint bigint bigint string boolean")
    assert {r[0]: tuple(r)[1:] for r in got} == want and any(w[-1] for w in want.values())


def test_similar_documents(spark, tables):
    folder, docs, _, _ = tables
    got = rows(jobs.similar_documents(spark, folder), "bigint bigint bigint")
    assert {r[0]: tuple(r)[1:] for r in got} == test_jaccard_join.brute_force([d[:2] for d in docs], 4, 85)


def test_nearest_vectors(spark, tables):
    folder, _, _, vectors = tables
    whole = {i: [int(64 * x // 1) for x in spark.createDataFrame([(v,)], "v array<float>").first().v] for i, v in vectors[:60]}
    want = set()
    for q in range(0, 60, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    assert set(map(tuple, rows(jobs.nearest_vectors(spark, folder), "bigint int bigint bigint"))) == want
