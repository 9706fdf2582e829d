"""Weights, scores and the draw equal a plain count of runs of words, one text after another."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from changelane.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def plain(docs, target, buckets, percent, least_words):
    bucket = lambda f: crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text)) for texts in ([d[1] for d in docs], target))
    total_s, total_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = []
    for i, text in docs:
        found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    enough = sorted((r for r in rows if r[1] >= 2 * least_words - 1), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(enough[: percent * len(enough) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def test_equals_a_plain_count(spark):
    rng = random.Random(5)
    parts = "Red green BLUE é-É naïve 日本 İ x9 12ab don't \x00 \n -- ß\x85ü".split(" ") + ["w" * 300]
    texts = [None, "", " \n ", "one"] + [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    rows = [*enumerate(texts), (None, texts[9]), (7, texts[7])]
    target = [" ".join(rng.choices(parts[:5], k=30)) for _ in range(5)] + [None]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, score string")
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, bench, buckets=500, percent=30, least_words=12)
    assert Counter(map(tuple, got.collect())) == plain(rows, target, 500, 30, 12)
    assert resampling.resample(docs.where("false"), bench).count() == 0
    assert {r["rank"] for r in resampling.resample(docs, bench.where("false"), percent=0).collect()} == {None}


def test_long_texts_and_several_portions(monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["a", "bb", "ccc", "é"], k=rng.choice([0, 1, 50, 900]))) for _ in range(60)]
    found = list(resampling._portion_buckets([t.encode() for t in texts], 3, 997))
    for text, runs in zip(texts, found, strict=True):
        words = text.split()
        want = Counter(crc32(" ".join(words[i : i + n]).encode()) % 997 for n in (1, 2, 3) for i in range(len(words) - n + 1))
        assert Counter(np.frombuffer(runs, "<u4").tolist()) == want
