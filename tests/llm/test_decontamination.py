"""Hits and items equal those of comparing every window with every place of a text."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from changelane.llm import decontamination
from changelane.llm.word_index import WordIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, benchmark, size):
    read = words(text)
    hit, items = set(), set()
    for item, passage in benchmark:
        wanted = words(passage)
        for start in range(max(1, len(wanted) - size + 1) if wanted else 0):
            window = wanted[start : start + size]
            for place in range(len(read) - len(window) + 1):
                if read[place : place + len(window)] == window:
                    hit |= set(range(place, place + len(window)))
                    items.add(str(item))
    return len(read), hit, sorted(items)


def test_index_finds_every_place():
    rng = random.Random(1)
    for _ in range(200):
        texts = [[rng.randint(1, 3) for _ in range(rng.randint(0, 25))] for _ in range(rng.randint(1, 8))]
        flat = np.array([w for t in texts for w in (*t, 0)], np.int64)
        index = WordIndex(flat, 3)
        phrase = [rng.randint(1, 3) for _ in range(rng.randint(1, 4))]
        low, high = index.search(np.array([[0] * (4 - len(phrase)) + phrase]))
        places = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert places == [i for i in range(len(flat)) if flat[i : i + len(phrase)].tolist() == phrase]


def test_equals_a_plain_search(spark, monkeypatch):
    """Made-up benchmark items, some of them repeated, short, empty or null."""
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choices("The cat SAT on é, mat 日本 x9".split(), k=n))
    benchmark = [(i, prose(rng.randint(4, 9))) for i in range(12)] + [(20, "only Three words"), (21, ""), (22, None), (3, prose(6)), (30, "x9 x9 x9 x9 x9")]
    texts = [None, "", "...", "cat"] + [prose(rng.randint(1, 60)) for _ in range(60)]
    texts += [f"Foreign words, {benchmark[i][1].upper().replace(' ', '--')} and more; only three words" for i in range(12)] + ["x9 " * 300]
    rows = [*enumerate(texts), (None, texts[-1]), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, items string")
    bench = spark.createDataFrame([*benchmark, (None, prose(8))], "item_id long, text string")
    for block in (decontamination.BLOCK, 150):
        monkeypatch.setattr(decontamination, "BLOCK", block)
        found = decontamination.find_passages(docs, bench, window=5).collect()
        assert len(found) == len(rows)
        assert {r.doc_id for r in found} == {i for i, _ in rows}
        for r in found:
            hit = [w for s in r.spans for w in range(s.start, s.end)]
            n_words, want, items = plain(r.text, benchmark, 5)
            assert (r.n_words, hit, r["items"]) == (n_words, sorted(want), items)
            assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    assert decontamination.find_passages(docs.where("false"), bench).count() == 0
    assert not decontamination.find_passages(docs, bench.where("false")).where("size(spans) > 0").count()


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Start: one two, THREE four -- end."), (2, "one two three"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([("a", "one two three four"), ("b", "two three")], "item_id string, text string")
    found = decontamination.find_passages(docs, bench, window=3)
    texts = {r[0]: r[1] for r in found.select("doc_id", decontamination.without_spans(F.col("text"), F.col("spans"))).collect()}
    assert texts == {1: "Start:  -- end.", 2: "", 3: None}
