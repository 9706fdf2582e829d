"""Counts are compared with a plain reading of their definitions."""

import random
import re

from changelane.llm import quality


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = text.split("\n")
    again = [i for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again), len(inside)


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a b\n\na b\n \n \nx", "one two three four five six seven eight " * 3, " é  x\x1cy\x85z | <b>"]
    texts += [prose(rng, n) for n in [19, 20, *[600] * 60]]
    texts += [f"{prose(rng, 600)} {'la ' * 40}", "ab " * 2000, "".join(chr(rng.randint(0x4E00, 0x9FFF)) + " " * (i % 9 == 0) for i in range(1200))]
    rows = [(i, t, "x", True) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, ratio string, kept boolean")
    labels = spark.createDataFrame([(i, 1) for i in range(8, 68)] + [(None, 1), (3, None)], "doc_id long, quality int")
    limits = quality.fit_limits(docs, labels)
    got = quality.judge(docs, limits).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        m = r.quality_measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == counted(texts[r.doc_id])
        assert r.base_failed == (m.n_words < 20 or 100 * m.n_repeat_words > 30 * m.n_words)
    kept = {r.doc_id for r in got if r.kept}
    assert set(range(8, 68)) <= kept and not kept & {0, 1, 2, 3, 4, 5, 6, 69, 70}


def test_rare_lengths_and_ends_of_texts_are_judged(spark):
    """Made-up prose, with random signs as deliberate noise."""
    rng = random.Random(5)
    noise = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(1300))
    texts = [prose(rng, n) for n in [300] * 40 + [1000] * 40]
    texts += [prose(rng, 60), prose(rng, 550), prose(rng, 9000)]
    texts += [" ".join(rng.choices([prose(rng, 1) for _ in range(9)], k=n)) for n in (550, 9000)] + [f"{prose(rng, 1200)} {noise}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    limits = quality.fit_limits(docs, spark.createDataFrame([(i, 1) for i in range(80)], "doc_id int, quality int"))
    assert {r.doc_id for r in quality.judge(docs, limits).where("NOT kept AND NOT base_failed").collect()} == {83, 84, 85}


def test_without_labels_only_the_counts_decide(spark):
    docs = spark.createDataFrame([(1, "word " * 5), (2, prose(random.Random(1), 50))], "doc_id long, text string")
    limits = quality.fit_limits(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.doc_id: r.kept for r in quality.judge(docs, limits).collect()} == {1: False, 2: True}
    assert quality.judge(docs.where("false"), limits).count() == 0


def test_every_good_document_counts(spark):
    """Far more good texts than once were measured: a rare kind of them still sets the limits of its length."""
    docs = spark.range(21_000).selectExpr("id AS doc_id", "CASE WHEN id % 700 = 0 THEN repeat('ab ', 700) ELSE 'one two' END AS text")
    limits = quality.fit_limits(docs, docs.selectExpr("doc_id", "1 AS quality"), least=30)
    found = {r.band: r for r in limits.collect()}
    assert found[22].low < found[22].high < 0.1 < found[5].low
