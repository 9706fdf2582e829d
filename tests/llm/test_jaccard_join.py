"""Groups are compared with all pairs of sets, counted one by one."""

import random
import re
from collections import Counter

import pytest

from changelane.llm import jaccard_join
from changelane.llm.components import components


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(9999)}"
    return " ".join(words)


@pytest.mark.parametrize("n,percent,fragments", [(4, 85, None), (5, 80, jaccard_join.FRAGMENTS)])
def test_groups_equal_those_of_all_pairs(spark, n, percent, fragments):
    rng = random.Random(n)
    texts = [None, "", " \n", "Ab c", "ab C", "ab c d", "É x", "é x"]
    passage = [f"p{i}" for i in range(60)]
    for size in (6, 12, 30, 90, 400, 1500):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(base)] * 2
        texts += [edited(rng, base, rng.randint(1, max(1, size // 18))) for _ in range(22)]
        texts += [" ".join([*base, *passage]), " ".join([*passage, *base[::-1]])]
        drift = list(base)
        for _ in range(6):  # a chain whose ends are no longer similar
            drift = edited(rng, drift, max(1, size // 60)).split()
            texts.append(" ".join(drift).upper())
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, words=n, percent=percent, fragments=fragments).collect()}
    assert got == brute_force(sorted(rows), n, percent)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (None, "x")], "doc_id long, text string")
    got = jaccard_join.similar_documents(docs).collect()
    assert Counter(map(tuple, got)) == {(1, 2, 1): 1, (2, 2, 1): 2, (None, 1, None): 1}
    assert jaccard_join.similar_documents(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 90)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), 90: 90, 100: 90}
