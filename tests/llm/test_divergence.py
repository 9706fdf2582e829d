"""Every value equals the one from going through all terms of a language for every pair of sources."""

import random
import re
from collections import Counter, defaultdict

from changelane.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, min_docs, top):
    langs = defaultdict(list)
    for lang, source, text in rows:
        langs[lang or ""].append((source or "", Counter(TERM.findall((text or "").translate(LOWER)))))
    out = Counter()
    for lang, docs in langs.items():
        kept = [t for t, n in Counter(t for _, c in docs for t in c).items() if n >= min_docs]
        groups = defaultdict(Counter)
        for source, counts in docs:
            for group in (("source", source), "all"):
                groups[group].update({t: counts[t] for t in kept})
        shares = {g: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept} for g, c in groups.items()}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for group in groups:
            if group == "all":
                continue
            others = [g for g in groups if g not in ("all", group)]
            pairs = [(o[1], sum(f(shares[group][t], shares[o][t]) for t in kept)) for o in others]
            own, every = shares[group], shares["all"]
            terms = [(t, f(own[t], every[t])) for t in kept if groups[group][t] and own[t] > every[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:most]
                out.update((lang, group[1], part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1))
    return out


def test_equals_going_through_all_terms(spark):
    rng = random.Random(3)
    words = "Red green BLUE é É naïve 日本 x9y don't İ \x85 z".split(" ")
    rows = [
        (rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", "Z", None, ""]), " ".join(rng.choices(words, rng.choices(range(1, 9), k=len(words)), k=rng.randint(0, 30))))
        for _ in range(300)
    ]
    rows += [("en", "silent", None), ("en", "silent", ""), ("rare", "a", "red green"), ("rare", "b", None), ("lonely", "a", "red " * 9)] + [("one", "only", "red")] * 6
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, terms int")
    assert Counter(map(tuple, divergence.source_divergence(docs, min_docs=5, top_terms=3).collect())) == plain(rows, 5, 3)
    assert divergence.source_divergence(docs.where("false")).count() == 0
