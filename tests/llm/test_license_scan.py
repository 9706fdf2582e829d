"""Places of licence names are compared with a plain search over words."""

import random
import re

from changelane.llm import license_scan


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for name, label in license_scan.NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_names_and_notices(spark):
    rng = random.Random(6)
    parts = ["GNU", "General", "public", "license", "Apache", "MIT", "cc", "BY", "-nc", "é", "CC-BY", "x"]
    texts = [None, "", "...", *(" ".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300))]
    notice = "Redistribution and use in source & binary forms, with or without any modification, are permitted provided that"
    texts.append(f"intro {notice} end")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x"), (None, "MIT License", "x")], "doc_id long, text string, label string")
    rows = license_scan.scan_licenses(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "MIT License" if r.doc_id is None else texts[r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
    assert next(r.labels for r in rows if r.doc_id == len(texts) - 1) == "bsd"
    assert license_scan.scan_licenses(docs.where("false")).count() == 0
