"""A grammar learned from some texts must judge texts it has not seen."""

import random

from pyspark.sql import functions as F

from changelane.llm import toxicity


def made_up(rng, toxic):
    """An invented text; the toxic ones hold a few invented insults."""
    words = [rng.choice("ab ta re no li mo su ke".split()) + rng.choice("ran tol mis pek".split()) for _ in range(rng.randint(20, 90))]
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["grumpflet", "grumpfling", "Snorkzot"]))
    return " ".join(words) + "."


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, "x", "x"), (900, None, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 200] + [(None, 1), (901, None)], "doc_id long, toxic int")
    grammar = toxicity.fit(docs, labels)
    got = docs.select("doc_id", toxicity.score(F.col("text"), grammar).alias("score")).collect()
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)
    truth = {i: y for i, _, y in rows if i >= 200}
    wrong = [r.doc_id for r in got if r.doc_id in truth and (r.score >= 0.3) != truth[r.doc_id]]
    assert len(wrong) <= 4


def test_every_labelled_text_teaches(spark):
    """Made-up texts: an invented insult that only a few of very many toxic texts have is learned, whichever they are."""
    ids = [r.id for r in spark.range(10_100).orderBy(F.xxhash64("id")).collect()]
    toxic = [(i, "grumpflet" if place < 10_000 else "snorkzot") for place, i in enumerate(ids)]
    clean = [(i, f"{'abcde'[i % 5]}ran mis") for i in range(20_000, 25_000)]
    docs = spark.createDataFrame(toxic + clean, "doc_id long, text string")
    grammar = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") < 20_000).cast("int").alias("toxic")))
    assert grammar.insult("grumpflet") > 0 and grammar.insult("snorkzot") > 0


def test_most_unlabelled_texts_are_left_out_early(spark):
    docs = spark.range(-500, 5_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    left = {r.doc_id for r in toxicity._marked(docs, docs.where("doc_id < 500").select("doc_id")).collect()}
    assert left >= set(range(-500, 500)) and len(left) < 1_010


def test_frames_keep_separate_accounts():
    grammar = toxicity.Grammar({"grumpf": 2.0, "grumpf ": 3.0})
    accounts = lambda text: dict(zip(toxicity.ACCOUNTS, grammar.accounts(text, toxicity.Known(grammar)), strict=True))
    assert accounts("A grumpf.")["bare"] == 3 and accounts("Grumpfish")["bare"] == 2
    assert accounts("You grumpf!")["aimed"] == 3
    assert accounts("You are not a grumpf")["negated"] == 3
    assert accounts("Somebody said grumpf")["reported"] == 3
    assert accounts("They will hurt you")["threats"] == 1 and accounts("It did hurt")["threats"] == 0


def test_words_are_read_in_order_and_every_clause_counts():
    """Made-up sentences about an invented insult."""
    grammar = toxicity.Grammar({"grumpf": 2.0})
    frames = lambda text: {k: v for k, v in zip(toxicity.ACCOUNTS[:5], grammar.accounts(text, toxicity.Known(grammar)), strict=False) if v}
    assert frames("Not sure why, but you are a grumpf") == {"aimed": 2}
    assert frames("He is not here, you grumpf") == {"aimed": 2}
    assert frames("You are not a grumpf, a grumpf or grumpf") == {"negated": 6}
    assert frames("He said grumpf. You grumpf.") == {"reported": 2, "aimed": 2}
    assert frames("You grumpf, she said") == {"reported": 2}
    assert frames("She said it, but you are a grumpf") == {"aimed": 2}
    assert frames("You grumpf. You grumpf. You grumpf grumpf!") == {"aimed": 8}
    assert frames("I will hurt you. I will hurt you.") == {"threats": 2}
    assert frames("I will not hurt you. He said I hurt you") == {}
    assert frames("You aren't a grumpf. You don't look like a grumpf") == {"negated": 4}
    assert frames("They say you are a grumpf") == {"reported": 2}
    assert frames("You're a grumpf. I am killing you") == {"aimed": 2, "threats": 1}


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    grammar = toxicity.fit(docs, labels)
    assert {r[0] for r in docs.select(toxicity.score(F.col("text"), grammar)).collect()} == {toxicity.UNMATCHED}
    assert docs.where("false").select(toxicity.score(F.col("text"), grammar)).count() == 0
