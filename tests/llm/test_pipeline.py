"""Each stage's decisions take effect, and the columns of documents stay."""

import random

import corpus_pipeline


def test_stages_on_made_up_documents(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(n))
    texts = {i: prose(120) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:
        texts[i] = texts[i].replace(" ", " grumpflet ", 4).replace("a", "grumpfling ", 1)
    texts |= {300: texts[1] + " more", 301: "too short", 302: None, 303: texts[2] + " mail me at a.b@mail.example now"}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "personal data":
            assert not docs.where("text LIKE '%@%'").count()
    assert not ids[0] & toxic and len(ids[0]) == len(texts) - len(toxic)
    assert ids[0] - ids[1] == {301, 302}
    assert ids[1] - ids[2] == {300, 303}
    assert ids[2] == ids[3] == ids[4]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_rows_with_null_or_repeated_ids_are_compared_and_masked(spark):
    """Made-up texts and mail addresses."""
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(60))
    a, b, c, d = (f"{prose()} a.b@mail.example" for _ in range(4))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, d), (8, c + " more"), (9, b)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").checkpoint()
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (9, b), (7, c), (7, d)} and kept.count() == 4
    masked = corpus_pipeline.mask_personal_data(spark, kept, "").collect()
    assert len(masked) == 4 and all(r.text.endswith(" <email>") for r in masked)


def test_columns_named_like_those_of_the_stages_stay(spark, tmp_path):
    """Made-up texts and mail addresses; the extra columns have names that the stages use themselves."""
    rng = random.Random(10)
    prose = lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(60))
    extra = ["spans", "text_hash", "kept", "base_failed", "quality_measures", "row", "id", "label"]
    rows = [(i, f"{prose()} a.b@mail.example", 0, *(f"{name} {i}" for name in extra)) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "n_chars", *extra])
    spark.createDataFrame([(i, 1, i % 2) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "n_chars", *extra], name
    left = docs.collect()
    assert len(left) == 12 and all(r[name] == f"{name} {r.doc_id}" for r in left for name in extra)
    assert all(r.text.endswith(" <email>") for r in left)
    assert corpus_pipeline.pack(spark, docs, "").count() == 12
