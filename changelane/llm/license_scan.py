"""Find licence texts in documents by votes on diagonals.

Documents and licence templates are read as words.  Every pair of consecutive
words of a document is joined with the places where templates have the same
pair.  A quotation lines its pairs up: document place minus template place is
constant, so votes are counted per diagonal.  A diagonal with all of a
template's pairs is a verbatim place.  Where words were added or left out, a
quotation continues on a neighbouring diagonal, so neighbours are merged before
the share of the template that was found is measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names that count wherever their words stand together, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Openings of well-known licence texts, of which most must be found.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
}
#: What separates words, once A-Z are in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text: digits, letters and everything beyond ASCII; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def _templates(docs: DataFrame) -> DataFrame:
    """(hash, first, second, template_place, template, pairs, label, is_name), one row per pair of a template."""
    rows = []
    for texts, is_name in ((NAMES, True), (NOTICES, False)):
        for template, label in texts.items():
            parts = template.split()
            rows += [(a, b, i, template, len(parts) - 1, label, is_name) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
    kind = "first string, second string, template_place int, template string, pairs int, label string, is_name boolean"
    return docs.sparkSession.createDataFrame(rows, kind).withColumn("hash", F.xxhash64("first", "second"))


def scan_licenses(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_share: float = 0.6, drift: int = 3
) -> DataFrame:
    """One row per document with the licences that it names or quotes.

    Columns: id_col, n_words, n_base (places of a licence's name), first_word
    and last_word (the first and last such place, in words from 0, else null),
    base_labels, labels (names and quotations; distinct, sorted, joined by
    commas) and score, the largest share of a template that was found.  A
    quotation counts from ``least_share`` of its template, over diagonals at
    most ``drift`` words apart.  Each row is scanned on its own; null and empty
    texts have no words.  Repeated rows get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), words(F.col(text_col)).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("second"))
    spread = rows.select("id", "text_hash", F.posexplode(pairs).alias("place", "pair"))
    grams = spread.select("id", "text_hash", "place", F.col("pair").getField("first").alias("a"), F.col("pair").getField("second").alias("b"))
    met = grams.withColumn("hash", F.xxhash64("a", "b")).join(F.broadcast(_templates(docs)), "hash").where("a = first AND b = second")
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    key = ["id", "text_hash", "template", "label", "is_name", "pairs"]
    votes = met.groupBy(*key, diagonal).agg(F.collect_set("template_place").alias("found"))
    order = Window.partitionBy("id", "text_hash", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > drift, F.lit(True)) | F.col("is_name")
    runs = votes.withColumn("run", F.sum(far.cast("int")).over(order)).groupBy(*key, "run")
    share = F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.col("pairs")
    places = runs.agg(F.min("diagonal").alias("place"), share.alias("share"))
    named = F.col("is_name") & (F.col("share") == 1)
    labels = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    per_doc = places.groupBy("id", "text_hash").agg(
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("place"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("place"))).cast("long").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(named | (~F.col("is_name") & (F.col("share") >= least_share))).alias("labels"),
        F.max("share").alias("score"),
    )
    counted = rows.select("id", "text_hash", F.size("words").cast("long").alias("n_words"))
    joined = counted.alias("d").join(per_doc.alias("p"), F.expr("d.id <=> p.id AND d.text_hash = p.text_hash"), "left")
    return joined.select(
        F.col("d.id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
