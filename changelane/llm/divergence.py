"""Audit how the sources of a language differ in their words.

Every language gets a vocabulary of the terms that enough of its documents
hold, and every document a sparse vector of counts over it.  The vectors are
summed per source.  A source's smoothed share of a term, in thousand-millionths,
is compared with that of another source, or of the whole language; squared
differences over sums add up to the divergence of two sources.

*Sparse pairs.*  A term that neither source has adds the same for all such
terms, and one that only one of them has depends on its count alone.  So these
are worked out once per distinct count, and only terms that both have are
joined.  Shares and differences are whole numbers throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.llm.storage import new_folder
from changelane.llm.words import LETTERS, delimited

#: What stands between two neighbouring blanks is counted as a term as well, so that no vocabulary is empty, and then left out.
NO_TERM = ""


def _letters(text: Column) -> Column:
    """A text's terms, letters and all beyond ASCII, between blanks."""

    @F.arrow_udf("string")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield delimited(texts, LETTERS)

    return read(text)


def _share(count: str, group: str) -> str:
    """SQL for the smoothed share of a term with ``count`` places in ``group``, which has ``total`` places of ``terms`` terms."""
    return f"(1 + (1000000000BD * ({count} + 2)) div nullif({group}.total + 2 * {group}.terms, 0))"


def _difference(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _group_sums(docs: DataFrame, folder: str, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """(lang, source, term, n) for terms that occur, and (lang, terms) with the size of each vocabulary."""
    spark = docs.sparkSession
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    numbers = {lang: number for number, lang in enumerate(sorted(sizes))}
    languages = spark.createDataFrame(list(numbers.items()), "lang string, language int")
    docs.join(F.broadcast(languages), "lang").select("language", "source", _letters(F.col("text")).alias("text")).write.partitionBy("language").parquet(f"{folder}/texts")
    # Two more blanks, so that every document has NO_TERM.
    terms = F.split(F.concat("text", F.lit("  ")), " ").alias("terms")
    stored = spark.read.schema("source string, text string, language int").parquet(f"{folder}/texts")
    sums, kept = [], []
    for lang, number in numbers.items():
        # A vocabulary can't hold more terms than fit in an array, and a language with few documents has none.
        own = stored.where(F.col("language") == number).select("source", terms)
        if sizes[lang] < min_docs:
            kept.append((lang, 0))
            continue
        model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_docs, vocabSize=2**31 - 1).fit(own)
        vector = F.unwrap_udt("counts")
        counts = model.transform(own).select("source", F.explode(F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("n"))).alias("c"))
        summed = counts.groupBy("source", "c.place").agg(F.sum("c.n").cast("long").alias("n"))
        vocabulary = spark.createDataFrame(pa.table({"place": pa.array(range(len(model.vocabulary)), pa.int32()), "term": pa.array(model.vocabulary, pa.string())}))
        sums.append(summed.join(vocabulary.where(F.col("term") != NO_TERM), "place").select(F.lit(lang).alias("lang"), "source", "term", "n"))
        kept.append((lang, len(model.vocabulary) - 1))
    none = docs.select("lang", "source", F.lit("").alias("term"), F.lit(0).cast("long").alias("n")).where("false")
    reduce(DataFrame.unionByName, sums, none).write.parquet(f"{folder}/sums")
    return spark.read.parquet(f"{folder}/sums"), spark.createDataFrame(kept, "lang string, terms long")


def source_divergence(docs: DataFrame, *, min_docs: int = 10, top_terms: int = 10, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    Part ``pair`` has the divergence from every other source, part ``term`` the
    ``top_terms`` terms that speak most for the source against its language.
    Ranks go from the highest value down, equal ones by item.  Null texts,
    languages and sources are read as empty.  Every row counts, also one that
    repeats another.  A source without terms is compared like any other; where
    a language has no term in ``min_docs`` documents, all values are 0.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "divergence")
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    sums, kept = _group_sums(filled, folder, min_docs)
    totals = sums.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(F.broadcast(kept), "lang")
    groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "terms").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    # Both orders of a pair have the same value, so only one is worked out.
    pairs = groups.alias("a").join(groups.alias("b"), F.expr("a.lang = b.lang AND a.source < b.source"))
    neither = _difference(_share("0", "a"), _share("0", "b"))
    ends = [F.col("a.lang").alias("lang"), F.col("a.source").alias("one"), F.col("b.source").alias("other")]
    parts = [pairs.select(*ends, F.expr(f"a.terms * coalesce({neither}, 0)").alias("value"))]
    counts = sums.groupBy("lang", "source", "n").agg(F.count("*").alias("times"))
    for own, absent in (("a", "b"), ("b", "a")):
        met = pairs.join(counts.alias("c"), F.expr(f"c.lang = {own}.lang AND c.source = {own}.source"))
        parts.append(met.select(*ends, F.expr(f"c.times * ({_difference(_share('c.n', own), _share('0', absent))} - {neither})").alias("value")))
    shared = sums.alias("x").join(sums.alias("y"), F.expr("x.lang = y.lang AND x.term = y.term AND x.source < y.source"))
    # Terms with the same two counts differ alike, whatever the terms.
    alike = shared.groupBy("x.lang", F.col("x.source").alias("one"), F.col("y.source").alias("other"), F.col("x.n").alias("n"), F.col("y.n").alias("m")).agg(F.count("*").alias("times"))
    met = pairs.join(alike.alias("s"), F.expr("s.lang = a.lang AND s.one = a.source AND s.other = b.source"))
    p, q, p0, q0 = _share("s.n", "a"), _share("s.m", "b"), _share("0", "a"), _share("0", "b")
    both = f"{_difference(p, q)} - {_difference(p, q0)} - {_difference(p0, q)} + {neither}"
    parts.append(met.select(*ends, F.expr(f"s.times * ({both})").alias("value")))
    values = reduce(DataFrame.unionByName, parts).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    directed = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pair_rows = values.select("lang", directed.alias("d"), "value").select("lang", "d.source", F.lit("pair").alias("part"), "d.item", "value")

    languages = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    in_language = sums.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    own = sums.alias("x").join(groups.alias("a"), F.expr("x.lang = a.lang AND x.source = a.source"))
    met = own.join(in_language.alias("t"), F.expr("x.lang = t.lang AND x.term = t.term")).join(F.broadcast(languages).alias("l"), F.expr("x.lang = l.lang"))
    shares = met.select("x.lang", "x.source", F.lit("term").alias("part"), F.col("x.term").alias("item"), F.expr(_share("x.n", "a")).alias("p"), F.expr(_share("t.n", "l")).alias("q"))
    term_rows = shares.where("p > q").select("lang", "source", "part", "item", F.expr(_difference("p", "q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pair_rows.select("*", rank).unionByName(term_rows.select("*", rank).where(F.col("rank") <= top_terms))
