"""Find passages of benchmark texts in training documents, and cut them out.

A benchmark text is cut into windows of consecutive words, and a document word
inside any occurrence of a window is hit.  Documents are read portion by
portion.  Each portion gets an index over its words (see ``word_index``) in
which all windows are searched at once, located and merged into spans.  Words
that no benchmark text has can't be part of an occurrence: they only separate
the indexed stretches, and stretches shorter than the shortest window are left
out of the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.llm.storage import new_folder
from changelane.llm.word_index import WordIndex
from changelane.llm.words import LETTERS_AND_DIGITS, TEXT_END, portions

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes of documents that share an index; a longer document has one of its own.
PORTION = 4_000_000
#: Bytes of benchmark texts that are searched at a time; this bounds what every task has to hold.
BLOCK = 8_000_000
FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])
FOUND_SQL = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


@dataclass
class Windows:
    """Distinct windows as rows of word numbers, zeros before short ones, with the items that each comes from."""

    numbers: dict[bytes, int]
    rows: np.ndarray
    items: list[list[str]]

    @property
    def lengths(self) -> np.ndarray:
        return np.count_nonzero(self.rows, axis=1)


def windows(items: list[tuple[str, str]], size: int) -> Windows:
    """All windows of (item, text) pairs; a text with fewer words, but not none, is one window."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], dict[str, None]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in text.encode().translate(LETTERS_AND_DIGITS).split()]
        for start in range(max(1, len(words) - size + 1) if words else 0):
            owners.setdefault(tuple(words[start : start + size]), {})[item] = None
    rows = np.array([(0,) * (size - len(w)) + w for w in owners], np.int64).reshape(-1, size)
    return Windows(numbers, rows, [list(o) for o in owners.values()])


def _portion_found(texts: list[bytes], wanted: Windows, earlier: list[dict | None]) -> Iterator[dict]:
    """What each delimited text holds of the windows, together with what was found in it before."""
    whole = b" ".join(t + b" " + TEXT_END for t in texts).split()
    numbers = np.fromiter(map((wanted.numbers | {TEXT_END: -1}).get, whole, repeat(0)), np.int64, len(whole))
    ends = np.flatnonzero(numbers < 0)
    starts = np.append(0, ends[:-1] + 1)
    edges = np.zeros(len(numbers) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for text, before in enumerate(earlier):
        for span in before["spans"] if before else ():
            edges[starts[text] + span["start"]] += 1
            edges[starts[text] + span["end"]] -= 1
        if before and before["items"]:
            items[text] = set(before["items"])
    # Stretches of known words, each followed by the 0 or the end of text behind it.
    breaks = np.flatnonzero(numbers <= 0)
    lengths = np.diff(breaks, prepend=-1)
    long_enough = np.repeat(lengths > wanted.lengths.min(initial=numbers.size), lengths)
    place = np.flatnonzero(long_enough)
    if len(place):
        index = WordIndex(np.maximum(numbers[place], 0), len(wanted.numbers))
        low, high = index.search(wanted.rows)
        counts = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = place[index.locate(low[window] + nth)]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + wanted.lengths[window], -1)
        for text, w in np.unique(np.stack([np.searchsorted(ends, at), window], axis=1), axis=0).tolist():
            items.setdefault(text, set()).update(wanted.items[w])
    hit = np.diff(np.cumsum(edges) > 0, prepend=False)
    bounds = np.flatnonzero(hit).reshape(-1, 2)
    # No window reaches over the end of a text, which therefore lies between any two spans of different texts.
    places = np.searchsorted(bounds[:, 0], np.append(starts, len(numbers)))
    for text, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        spans = (bounds[places[text] : places[text + 1]] - start).tolist() if places[text] < places[text + 1] else []
        yield {"n_words": end - start, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items.get(text, ()))}


def _found(text: Column, earlier: Column, wanted: Windows) -> Column:
    @F.arrow_udf(FOUND_SQL)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            known = iter(before.to_pylist())
            yield pa.array([f for part in portions(texts, PORTION) for f in _portion_found(part, wanted, list(islice(known, len(part))))], FOUND)

    return find(text, earlier)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """(id_col, text_col, n_words, spans, items): where each document holds passages of the benchmark.

    ``spans`` are merged, in words from 0, end exclusive; ``items`` are the
    distinct items, as sorted text, of which a window of ``window`` words
    occurs.  Every row gives one row, also if it repeats another or has no id;
    null and empty texts have no words.  A benchmark row without an id or
    without words is never found.  The benchmark is searched in blocks of
    bounded size, each over all documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast(FOUND_SQL).alias("found"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().to_pylist()
        wanted = windows([(r["item"], r["text"]) for r in part], window)
        found = found.select("id", "text", _found(F.col("text"), F.col("found"), wanted).alias("found"))
        if block < blocks - 1:
            folder = new_folder(spark, "passages")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
    return found.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "found.*")


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words in the spans and what stands between these; null stays null."""

    @F.arrow_udf("string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out = []
            for whole, found in zip(texts.to_pylist(), lists.to_pylist(), strict=True):
                if whole and found:
                    places = [m.span() for m in WORD.finditer(whole)]
                    parts, done = [], 0
                    for s in found:
                        parts.append(whole[done : places[s["start"]][0]])
                        done = places[s["end"] - 1][1]
                    whole = "".join([*parts, whole[done:]])
                out.append(whole)
            yield pa.array(out, pa.string())

    return cut(text, spans)
