"""Draw the documents of a corpus that look most like a target, by importance weights.

Texts are read as runs of one or more words, and each run falls into one of a
fixed number of buckets by its checksum.  A run that is more frequent in the
target than in the corpus speaks for the documents that hold it.  Random noise
added to the weights turns taking the highest scores into a draw without
replacement in proportion to them.

*Reading runs.*  The distinct words of a portion of text form an Aho-Corasick
automaton, each with its delimiters around it.  Every word has its checksum and
length as its payload, computed once.  A scan of the portion emits the payloads
in order of the text; the checksum of a longer run follows from those of
neighbouring payloads, without its text.  A dictionary never holds more than
one portion's words, however many the corpus has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.llm.storage import new_folder
from changelane.llm.words import TEXT_END, portions

#: Bytes of text that share a dictionary; a longer text has one of its own.
PORTION = 2_000_000


def _appended(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The checksums after as many zero bytes as the table stands for, but for those bytes' own checksum."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _zero_tables() -> list[np.ndarray]:
    """For 1, 2, 4, 8, ... zero bytes: what they make of each byte of a checksum."""
    own = crc32(b"\0")
    tables = [np.array([[crc32(b"\0", b << 8 * place) ^ own for b in range(256)] for place in range(4)], np.uint32)]
    while len(tables) < 31:
        tables.append(_appended(tables[-1].ravel(), tables[-1]).reshape(4, 256))
    return tables


ZEROS = _zero_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of first + second, from the checksum of each and the bytes of the second."""
    crc = first.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> power & 1)
        crc[longer] = _appended(crc[longer], ZEROS[power])
    return crc ^ second


def _portion_buckets(texts: list[bytes], words: int, buckets: int) -> Iterator[bytes]:
    """For each delimited text the buckets of its runs of up to ``words`` words, as 32-bit numbers; runs of one word first."""
    whole = b" " + b" ".join(t + b" " + TEXT_END for t in texts)
    known = list(set(whole.split()) - {TEXT_END})
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    automaton.add_word(TEXT_END.decode(), len(known))
    for i, word in enumerate(known):
        automaton.add_word(f" {word.decode('latin-1')} ", i)
    automaton.make_automaton()
    emitted = np.fromiter(map(itemgetter(1), automaton.iter(whole.decode("latin-1"))), np.int64)
    crcs = np.array([*map(crc32, known), 0], np.uint32)
    after_blank = np.array([*(crc32(b" " + w) for w in known), 0], np.uint32)
    lengths = np.array([*(len(w) + 1 for w in known), 0], np.int64)
    ends = emitted == len(known)
    text = np.cumsum(ends) - ends
    run, place = crcs[emitted], np.flatnonzero(~ends)
    found, owners = [run[place] % buckets], [text[place]]
    for n in range(1, words):
        place = place[place + n < len(emitted)]
        place = place[text[place + n] == text[place]]
        place = place[~ends[place + n]]
        last = emitted[place + n]
        run[place] = joined_crc(run[place], after_blank[last], lengths[last])
        found.append(run[place] % buckets)
        owners.append(text[place])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    places = np.searchsorted(owner[order], np.arange(len(texts) + 1))
    runs = np.concatenate(found).astype("<u4")[order]
    for start, end in zip(places[:-1], places[1:], strict=True):
        yield runs[start:end].tobytes()


def run_buckets(text: Column, words: int, buckets: int) -> Column:
    """The buckets of all runs of 1 to ``words`` words in a text, repeats included, as little-endian 32-bit numbers."""

    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([runs for part in portions(texts, PORTION) for runs in _portion_buckets(part, words, buckets)], pa.binary())

    return read(text)


def _totals(runs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``runs``; every task sends one row for each at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch["runs"].to_pylist()), "<u4"), minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(totals), "n": totals[totals > 0]})

    totals = np.zeros(buckets, np.int64)
    summed = runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log odds of each bucket in the target against the corpus, from counts, floored."""
    buckets, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    odds = ((int(t) + 1) * (in_corpus + buckets) / ((int(s) + 1) * (in_target + buckets)) for s, t in zip(corpus, target, strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in odds], np.int64)


def _weights(runs: Column, gain: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (np.frombuffer(value.as_buffer(), "<u4") for value in texts)
            yield pa.array([int(gain[r].sum()) // len(r) if len(r) else 0 for r in found], pa.int64())

    return weigh(runs)


def resample(
    docs: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20, words: int = 2, buckets: int = 10_000,
    seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id_col, n_features, weight, score, rank): every document's weight, and the rank of those drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, those with the highest scores, equal ones by id; ``rank``
    is null for all others.  ``target`` needs the column ``text_col`` only.  A
    null or empty text has no features and weight 0.  Every row counts, also
    one that repeats another; a null id comes last among equal scores.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "resampling")
    runs = run_buckets(F.col(text_col), words, buckets).alias("runs")
    docs.select(F.col(id_col).alias("id"), runs).write.parquet(f"{folder}/runs")
    read = spark.read.parquet(f"{folder}/runs")
    gain = gains(_totals(read, buckets), _totals(target.select(runs), buckets))
    n_features = (F.octet_length("runs") / 4).cast("long")
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((number.cast("double") + 0.5) / 2**32)))
    weighed = read.select("id", n_features.alias("n_features"), _weights(F.col("runs"), gain).alias("weight"))
    # A text of n words has n + (n - 1) + ... features.
    enough = F.col("n_features") >= sum(max(least_words - n, 0) for n in range(words))
    weighed.select("*", (F.col("weight") + noise).alias("score"), enough.alias("enough")).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    # Scores are whole numbers in a narrow range: this table does not grow with the documents.
    per_score = scores.where("enough").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = per_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    among = F.row_number().over(Window.partitionBy("score", "enough").orderBy(F.asc_nulls_last("id")))
    ranked = scores.withColumn("among", among).join(F.broadcast(before), "score", "left").withColumn("rank", F.col("before") + F.col("among"))
    drawn = F.col("enough") & (F.col("rank") <= F.floor(F.col("all") * percent / 100))
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(drawn, F.col("rank")).alias("rank"))
