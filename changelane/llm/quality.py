"""Text quality rules: repetition counts, and compression ratios judged by length.

Repetitive text compresses far better than prose of the same length, noise far
worse.  Ratios depend on length, so the limits are learned per band of length
from documents labelled good, for whole texts and for fixed chunks of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
WINDOW = 8
MULTIPLIERS = np.array(list(accumulate(range(WINDOW - 1), lambda a, _: a * 6364136223846793005 % 2**64, initial=0x9E3779B97F4A7C15)), np.uint64)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes")
RATIOS = ("ratio", "chunk_low", "chunk_high")
MEASURES = pa.struct([*((c, pa.int64()) for c in COUNTS), *((c, pa.float64()) for c in RATIOS)])
#: Bytes of a chunk; the last one covers a text's end and may overlap the one before.
CHUNK = 4_096
#: Bands of length, up to the longest text that a row can hold.
BANDS = 64


def _repeated_words(words: list[bytes]) -> int:
    """Words inside an 8-word window that occurs at least twice, its first place included."""
    if len(words) <= WINDOW:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known) + 1) for w in words), np.uint64, len(words))
    places = len(words) - WINDOW + 1
    windows = sum(ids[i : i + places] * m for i, m in enumerate(MULTIPLIERS))
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = (counts[which] > 1).astype(np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:places] += repeated
    edges[WINDOW:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def _measured(text: str, compressor: zstandard.ZstdCompressor) -> dict[str, float | None]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    starts = [*range(0, len(raw) - CHUNK, CHUNK), len(raw) - CHUNK] if len(raw) > CHUNK else []
    chunks = [len(compressor.compress(raw[i : i + CHUNK])) / CHUNK for i in starts]
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_bytes": len(raw),
        "ratio": len(compressor.compress(raw)) / len(raw) if raw else None,
        "chunk_low": min(chunks, default=None),
        "chunk_high": max(chunks, default=None),
    }


def measures(text: Column) -> Column:
    """A struct of word, symbol and repetition counts and compression ratios; a null text counts as empty."""

    @F.arrow_udf("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,n_bytes:long,ratio:double,chunk_low:double,chunk_high:double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=3)
        for texts in batches:
            yield pa.array([_measured(t.as_py() or "", compressor) for t in texts], MEASURES)

    return measure(text)


def _band(n_bytes: Column) -> Column:
    """Two bands for each doubling of length."""
    return F.floor(2 * F.log2(F.greatest(n_bytes, F.lit(1)))).cast("int")


def _curve(known: dict[int, float]) -> np.ndarray:
    """A limit for every band from those of some bands.

    Ratios fall with length, about as the inverse root of it towards a constant,
    so limits lie on lines over that root: between neighbours, and beyond the
    first and last band with the slope of all.
    """
    root = lambda bands: 2.0 ** (-np.asarray(bands, float) / 4)
    bands = sorted(known, reverse=True)
    x, y, every = root(bands), np.array([known[b] for b in bands]), root(range(BANDS))
    slope = max(0.0, np.polyfit(x, y, 1)[0]) if len(bands) > 1 else 0.0
    return np.interp(every, x, y) + slope * (every - np.clip(every, x[0], x[-1]))


def fit_limits(docs: DataFrame, labels: DataFrame, *, tail: float = 0.01, margin: float = 0.05, least: int = 30) -> DataFrame:
    """(band, low, high): the compression ratios that good documents of each length have.

    ``labels`` holds doc_id and quality, 1 for good.  All good documents count.
    Texts are measured where they lie, so only their measures are shuffled.  A limit lies ``margin`` beyond the ``tail`` quantile.  A band with fewer
    than ``least`` documents gets its limits from the other bands, widened to
    hold its own good documents; if only one band has enough, shorter texts have
    no upper limit.  Chunks are band -1.  One row per band, so the table stays
    small whatever the input.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    seen = docs.select("doc_id", measures(F.col("text")).alias("m")).join(good, "doc_id", "left_semi").select("m.*")
    whole = F.struct(_band(F.col("n_bytes")).alias("band"), F.col("ratio").alias("low"), F.col("ratio").alias("high"))
    chunk = F.struct(F.lit(-1).alias("band"), F.col("chunk_low").alias("low"), F.col("chunk_high").alias("high"))
    found = (
        seen.select(F.inline(F.array(whole, chunk)))
        .where("low IS NOT NULL")
        .groupBy("band")
        .agg(
            (F.percentile_approx("low", tail, 10_000) * (1 - margin)).alias("low"),
            (F.percentile_approx("high", 1 - tail, 10_000) * (1 + margin)).alias("high"),
            F.count("*").alias("n"),
        )
    )
    rows = {r.band: r for r in found.collect()}
    limits = [(-1, rows[-1].low, rows[-1].high)] if -1 in rows and rows[-1].n >= least else []
    full = [b for b, r in rows.items() if b >= 0 and r.n >= least]
    if full:
        lows, highs = (_curve({b: rows[b][side] for b in full}) for side in ("low", "high"))
        if len(full) == 1:
            highs[: full[0]] = np.inf
        for band, (low, high) in enumerate(zip(lows.tolist(), highs.tolist(), strict=True)):
            own = rows.get(band)
            limits.append((band, min(low, own.low), max(high, own.high)) if own else (band, low, high))
    return docs.sparkSession.createDataFrame(limits, "band int, low double, high double")


def judge(docs: DataFrame, limits: DataFrame, *, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """The input with the struct ``quality_measures`` and the verdicts ``base_failed`` and ``kept``.

    A text fails when it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them repeat, or when its compression ratio, or
    that of any of its chunks, lies outside the limits for its length.  Every
    row is judged on its own, so repeated rows get equal verdicts; null and
    empty texts fail.  Columns with the three result names are replaced.
    """
    rows = {r.band: r for r in limits.collect()}
    pairs = [x for b, r in rows.items() for x in (F.lit(b), F.struct(F.lit(r.low).alias("low"), F.lit(r.high).alias("high")))]
    free = F.lit(None).cast("struct<low:double,high:double>")
    limit = lambda band: F.try_element_at(F.create_map(*pairs), band) if pairs else free
    m = F.col("quality_measures")
    n = m["n_words"]
    outside = lambda low, high, lim: F.coalesce((low < lim["low"]) | (high > lim["high"]), F.lit(False))
    odd = outside(m["ratio"], m["ratio"], limit(_band(m["n_bytes"]))) | outside(m["chunk_low"], m["chunk_high"], limit(F.lit(-1)))
    return (
        docs.withColumn("quality_measures", measures(F.col("text")))
        .withColumn("base_failed", (n < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * n))
        .withColumn("kept", ~F.col("base_failed") & ~odd)
    )
