"""Pack tokenised documents into as few sequences of fixed length as possible.

Only how many pieces there are of each length matters for where they go, so the
plan is made from that histogram, which never has more rows than a sequence has
tokens.  Pieces above a third of a sequence are matched first: from long to
short, each joins the single piece that leaves it the least room to spare, so
that at most two share a sequence.  Shorter pieces then go, from long to short,
into the smallest gap that takes them.  The plan says which of the pieces of a length, by rank, go where; Spark
ranks the pieces and looks their places up.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changelane.llm.storage import new_folder

#: Words that a task remembers; it starts anew beyond this number.
REMEMBERED = 400_000
PUNCTUATION = "!#$%&()*+,-./:;<=>?@[]^_`{|}~"
PUNCTUATION_BYTES = PUNCTUATION.encode()
#: Byte-level vocabularies write bytes that do not print as letters from U+0100 on, in order.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
BYTE_LETTERS = "".join(chr(256 + HIDDEN.index(b)) if b in HIDDEN else chr(b) for b in range(256))
#: The greatest byte of letters up to U+00FF, which normalising only changes from upper to lower case, one by one.
LATIN = 0xC3
#: Ranks of a length are counted in this many portions.
PORTIONS = 64


class _Words(dict[bytes, bytes]):
    """Ids of words in UTF-8, as little-endian 32-bit numbers, each encoded when it is first asked for.

    The tokenizer drops white space, so words can be encoded one by one.
    Letters and the punctuation behind them never share a token, so they are
    looked up on their own; anything else takes the tokenizer's own way.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(PUNCTUATION_BYTES)
        # True for ASCII letters only.
        if core.isalpha():
            ids = self._ids(word.decode()) if core == word else self[core] + self[word[len(core) :]]
        else:
            ids = self._others(word)
        self[word] = ids
        return ids

    def _others(self, word: bytes) -> bytes:
        """The ids of a word that has more than ASCII letters before its punctuation."""
        plain = word.decode()
        if not word.isascii():
            plain = plain.lower() if max(word) <= LATIN else self.tokenizer.normalizer.normalize_str(plain)
        # Normalised first, since a letter may turn into one with a mark that shares a token with what follows.
        core = plain.rstrip(PUNCTUATION)
        if not core.isalpha():
            return b"".join([self._ids(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)])
        if core == plain:
            return self._ids(charmap_decode(plain.encode(), "strict", BYTE_LETTERS)[0])
        return self[core.encode()] + self[plain[len(core) :].encode()]

    def _ids(self, part: str) -> bytes:
        """The ids of a part that no token crosses, in the vocabulary's letters for bytes."""
        return array("I", [t.id for t in self.tokenize(part)]).tobytes()

    def encoded(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        # Of bytes, only ASCII is turned to lower case or taken as white space.
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _pieces(text: Column, path: str, capacity: int, end_id: int) -> Column:
    @F.arrow_udf("array<struct<length:long,ids_crc32:long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())]))
        known, end = _Words(path), struct.pack("<I", end_id)
        for texts in batches:
            out = []
            for t in texts:
                ids = known.encoded(t.as_py() or "") + end
                parts = (ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))
                out.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for p in parts])
            yield pa.array(out, kind)

    return cut(text)


#: A run places ``count`` pieces of one length: (length, first_rank, count, first_sequence, offset).
Run = tuple[int, int, int, int, int]
#: For each size of gap, the sequences that have it, as (first_sequence, count).
Gaps = list[list[tuple[int, int]]]


def match_large(counts: dict[int, int], capacity: int) -> tuple[list[Run], Gaps, int]:
    """Place the pieces above a third of the capacity, at most two to a sequence.

    Returns the runs, the gaps left and the number of sequences opened.
    """
    runs: list[Run] = []
    single: Gaps = [[] for _ in range(capacity + 1)]
    gaps: Gaps = [[] for _ in range(capacity + 1)]
    opened = 0
    for length in sorted((n for n in counts if 3 * n > capacity), reverse=True):
        left, rank = counts[length], 0

        def place(n: int, sequence: int, offset: int) -> None:
            nonlocal left, rank
            runs.append((length, rank, n, sequence, offset))
            rank, left = rank + n, left - n

        for gap in range(length, capacity):
            while left and single[gap]:
                first, free = single[gap].pop()
                matched = min(free, left)
                place(matched, first, capacity - gap)
                gaps[gap - length].append((first, matched))
                if free > matched:
                    single[gap].append((first + matched, free - matched))
        if 2 * length <= capacity and (pairs := left // 2):
            for offset in (0, length):
                place(pairs, opened, offset)
            gaps[capacity - 2 * length].append((opened, pairs))
            opened += pairs
        if alone := left:
            place(alone, opened, 0)
            single[capacity - length].append((opened, alone))
            opened += alone
    return runs, [a + b for a, b in zip(single, gaps, strict=True)], opened


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every piece.

    ``counts`` says how many pieces each length from 1 to ``capacity`` has.
    Pieces of one length with ranks first_rank, first_rank + 1, ... go to
    sequences first_sequence, first_sequence + 1, ... at the same offset.
    """
    runs, gaps, opened = match_large(counts, capacity)
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        left, rank = counts[length], 0
        for gap in range(length, capacity + 1):
            while left and (gaps[gap] or gap == capacity):
                fit = gap // length
                if gap == capacity:
                    first, free = opened, -(-left // fit)
                    opened += free
                else:
                    first, free = gaps[gap].pop()
                filled = min(free, left // fit)
                last = min(left - filled * fit, fit - 1) if filled < free else 0
                for n, of, each in ((filled, first, fit), (1 if last else 0, first + filled, last)):
                    if n:
                        for i in range(each):
                            runs.append((length, rank, n, of, capacity - gap + i * length))
                            rank += n
                        left -= n * each
                        gaps[gap - each * length].append((of, n))
                rest = free - filled - bool(last)
                if rest:
                    gaps[gap].append((first + filled + bool(last), rest))
    return runs


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2_048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, piece, start, length, ids_crc32, sequence_id, offset): where every document's tokens go.

    A document's tokens are its ids and ``end_id``; a null or empty text has
    the latter only.  Documents of more than ``capacity`` tokens are cut into
    pieces of that many, the last one shorter.  Each sequence is filled without
    gaps from offset 0.  Repeated rows and null ids are packed like others.
    ``tokenizer_path`` names a file that every executor can read.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token-pieces")
    cut = docs.select(F.col(id_col).alias("id"), _pieces(F.col(text_col), tokenizer_path, capacity, end_id).alias("pieces"))
    portion = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(PORTIONS)).alias("portion")
    cut.select("id", F.posexplode("pieces").alias("piece", "p")).select("id", "piece", "p.*").select("*", portion).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    portions = pieces.groupBy("length", "portion").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("portion").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = {r.length: r.n for r in portions.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(plan(counts, capacity), "length long, first_rank long, n long, first_sequence long, offset long")
    rank = F.row_number().over(Window.partitionBy("length", "portion").orderBy("id", "piece")) - 1
    # Both tables are bounded by the capacity, whatever the number of documents.
    ranked = pieces.withColumn("rank", rank).join(F.broadcast(portions.select("length", "portion", before.alias("before"))), ["length", "portion"])
    placed = ranked.withColumn("rank", F.col("rank") + F.col("before")).join(F.broadcast(runs), "length")
    inside = placed.where("rank >= first_rank AND rank < first_rank + n")
    return inside.select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )
