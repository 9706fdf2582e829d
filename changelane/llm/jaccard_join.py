"""Link documents whose word n-gram sets are similar, by vertical partitioning of the n-gram order.

N-grams are ordered by a hash and that order is cut into fragments.

*Finding candidates.*  Two sets that are similar enough differ in at most d
n-grams, so of more than d fragments at least one is equal in both.  Sets of
about the same size share the same cuts, and each emits one signature per
fragment; only sets with an equal signature are compared.  A large set emits
its first ``FRAGMENTS`` fragments only: at the threshold more than a third of
all fragments are equal, so that all of these differ has a chance below 1e-12.

*Counting overlaps.*  The sets of candidates are cut into a few broad
fragments.  Overlaps are counted in each fragment separately and summed per
pair, so no task holds a whole group of copies.

*Linking.*  Equal sets are one node.  In each signature's group every set is
first compared with the one that shares most signatures, which stands in the
middle of its copies.  Copies thus cost one comparison each.  Groups that still hold several components then look for links across
them, through the rarest n-grams of their sets, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from changelane.llm.components import components
from changelane.llm.storage import new_folder

FRAGMENTS = 64
#: Sizes from one entry up to the next are cut alike.
SIZES = reduce(lambda sizes, _: [*sizes, max(sizes[-1] + 1, sizes[-1] * 8 // 5)], range(60), [1])
#: Fragments in which overlaps are counted.
COUNTED = 8
#: Sets that meet the same other set in one task.
GROUP = 4_096
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _ngrams(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams of words, of all its words if they are fewer."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    places = len(words) - n + 1
    total = np.full(places, n, np.uint64)
    for i in range(n):
        total = total * ODD + hashes[i : i + places]
    return np.unique(_mixed(total))


def _cut(grams: np.ndarray, fragments: int) -> np.ndarray:
    """Where each fragment of the n-gram order starts in a sorted set."""
    return np.searchsorted((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32), np.arange(fragments + 1))


def _signatures(grams: np.ndarray, percent: int, most: int | None = FRAGMENTS) -> np.ndarray:
    """A hash per fragment, for the first ``most`` fragments or for all."""
    size = len(grams)
    own = int(np.searchsorted(SIZES, size, side="right")) - 1
    least = -(-percent * size // 100)
    out = []
    for level in {own, int(np.searchsorted(SIZES, least, side="right")) - 1}:
        differing = (SIZES[level + 1] - 1) * (100 - percent) // percent
        fragments = differing + 1 + differing // 16
        starts = _cut(grams, fragments)[: most and most + 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(grams[: starts[-1]] + ODD), dtype=np.uint64)])
        parts = sums[starts[1:]] - sums[starts[:-1]]
        filled = starts[1:] > starts[:-1]
        names = _mixed(parts + np.arange(len(parts), dtype=np.uint64) * ODD + np.uint64(level))
        out.append(names[filled] if filled.sum() > (min(differing, most - 8) if most else differing) else names)
    return np.concatenate(out).astype(np.int64)


def _described(text: Column, n: int, percent: int, most: int | None) -> Column:
    """A set's size, two hashes of it as a whole, and its signatures."""

    @F.arrow_udf("struct<size:long,key:long,check:long,signatures:array<long>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [_ngrams(t.as_py() or "", n) for t in texts]
            signatures = [_signatures(s, percent, most) if len(s) else np.empty(0, np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, signatures)])
            total = lambda salt: np.array([_mixed(s ^ salt).sum(dtype=np.uint64) for s in sets], np.uint64).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *signatures])))
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(total(ODD)), pa.array(total(~ODD)), lists]
            yield pa.StructArray.from_arrays(columns, ["size", "key", "check", "signatures"])

    return describe(text)


def _fragments(text: Column, n: int) -> Column:
    """A text's n-gram hashes, cut into the fragments in which overlaps are counted."""

    @F.arrow_udf("array<array<long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [_ngrams(t.as_py(), n) for t in texts]
            yield pa.array([np.split(s.astype(np.int64), _cut(s, COUNTED)[1:-1]) for s in sets], pa.list_(pa.list_(pa.int64())))

    return cut(text)


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is, or hashes like, one of ``ids``, so that few texts need to be shuffled.

    The ids are kept as bits of a table of 2 ** 26, which takes 8 MB however many they are.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(2**26))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = ids.select(bucket.alias("bucket"), position.alias("position")).groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("bucket", bucket).join(F.broadcast(bits), "bucket").where(F.getbit(byte, (position % 8).cast("int")) == 1)
    return found.select(docs.columns)


def _similar(pairs: DataFrame, docs: DataFrame, sizes: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    groups = F.ceil(F.count("*").over(Window.partitionBy("a")) / GROUP)
    dealt = pairs.withColumn("groups", groups).withColumn("group", F.pmod(F.xxhash64("b"), F.col("groups")))
    theirs = dealt.select(F.col("b").alias("id"), "a", "group", F.lit(False).alias("first"))
    own = dealt.select(F.col("a").alias("id"), "a", "group", F.lit(True).alias("first")).distinct()
    meetings = theirs.unionByName(own).groupBy("id").agg(F.collect_set(F.struct("a", "group", "first")).alias("at")).checkpoint()
    sets = _only(docs, meetings).join(meetings, "id").dropDuplicates(["id"]).select("id", "at", _fragments(F.col("text"), n).alias("cut"))
    spread = sets.select("id", F.inline("at"), "cut").select("id", "a", "group", "first", F.posexplode("cut").alias("part", "grams"))
    together = Window.partitionBy("a", "group", "part").orderBy(F.desc("first"))
    counted = spread.select("a", F.col("id").alias("b"), "first", F.size(F.array_intersect("grams", F.first("grams").over(together))).alias("shared"))
    overlaps = counted.where("NOT first").groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    size = lambda c: sizes.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return overlaps.join(size("a"), "a").join(size("b"), "b").where(100 * F.col("shared") >= percent * union).select("a", "b")


def _across(placed: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar, from sets (id, size, component).

    Ordered from rare to common, the n-grams that a similar set may lack are
    too few to fill the start of the order, so similar sets share one there.
    A copy with many changes starts with n-grams of its own and meets nothing.
    """
    sets = _only(docs, placed).join(placed, "id").dropDuplicates(["id"]).select("id", "size", "component", _fragments(F.col("text"), n).alias("cut"))
    grams = sets.select("id", "size", "component", F.explode(F.flatten("cut")).alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    by_id = Window.partitionBy("id")
    shared = grams.join(common, "gram")
    place = F.row_number().over(by_id.orderBy("n", "gram")) + F.col("size") - F.count("*").over(by_id)
    start = F.col("size") - F.ceil(percent * F.col("size") / 100) + 1
    starts = shared.withColumn("place", place).where(F.col("place") <= start).select("gram", "id", "size", "component", (F.col("size") - F.col("place") + 1).alias("left")).checkpoint()
    other = starts.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("id", "size", "component", "left")))
    # From the first n-gram that two sets share, neither has more to share than it has left.
    fits = (100 + percent) * F.least("left", "other_left") >= percent * (F.col("size") + F.col("other_size"))
    met = starts.join(other, "gram").where("component <> other_component AND id < other_id").where(fits)
    return met.select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()


def similar_documents(
    docs: DataFrame, *, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", fragments: int | None = FRAGMENTS
) -> DataFrame:
    """(id_col, n_shingles, component_id): each document's set size and the least id that links reach from it.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z.  A document's set holds its distinct n-grams of ``words``
    words, or all its words as one if they are fewer.  Two documents link when
    their intersection is at least ``percent`` per cent of their union.
    Documents without words have an empty set and link with nothing.  Each row
    gives one row.  Without an id it is compared with nothing and its component
    is null.  Rows that share an id each get the component of their own text.
    ``fragments=None`` has large sets emit all their fragments, which leaves
    nothing to chance and shuffles more.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = new_folder(spark, "ngram-sets")
    docs.select("id", _described(F.col("text"), words, percent, fragments).alias("s")).select("id", "s.*").write.parquet(folder)
    without_id = spark.read.parquet(folder).where("id IS NULL").select("id", "size", F.col("id").alias("component"))
    described = spark.read.parquet(folder).where("id IS NOT NULL")
    docs = docs.where("id IS NOT NULL")
    equal = described.where("size > 0").groupBy("key", "check", "size").agg(F.min("id").alias("node"))
    nodes = equal.select(F.col("node").alias("id"), "size").dropDuplicates(["id"])
    signed = described.join(nodes.select("id"), "id", "left_semi").select("id", F.explode("signatures").alias("signature"))
    group = Window.partitionBy("signature")
    shared = signed.select("signature", "id", F.min("id").over(group).alias("least"), F.max("id").over(group).alias("most"))
    members = shared.where("least < most").select("signature", "id").checkpoint()
    central = F.max(F.struct("met", "id")).over(group)["id"]
    placed = members.withColumn("met", F.count("*").over(Window.partitionBy("id"))).select("id", central.alias("central"))
    pairs = placed.where("id <> central").select(F.col("central").alias("a"), F.col("id").alias("b")).distinct()
    links = _similar(pairs, docs, nodes, words, percent).checkpoint()
    linked = components(links)
    placed = members.join(linked, "id", "left").select("signature", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.withColumn("least", F.min("component").over(group)).withColumn("most", F.max("component").over(group))
    still = apart.where("least < most").select("id", "component").distinct().join(nodes, "id").checkpoint()
    compared = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    further = _similar(_across(still, docs, words, percent).join(compared, ["a", "b"], "left_anti"), docs, nodes, words, percent)
    ends = [still.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")) for end in ("a", "b")]
    bridges = further.join(ends[0], "a").join(ends[1], "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    merged = components(bridges).select(F.col("id").alias("component"), F.col("component").alias("merged"))
    node = described.join(equal, ["key", "check", "size"], "left").select("id", "size", F.coalesce("node", "id").alias("node"))
    grouped = node.join(linked.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    whole = grouped.join(merged, "component", "left")
    found = whole.select("id", "size", F.coalesce("merged", "component").alias("component")).unionByName(without_id)
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
