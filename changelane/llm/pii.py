r"""Find personal data and secrets by patterns of form, then by the contexts in which they stand.

Some kinds have a form that proves them: mail addresses, network addresses,
payment cards and phone numbers.  These are seeds.  So are keys: some issuers
give theirs a prefix that proves them, but a long hexadecimal number may as
well be a checksum.  Such numbers, and other identifiers such as account
numbers, are given away by the wording before them.  So the words before seeds become patterns, and a graph links
patterns with the values they precede, over all documents.  A pattern is as good
as the share of its places that seeds follow; other codes and ordinary words
count against it.  Codes behind a good pattern are known from then on and
may lead to more patterns in the next round, but never speak for the pattern
that made them known.  They are reported under the kind that the pattern
mostly precedes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.llm.storage import new_folder

#: Kinds whose form proves them.
KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that fails from its start fails from inside too, so matches are only tried at its start.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Something that may be a code: a run of letters, digits and joiners with a digit.
CODE = re.compile(r"(?<![\w./-])[A-Za-z_./-]*+[0-9][\w./-]*+")
#: Keys with the prefixes that some issuers give theirs.
ISSUED = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{36,}|sk-[\w-]{20,}|xox[abprs]-[\w-]{10,}|AIza[\w-]{35}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")
#: Words before a long hexadecimal number that is no secret.
PUBLIC = frozenset("commit revision checksum digest hash sha sha1 sha256 md5 crc etag uuid guid".split())
#: Slots for the hashes of patterns; bounds what every task needs to know of them.
SLOTS = 1 << 22
#: Counts of patterns that a task holds before it hands them on.
HELD = 100_000
#: ``kind`` is what the form proves, ``seed`` what the value counts as when patterns are judged.
SPAN = pa.struct([("kind", pa.string()), ("seed", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()), ("value", pa.string())])
SPAN_SQL = "array<struct<kind:string,seed:string,start:long,end:long,pattern:string,value:string>>"


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _mails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        name = text[done:at]
        start = done + len(name.rstrip(MAIL_NAME))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def seeds(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all values whose form proves them, in order of start and kind."""
    found = [(start, 0, end) for start, end in _mails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def _pattern(text: str, start: int) -> str | None:
    """The two words before a place, letters in lower case and digits alike; None if there are fewer."""
    width, words = 80, []
    while len(words) < 3 and width < 4 * start + 80:
        # Only with a third word in sight are the last two surely whole.
        words = text[max(0, start - width) : start].rstrip().rstrip("\"'(").rsplit(None, 2)
        width *= 4
    return re.sub(r"[0-9]+", "0", " ".join(words[-2:]).lower()) if len(words) > 1 else None


def _may_be_key(value: str, pattern: str | None) -> bool:
    return HEXADECIMAL.fullmatch(value) is not None and PUBLIC.isdisjoint(re.findall(r"[a-z]+", pattern or ""))


def _spans(text: str) -> list[dict[str, object]]:
    if not any(map(text.__contains__, "0123456789@")):
        return []
    sure = seeds(text)
    out = [{"kind": k, "seed": k, "start": s, "end": e, "pattern": _pattern(text, s), "value": text[s:e]} for s, k, e in sure]
    ends = iter([*sorted((s, e) for s, _, e in sure), (len(text) + 1, len(text) + 1)])
    start, end = next(ends)
    for m in CODE.finditer(text):
        while end <= m.start():
            start, end = next(ends)
        value = m[0].rstrip("./-")
        issued = ISSUED.fullmatch(value) is not None
        if m.start() + len(value) <= start and (issued or sum(map(str.isdigit, value)) >= 5):
            pattern = _pattern(text, m.start())
            seed = SECRET if issued or _may_be_key(value, pattern) else None
            out.append({"kind": SECRET if issued else None, "seed": seed, "start": m.start(), "end": m.start() + len(value), "pattern": pattern, "value": value})
    return out


def _found(text: Column) -> Column:
    @F.arrow_udf(SPAN_SQL)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_spans(t.as_py() or "") for t in texts], pa.list_(SPAN))

    return find(text)


def _places(text: DataFrame, slots: bytes) -> DataFrame:
    """(pattern, n_places): how often any word follows a pattern, for patterns whose hash has a slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        table = lambda: pa.record_batch({"pattern": pa.array(held, pa.string()), "n_places": pa.array(held.values(), pa.int64())})
        for batch in batches:
            for t in batch["text"]:
                words = re.sub(r"[0-9]+", "0", (t.as_py() or "").lower()).split()
                pairs = map(" ".join, zip(words, words[1:-1], strict=False))
                held.update(p for p in pairs if slots[crc32(p.encode()) % SLOTS])
            if len(held) > HELD:
                yield table()
                held = Counter()
        yield table()

    return text.select("text").mapInArrow(count, "pattern string, n_places long").groupBy("pattern").agg(F.sum("n_places").alias("n_places"))


def _good_patterns(mentions: DataFrame, text: DataFrame, rounds: int, least_score: float, least_seeds: int) -> DataFrame:
    """(pattern, kind): wordings that nearly always precede personal data."""
    edges = mentions.where("pattern IS NOT NULL").groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("n"))
    per_pattern = edges.groupBy("pattern").agg(F.count("*").alias("n_values"), F.sum("n").alias("n_found")).where(F.col("n_values") >= least_seeds).checkpoint()
    slots = bytearray(SLOTS)
    for slot in per_pattern.select((F.crc32("pattern") % SLOTS).alias("slot")).distinct().toArrow()["slot"].to_numpy():
        slots[slot] = 1
    totals = per_pattern.join(_places(text, bytes(slots)), "pattern", "left").select("pattern", "n_found", F.greatest("n_found", "n_places").alias("total"))
    edges = edges.join(totals.where(F.col("n_found") >= least_score * F.col("total")), "pattern").drop("n_found").checkpoint()
    good = edges.select("pattern", F.col("seed").alias("kind")).where("false")
    for _ in range(rounds):
        marked = edges.join(good, "pattern", "left")
        by_value = marked.groupBy("value").agg(F.count("kind").alias("n_good"), F.mode("kind", True).alias("value_kind"))
        others = F.col("n_good") - F.col("kind").isNotNull().cast("int")
        known = F.coalesce("seed", F.when(others > 0, F.col("value_kind")))
        judged = marked.join(by_value, "value").select("pattern", "n", "total", known.alias("known"))
        score = F.sum(F.when(F.col("known").isNotNull(), F.col("n")).otherwise(0)) / F.first("total")
        scored = judged.groupBy("pattern").agg(score.alias("score"), F.count("known").alias("n_known"), F.mode("known", True).alias("kind"))
        good = scored.where((F.col("score") >= least_score) & (F.col("n_known") >= least_seeds)).select("pattern", "kind").checkpoint()
    return good


def find_personal_data(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, least_score: float = 0.8, least_seeds: int = 3
) -> DataFrame:
    """(id_col, text_hash, base, spans): where each document holds personal data.

    ``base`` has the spans of ``KINDS``, ``spans`` these, issued keys and all
    that context gives away; both are arrays of (start, order, end, kind), in code
    points, end exclusive, sorted by start and kind.  A pattern counts when it
    precedes at least ``least_seeds`` different known values and these follow it
    in at least ``least_score`` of its places.  Each row gives one row; null and empty texts have no
    spans.  ``text_hash`` tells texts apart where ids repeat.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "personal-data")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), _found(text).alias("found")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    mentions = rows.where(F.size("found") > 0).select("id", "text_hash", F.inline("found"))
    good = _good_patterns(mentions, docs.select(text.alias("text")), rounds, least_score, least_seeds)
    span = lambda start, end, kind: F.struct(start.alias("start"), F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), kind).alias("order"), end.alias("end"), kind.alias("kind"))
    codes = mentions.where("kind IS NULL").drop("kind").join(good, "pattern")
    more = codes.groupBy("id", "text_hash").agg(F.collect_set(span(F.col("start"), F.col("end"), F.col("kind"))).alias("more"))
    of_kinds = lambda *kinds: F.transform(F.filter("found", lambda x: x["kind"].isin(*kinds)), lambda x: span(x["start"], x["end"], x["kind"]))
    joined = rows.select("id", "text_hash", of_kinds(*KINDS).alias("base"), of_kinds(SECRET).alias("issued")).alias("r").join(more.alias("m"), F.expr("r.id <=> m.id AND r.text_hash = m.text_hash"), "left")
    spans = F.array_sort(F.concat("base", "issued", F.coalesce("more", F.array().cast("array<struct<start:long,order:long,end:long,kind:string>>"))))
    return joined.select(F.col("r.id").alias(id_col), F.col("r.text_hash").alias("text_hash"), "base", spans.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""

    @F.arrow_udf("string")
    def mask(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out = []
            for value, found in zip(texts, lists.to_pylist(), strict=True):
                if not found or not value.is_valid:
                    out.append(value.as_py())
                    continue
                whole, parts, done = value.as_py(), [], 0
                for s in found:
                    if s["start"] >= done:
                        parts += [whole[done : s["start"]], f"<{s['kind']}>"]
                    done = max(done, s["end"])
                out.append("".join([*parts, whole[done:]]))
            yield pa.array(out, pa.string())

    return mask(text, spans)
