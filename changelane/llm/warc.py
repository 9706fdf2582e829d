r"""Write web pages to WARC archives and read them back, trusting only records reached from a file's start.

Archives are read in parallel: Spark cuts the files at every ``WARC/1.0``
line, so each piece is a candidate record whose header names where the next
one should start.  A page may itself contain such lines, so candidates are
checked as a chain.  Neighbours that name each other form runs; pointer
jumping over the runs, from the record at offset 0, doubles the covered
distance each time and keeps exactly the records that the chain reaches.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: A payload that very many pages share is looked up in this many portions.
SALTS = 32


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 of the SHA-1 of a string's or binary's bytes."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(id, digest, original): the pages whose payload a page with a larger id also has."""
    small = pages.where(F.octet_length("payload") >= min_bytes).select("id", "digest").where("id IS NOT NULL").distinct()
    originals = small.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    spread = originals.select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = small.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    return salted.join(spread, ["digest", "salt"]).where("id < original").select("id", "digest", "original")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per row to gzipped WARC files in ``folder``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is stored whole; the others become revisit records that
    refer to it.  A null payload is stored as an empty one.  Rows that share id
    and payload get the same kind of record; rows without an id are stored whole.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20]+", "%20").alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    ).withColumn("digest", payload_digest(F.col("payload")))
    marked = rows.join(_revisits(rows, min_revisit_bytes), ["id", "digest"], "left")
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(HTTP_HEAD), F.octet_length("payload"), F.lit(BLANK))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        urn("id"),
        F.lit("WARC-Date: "),
        F.date_format(F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("original"), F.lit(f"WARC-Profile: {PROFILE}\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
    )
    record = F.concat(head, F.octet_length(block), F.lit(BLANK), block)
    marked.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(folder)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """(file, place, body): what follows each magic line; ``place`` orders the pieces of a file."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n"))
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), F.col("value").alias("body"))


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1), F.lit(""))


def _parsed(body: Column, keep_payload: bool) -> list[Column]:
    """A record's fields, ``size`` being what its header says of its own length, magic line excluded."""
    head = F.substring_index(body, BLANK, 1)
    length = _field(head, "Content-Length").try_cast("long")
    start = F.octet_length(head) + 4
    http = F.substring_index(F.substr(body, F.length(head) + 5), BLANK, 1)
    skipped = F.octet_length(http) + 4
    kept = F.least(F.greatest(length - skipped, F.lit(0)), F.octet_length(body)).cast("int")
    payload = F.substr(body.cast("binary"), start + skipped + 1, kept)
    revisit = _field(head, "WARC-Type") == "revisit"
    stated = F.regexp_replace(_field(head, "WARC-Payload-Digest"), "^sha1:", "")
    return [
        (start + length + 4).alias("size"),
        _field(head, "WARC-Type").alias("record_type"),
        _field(head, "WARC-Record-ID").alias("record_id"),
        _field(head, "WARC-Refers-To").alias("refers_to"),
        _field(head, "WARC-Target-URI").alias("url"),
        F.when(revisit, _field(http, "Content-Length").try_cast("long")).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
        F.when(revisit, stated).otherwise(payload_digest(payload)).alias("payload_digest"),
        *([F.when(~revisit, payload).alias("payload")] if keep_payload else []),
    ]


def _offsets(pieces: DataFrame, length: Column) -> DataFrame:
    """Adds ``at``, where a piece's magic line starts in its file, and ``until``, where the piece ends."""
    order = Window.partitionBy("file").orderBy("place")
    until = F.sum(length + len(MAGIC)).over(order) - len(MAGIC)
    return pieces.withColumn("until", until).withColumn("at", F.col("until") - length - len(MAGIC))


def _reached(candidates: DataFrame) -> DataFrame:
    """(file, run, entry): the runs that the chain from offset 0 enters, and where."""
    last = candidates.groupBy("file", "run").agg(F.max_by("next", "at").alias("exit"))
    entries = candidates.select("file", F.col("at").alias("exit"), F.col("run").alias("to"))
    jumps = last.join(entries, ["file", "exit"]).select("file", "run", "to", F.col("exit").alias("entry")).checkpoint()
    reached = candidates.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    while not jumps.isEmpty():
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = reached.unionByName(further).distinct().checkpoint()
        second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("end"), F.col("entry").alias("landing"))
        jumps = jumps.join(second, ["file", "to"]).select("file", "run", F.col("end").alias("to"), F.col("landing").alias("entry")).checkpoint()
    return reached


def read_records(spark: SparkSession, path: str, *, keep_payload: bool = True) -> DataFrame:
    """One row per record of the archives at ``path``, plain or gzipped.

    Columns: file, at (offset in the unpacked file), record_type, record_id,
    refers_to, url, payload_bytes, payload_digest and, on request, payload.
    Bytes and digest are those of the stored payload, for revisit records
    those that the header states.  Only records that a chain of lengths
    reaches from the file's start are returned; one cut short by the end of
    its file is not, and neither is anything behind a wrong length.
    """
    pieces = _pieces(spark, path)
    length = F.octet_length("body")
    parsed = pieces.select("file", "place", length.alias("length"), *_parsed(F.col("body"), keep_payload))
    placed = _offsets(parsed, F.col("length")).withColumn("next", F.col("at") + len(MAGIC) + F.col("size"))
    order = Window.partitionBy("file").orderBy("at")
    follows = F.coalesce(F.lag("next").over(order) == F.col("at"), F.lit(False))
    candidates = (
        placed.withColumn("end", F.max("until").over(Window.partitionBy("file")))
        .where("at >= 0")
        .withColumn("run", F.sum(F.when(follows, 0).otherwise(1)).over(order))
        .drop("place", "length", "size")
        .checkpoint()
    )
    chain = candidates.join(_reached(candidates), ["file", "run"]).where("at >= entry AND next <= end")
    whole = chain.where("next = until")
    fields = [c for c in whole.columns if c not in ("run", "entry", "until", "next", "end")]
    split = chain.where("next > until").select("file", F.col("at").alias("first"), F.col("next").alias("stop")).checkpoint()
    if split.isEmpty():
        return whole.select(fields)
    bodies = _offsets(pieces.join(split.select("file").distinct(), "file", "left_semi"), length)
    parts = bodies.join(split, "file").where("at >= first AND at < stop").groupBy("file", "first")
    joined = parts.agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "body"))).body, MAGIC).alias("body"))
    rejoined = joined.select("file", F.col("first").alias("at"), *_parsed(F.col("body"), keep_payload))
    return whole.select(fields).unionByName(rejoined.select(fields))
