"""Archives must give back every page, whatever the pages contain."""

import base64
import hashlib

from changelane.llm import warc
from changelane.llm.storage import new_folder

# Made-up pages; some hold text that looks like archive records.
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
PAGES = {
    1: "<p>one</p>",
    2: None,
    3: "",
    4: "<p>one</p>",
    5: f"<pre>{FAKE}</pre>",
    6: "é日本🙂\r\n\r\n\n" * 50,
    7: FAKE,
    8: FAKE * 3 + "WARC/1.0\r\n",
    9: "WARC/WARC/1.0\r\nWARC/1.0\r\nContent-Length: x\r\n\r\n",
    10: "<p>one</p>",
    11: "tail",
}


def pages_frame(spark, pages):
    rows = [(i, f"http://x.example/{i}\n a", h, "extra") for i, h in pages.items()]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def expected(pages, minimum=0):
    texts = {i: (h or "").encode() for i, h in pages.items()}
    out = {}
    for i, raw in texts.items():
        first = max(j for j, other in texts.items() if other == raw)
        revisit = len(raw) >= minimum and first != i
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        out[i] = (len(raw), digest, "revisit" if revisit else "response", f"<urn:page:{first}>" if revisit else None)
    return out


def check(spark, pages, minimum, partitions):
    folder = new_folder(spark, "warc-test")
    warc.write_archives(pages_frame(spark, pages).coalesce(partitions), folder, min_revisit_bytes=minimum)
    rows = warc.read_records(spark, folder).collect()
    want = expected(pages, minimum)
    got = {int(r.record_id[10:-1]): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    assert len(rows) == len(pages) and got == want
    assert all(bytes(r.payload) == (pages[int(r.record_id[10:-1])] or "").encode() for r in rows if r.record_type == "response")


def test_pages_with_records_inside_come_back_whole(spark):
    check(spark, PAGES, 0, 1)
    check(spark, PAGES, 1, 1)


def plain_record(number, payload):
    block = f"HTTP/1.1 200 OK\r\nA: b\r\n\r\n{payload}"
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{number}>\r\n"
    return f"{head}Content-Length: {len(block)}\r\n\r\n{block}"


def test_plain_archive_is_read_in_parts_and_cut_records_are_dropped(spark):
    payloads = {i: (FAKE if i % 7 == 0 else "x") * (i % 5 + 1) for i in range(200)}
    records = [*(plain_record(i, p) for i, p in payloads.items()), plain_record(200, "cut short")[:-6]]
    folder = new_folder(spark, "warc-plain")
    frame = spark.createDataFrame(list(enumerate(records)), "i long, value string")
    frame.coalesce(1).sortWithinPartitions("i").select("value").write.option("lineSep", "\r\n\r\n").text(folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        rows = warc.read_records(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {int(r.record_id[10:-1]): bytes(r.payload).decode() for r in rows} == payloads


def test_no_pages(spark):
    folder = new_folder(spark, "warc-none")
    warc.write_archives(pages_frame(spark, {1: "x"}).where("false"), folder)
    assert warc.read_records(spark, folder).count() == 0
