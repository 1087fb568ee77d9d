import gzip
import hashlib
from base64 import b32encode

from pyspark.sql import functions as F

from tessera.llm import warc as W

SCHEMA = "page_id long, url string, html string, content string, first int"


def archived(spark, rows, uri, **options):
    frame = spark.createDataFrame([(i, url, html, "x", 0) for i, url, html in rows], SCHEMA).repartition(4)
    W.write_archives(frame, uri, **options)
    page = lambda record: F.regexp_extract(record, W._RECORD_ID.pattern, 1).try_cast("long").alias(record)
    return W.read_archives(spark, uri).select(page("record_id"), "url", "record_type", page("refers_to"), "payload", "payload_bytes", "payload_digest", "complete").collect()


def test_round_trip_of_odd_pages(spark, scratch):
    same = "<p>ünï\r\n\r\nWARC/1.1\r\nWARC-Type: response</p>" * 3000
    rows = [(i, f"https://a.example/{i}", same) for i in range(50, 0, -1)]
    rows += [(100 + i, "u", "é" * n) for i, n in enumerate((1, 16_383, 16_384, 100_000, 3_000_000))]
    rows += [(200, None, None), (201, "two words\r\nX: 1", ""), (None, "u", "no id"), (None, "u", "no id"), (300, "u", "twice" * 20_000), (300, "u", "twice" * 20_000)]
    found = archived(spark, rows, f"{scratch}/archives")
    assert len(found) == len(rows) and all(r.complete for r in found)
    text = {i: (html or "").encode() for i, _, html in rows}
    first = {}
    for i in sorted(i for i in text if i is not None):
        first.setdefault(text[i], i)
    for r in found:
        payload = text[r.record_id]
        own = first.get(payload, r.record_id) == r.record_id
        assert (r.record_type, r.refers_to) == (("response", None) if own else ("revisit", first[payload]))
        assert r.payload == (bytearray(payload) if own else None)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
    assert next(r.url for r in found if r.record_id == 201) == "two%20words%0D%0AX:%201"


def test_small_contents_are_all_archived(spark, scratch):
    found = archived(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], f"{scratch}/archives", least_bytes=3)
    assert {r.record_id: r.refers_to for r in found} == {1: None, 2: None, 3: None, 4: 3}


def test_foreign_and_damaged_archives(spark, tmp_path):
    def record(kind, block, **fields):
        lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"

    plain = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nwhole"
    framed = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;name=v\r\nab\r\r\n2\r\n\nc\r\n0\r\nTrailer: 1\r\n\r\n"
    split = [record("response", framed[:20], WARC_Record_ID="<b>", WARC_Segment_Number=1)]
    split += [record("continuation", framed[20:60], WARC_Record_ID="<c>", WARC_Segment_Origin_ID="<b>", WARC_Segment_Number=2)]
    split += [record("continuation", framed[60:], WARC_Record_ID="<d>", WARC_Segment_Origin_ID="<b>", WARC_Segment_Number=3, WARC_Segment_Total_Length=len(framed))]
    lost = record("response", framed[:20], WARC_Record_ID="<e>", WARC_Segment_Number=1)
    members = [record("warcinfo", b"software: x"), record("response", plain, WARC_Record_ID="<a>"), split[2]]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "plain.warc").write_bytes(split[1] + lost + split[0])
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record("response", plain, WARC_Record_ID="<f>") * 2)[:-30])
    found = {(r.record_id, r.record_type): (r.payload and bytes(r.payload), r.complete) for r in W.read_archives(spark, str(tmp_path)).collect()}
    assert found.pop(("<f>", "response"), (b"whole", True)) == (b"whole", True)
    assert found == {("<a>", "response"): (b"whole", True), ("<b>", "response"): (b"ab\r\nc", True),
                     ("<e>", "response"): (None, False), (None, "damaged"): (None, False)}


def test_chunked_framing():
    for payload in (b"", b"x", b"\r\n0\r\n\r\n" * 5000):
        assert W.unchunked(W.chunked(payload)) == payload
    assert W.unchunked(W.chunked(b"abc")[:-8]) is None
    assert W.unchunked(b"zz\r\nabc\r\n0\r\n\r\n") is None


def test_no_pages(spark, scratch):
    assert archived(spark, [], f"{scratch}/archives") == []
