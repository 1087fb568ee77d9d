"""Web archives (WARC): write captured pages, and read archives back with split records put together again.

A page becomes an HTTP response in chunked transfer framing. Responses longer than ``SEGMENT_BYTES`` are cut into a first
record and continuation records, which may lie anywhere. Of pages with equal content, the one with the smallest id is archived in
full and the others as revisits that refer to it. Reading groups continuations by the record they continue, orders them
by segment number, checks the total length and takes the chunks out of their frames.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.session import fresh_path
from tessera.sources.tables import read_table

SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
ARCHIVE_BYTES = 1 << 24
# Contents on more than one in this many pages are broadcast, so no task gets all of their pages.
HOT_SHARE = 1000
_END = b"\r\n\r\n"
_RECORD_ID = re.compile(r"<urn:page:(-?\d*):([A-Z2-7]{32})>")
_UNSAFE = re.compile(r"[\x00-\x20\x7F]")


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    pieces = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(piece), piece) for piece in [*pieces, b""])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; null if the framing is broken or cut short. Chunk extensions and trailers are skipped."""
    pieces, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        size = body[at:line].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            return None
        at = line + 2 + int(size, 16)
        if at == line + 2:
            return b"".join(pieces)
        if body[at:at + 2] != b"\r\n":
            return None
        pieces.append(body[line + 2:at])
        at += 2
    return None


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    head = [f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in fields.items() if value is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, first: int | None, time: str) -> Iterator[bytes]:
    """The records of one page; ``first`` is the page that holds the same content in full, or null."""
    digest = b32encode(sha1(payload).digest()).decode()
    name = lambda page: f"<urn:page:{'' if page is None else page}:{digest}>"
    uri = _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url or "")
    fields = {"WARC-Record-ID": name(page_id), "WARC-Target-URI": uri, "WARC-Date": time,
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None and first != page_id:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", fields | {"WARC-Refers-To": name(first), "WARC-Profile": profile}, http + b"Content-Length: %d" % len(payload) + _END)
        return
    block = http + b"Transfer-Encoding: chunked" + _END + chunked(payload)
    pieces = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    yield _record("response", fields | ({"WARC-Segment-Number": 1} if len(pieces) > 1 else {}), pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        yield _record("continuation", {
            "WARC-Record-ID": f"<urn:segment:{'' if page_id is None else page_id}:{digest}:{number}>", "WARC-Date": time, "WARC-Target-URI": uri,
            "WARC-Segment-Origin-ID": name(page_id), "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece)


def _archives(time: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack the records of a partition into archives of about ``ARCHIVE_BYTES``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        flush = lambda: pa.RecordBatch.from_arrays([pa.array([_END.join(records)], pa.binary())], ["archive"])
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "first")), strict=True):
                page_id, url, payload, first = (value.as_py() for value in row)
                for record in page_records(page_id, url, payload or b"", first, time):
                    records.append(record)
                    size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()
    return run


def write_archives(pages: DataFrame, uri: str, least_bytes: int = 0, captured: str = "2026-01-01T00:00:00Z", id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html") -> None:
    """Write every page to gzip archives under ``uri``, any folder that Spark can write to.

    Contents of ``least_bytes`` bytes or more are archived in full once, under the smallest id; null contents count as empty.
    Rows without an id are archived too, but no page refers to them. Spaces and control characters in a URL are escaped.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload"),
                        F.when(F.octet_length(payload) >= least_bytes, F.sha2(payload, 256)).alias("content"))
    contents = materialize(rows.where("content IS NOT NULL").groupBy("content").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                           .where("copies > 1"), "contents")
    many = F.col("copies") > pages.count() // HOT_SHARE
    hot = contents.where(many).select("content", F.col("first").alias("hot_first"))
    rest = contents.where(~many).select(F.col("content").alias("key"), "first")
    # What a revisit needs of its payload is its length and digest, so only contents that are rare travel to a join.
    marked = rows.join(F.broadcast(hot), "content", "left")
    key = F.when(F.col("hot_first").isNull(), F.col("content"))
    settled = marked.withColumn("key", F.coalesce(key, F.concat(F.lit("settled "), F.xxhash64("page_id", "url").cast("string"))))
    placed = settled.join(rest, "key", "left").withColumn("first", F.coalesce("hot_first", "first"))
    archives = placed.select("page_id", "url", "payload", "first").mapInArrow(_archives(captured), "archive binary")
    (archives.select(F.col("archive").cast("string")).write.option("lineSep", _END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", 1).text(uri))


def _inflated(content: bytes) -> Iterator[bytes]:
    """The archive in pieces of a megabyte at most; gzip archives may have one member for each record."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    while content:
        member = zlib.decompressobj(31)
        while not member.eof:
            piece = member.decompress(content, 1 << 20)
            if not piece and not member.unconsumed_tail and not member.eof:
                raise ValueError("the archive is cut short")
            content = member.unconsumed_tail
            yield piece
        content = member.unused_data


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Every record's fields, by lower-case name, and block. Raises ``ValueError`` where an archive is damaged."""
    pieces, buffer = _inflated(content), bytearray()

    def reach(size: int) -> bool:
        while len(buffer) < size and (piece := next(pieces, None)) is not None:
            buffer.extend(piece)
        return len(buffer) >= size

    while True:
        while reach(1) and buffer[:1] in b"\r\n":
            del buffer[:len(buffer) - len(buffer.lstrip(b"\r\n"))]
        if not buffer:
            return
        searched = 0
        while (end := buffer.find(_END, searched)) < 0:
            searched = max(len(buffer) - 3, 0)
            if not reach(len(buffer) + 1):
                raise ValueError("a record has no end of its fields")
        version, *lines = buffer[:end].decode("utf-8", "replace").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = fields.get("content-length", "")
        if not version.startswith("WARC/") or not re.fullmatch(r"[0-9]{1,15}", length) or not reach(end + 4 + int(length)):
            raise ValueError("a record is malformed or cut short")
        yield fields, bytes(buffer[end + 4:end + 4 + int(length)])
        del buffer[:end + 4 + int(length)]


def http_payload(block: bytes) -> tuple[dict[str, str], bytes | None]:
    """Header fields of an HTTP response and its body without transfer framing; the body is null if that is broken."""
    head, _, body = block.partition(_END)
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    return fields, unchunked(body) if fields.get("transfer-encoding", "").lower().endswith("chunked") else body


_CAPTURE = "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string, complete boolean"
_SEGMENT = "origin string, number long, total long, url string, digest string, block binary"


def _capture(fields: dict[str, str], kind: str, block: bytes, payloads: bool, whole: bool = True) -> tuple:
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    http, payload = http_payload(block)
    if kind == "revisit":
        length = http.get("content-length", "")
        found = None, int(length) if re.fullmatch(r"[0-9]{1,15}", length) else None, stated, True
    elif payload is None or not whole:
        found = None, None, stated, False
    else:
        digest = b32encode(sha1(payload).digest()).decode()
        found = payload if payloads else None, len(payload), digest, stated in (None, digest)
    return fields.get("warc-record-id"), fields.get("warc-target-uri"), kind, fields.get("warc-refers-to"), *found


def _read(segments: bool, payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The captures that lie in one record, or else the records that are segments of a longer one."""
    schema = _arrow_schema(_SEGMENT if segments else _CAPTURE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                try:
                    for fields, block in archive_records(content.as_py()):
                        kind, number = fields.get("warc-type"), fields.get("warc-segment-number")
                        if segments and number is not None:
                            origin = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
                            total = fields.get("warc-segment-total-length")
                            rows.append((origin, int(number), total and int(total), fields.get("warc-target-uri"), fields.get("warc-payload-digest"), block))
                        elif not segments and number is None and kind in ("response", "revisit"):
                            rows.append(_capture(fields, kind, block, payloads))
                        else:
                            continue
                        size += len(block)
                        if size >= ARCHIVE_BYTES:
                            yield _batch(rows, schema)
                            rows, size = [], 0
                except (ValueError, zlib.error):
                    if not segments:
                        rows.append((None, None, "damaged", None, None, None, None, False))
                yield _batch(rows, schema)
    return run


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, schema.types, strict=True)], schema=schema)


def _assemble(payloads: bool) -> Callable[[pa.Table], pa.Table]:
    """Put the segments of one record in order; it is complete if none is missing and the total length is right."""
    def run(table: pa.Table) -> pa.Table:
        parts = sorted(table.to_pylist(), key=lambda part: part["number"])
        block = b"".join(part["block"] for part in parts)
        whole = [part["number"] for part in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(block)
        fields = {"warc-record-id": parts[0]["origin"], "warc-target-uri": parts[0]["url"], "warc-payload-digest": parts[0]["digest"] or ""}
        rows = [_capture(fields, "response", block, payloads, whole)] * parts[0]["copies"]
        return pa.Table.from_batches([_batch(rows, _arrow_schema(_CAPTURE))])
    return run


def read_archives(spark: SparkSession, uri: str, payloads: bool = True) -> DataFrame:
    """One row for each captured response or revisit in the archives under ``uri``, plain or gzip.

    ``record_id`` and ``refers_to`` (for revisits) are record names; ``payload`` is the body without transfer framing, null for
    revisits or without ``payloads``; ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) describe it, for revisits as their record
    states them. ``complete`` is false where a segment is missing, a total length or digest does not fit or framing is broken; the
    payload is then null, or as found if only the digest differs. A damaged archive gives what comes before the
    damage and a row of type ``damaged``. Records of other types are skipped. Repeated records are all returned.
    """
    files = spark.read.format("binaryFile").load(uri).select("content")
    single = files.mapInArrow(_read(False, payloads), _CAPTURE)
    segments = files.mapInArrow(_read(True, payloads), _SEGMENT)
    unique = segments.groupBy("origin", "number").agg(*[F.first(c).alias(c) for c in ("total", "url", "digest", "block")], F.count("*").alias("copies"))
    return single.union(unique.groupBy("origin").applyInArrow(_assemble(payloads), _CAPTURE))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each page became."""
    uri = fresh_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), uri)
    page = lambda record: F.regexp_extract(record, _RECORD_ID.pattern, 1).try_cast("long")
    return read_archives(spark, uri, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "url", "complete")
