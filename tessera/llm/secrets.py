"""Secrets in texts, also where they are encoded.

Every text is scanned for credentials as it stands. Runs that look URL-encoded, Unicode-escaped or base64-encoded are
decoded, unpacked where they hold compressed data, and put on a worklist of further layers, which are scanned
and searched for runs in the same way until nothing new turns up. A layer met before at the same place is not opened again.
Every find is mapped back to the span of the original text that holds it.
"""

from __future__ import annotations

import base64
import gzip
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_SEPARATOR = re.compile(r"[/_-]")
# A run that ends its line, or one that begins a line.
_LINE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}+(?=\r?\n)|(?<=\n)[A-Za-z0-9+/_-]+={0,2}")
_BREAK = re.compile(r"\r?\n")
_INVALID = re.compile("[\udc80-\udcff]")

# A layer: its text, and for each of its characters the original span it comes from. ``None`` is the original itself.
Origin = list[tuple[int, int]] | None
Span = tuple[int, int, str]


def scan(text: str) -> Iterator[Span]:
    """Start, end and kind of the secrets that stand openly in a text; matches of a kind do not overlap."""
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= 6:
            yield *match.span(), "assign"
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            if len(match[0]) >= 20:
                yield *match.span(), "access"
    for match in _HEX.finditer(text):
        yield *match.span(), "hex"


def _unescaped(text: str, origin: Origin) -> tuple[str, Origin] | None:
    """The text with its URL and Unicode escapes resolved, if it has any."""
    parts, spans, at = [], [], 0
    own = (lambda a, b: (a, b)) if origin is None else (lambda a, b: (origin[a][0], origin[b - 1][1]))
    for match in _ESCAPES.finditer(text):
        start, end = match.span()
        if match[0][0] == "%":
            decoded = bytes.fromhex(match[0].replace("%", "")).decode("utf-8", "replace")
            sizes = [3 * len(c.encode()) if c != "\ufffd" else 3 for c in decoded]
        else:
            decoded = "".join(chr(int(code, 16)) for code in match[0].split("\\u")[1:])
            sizes = [6] * len(decoded)
        parts += [text[at:start], decoded]
        spans += [own(i, i + 1) for i in range(at, start)]
        for size in sizes:
            spans.append(own(min(start, end - 1), min(start + size, end) if start < end else end))
            start += size
        at = end
    if not parts:
        return None
    spans += [own(i, i + 1) for i in range(at, len(text))]
    return "".join(parts) + text[at:], spans


def _unpacked(data: bytes) -> bytes | None:
    """The content of gzip or zlib data; None for anything else."""
    try:
        if data[:2] == b"\x1f\x8b":
            return gzip.decompress(data)
        if data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2], "big") % 31 == 0:
            return zlib.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None
    return None


def _decoded(run: str) -> Iterator[tuple[int, str, bool]]:
    """The texts encoded in the ends of a base64 run: where each part starts, its text, and whether it was compressed.

    A path may stand before the encoded part, so it may also start behind each ``/``, ``-`` and ``_``. Starts a multiple of four apart
    share their bytes, which are decoded once.
    """
    starts = [0, *(m.end() for m in _SEPARATOR.finditer(run) if len(run) - m.end() >= 16)]
    plain = run.replace("-", "+").replace("_", "/")
    for phase in range(4):
        own = [start for start in starts if start % 4 == phase]
        if not own:
            continue
        part = plain[own[0]:]
        data = base64.b64decode(part[:len(part) - (len(part) % 4 == 1)] + "=" * (-len(part) % 4 % 3))
        whole = data.decode("utf-8", "surrogateescape")
        invalid = _INVALID.search(whole[::-1])
        valid = 0 if invalid is None else len(data) - len(whole[len(whole) - invalid.start():].encode())
        open_text = False
        for start in own:
            at = (start - own[0]) // 4 * 3
            if data[at:at + 1] in (b"\x1f", b"\x78") and (packed := _unpacked(data[at:])) is not None:
                try:
                    yield start, packed.decode(), True
                except UnicodeDecodeError:
                    pass
            elif at >= valid and not open_text:
                open_text = True
                yield start, data[at:].decode(), False


def _base64_layers(text: str, origin: Origin) -> Iterator[tuple[str, Origin]]:
    own = (lambda a, b: (a, b)) if origin is None else (lambda a, b: (origin[a][0], origin[b - 1][1]))
    for match in _BASE64.finditer(text):
        run = match[0].rstrip("=")
        if run.isalpha() and (run.islower() or run[1:].islower()):
            continue
        for start, layer, _ in _decoded(run):
            yield layer, [own(match.start() + start, match.end())] * len(layer)
    for block in _wrapped(text):
        ends = list(accumulate(len(text[a:b].rstrip("=")) for a, b in block))
        for start, layer, packed in _decoded("".join(text[a:b].rstrip("=") for a, b in block)):
            first = bisect_right(ends, start)
            begin = block[first][0] + start - (ends[first - 1] if first else 0)
            if packed:
                yield layer, [own(begin, block[-1][1])] * len(layer)
                continue
            # Each character comes from the lines that hold its bytes.
            spans, at = [], 0
            for c in layer:
                size = len(c.encode())
                low, high = (bisect_right(ends, min(start + i, ends[-1] - 1)) for i in (at * 4 // 3, ((at + size) * 8 - 1) // 6))
                spans.append(own(begin if low == first else block[low][0], block[high][1]))
                at += size
            yield layer, spans


def _wrapped(text: str) -> Iterator[list[tuple[int, int]]]:
    """Base64 that is wrapped over lines: the spans of its lines. All but the first and last are equally long."""
    block: list[tuple[int, int]] = []
    for match in _LINE.finditer(text):
        start, end = match.span()
        full = block[1][1] - block[1][0] if len(block) > 1 else None
        if block and _BREAK.fullmatch(text, block[-1][1], start) and (full is None or block[-1][1] - block[-1][0] == full >= end - start):
            block.append((start, end))
            continue
        if len(block) > 1:
            yield from _with_and_without_last(block)
        block = [(start, end)] if end - start >= 16 else []
    if len(block) > 1:
        yield from _with_and_without_last(block)


def _with_and_without_last(block: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """The last line may be a word of the text that follows."""
    yield block
    if len(block) > 2:
        yield block[:-1]


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The secrets that stand openly in ``text``, and all secrets with those of its encoded layers, in order.

    A secret inside base64 spans its encoded run or lines, one inside compressed data all of that; one with escapes spans them
    exactly. If a line break cuts an encoded secret, its first part may be listed as well.
    """
    order = lambda span: (span[0], KINDS.index(span[2]), span[1])
    base = sorted(scan(text), key=order)
    found, met, worklist = set(base), set(), [(text, None)]
    while worklist:
        layer, origin = worklist.pop()
        if origin is not None:
            found.update((origin[a][0], origin[b - 1][1], kind) for a, b, kind in scan(layer))
        plain = _unescaped(layer, origin)
        for inner in ([plain] if plain else []) + list(_base64_layers(layer, origin)):
            place = (inner[0], tuple(inner[1]))
            if inner[0] and place not in met:
                met.add(place)
                worklist.append(inner)
    return base, sorted(found, key=order)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(text or "") for text in batch.column("text").to_pylist()]
        counts = [pa.array([sum(kind == k for _, _, k in base) for base, _ in found], pa.int64()) for kind in KINDS]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), *counts, pa.array([_joined(base) for base, _ in found], pa.string()),
            pa.array([_joined(spans) for _, spans in found], pa.string())],
            ["id", *(f"n_{kind}" for kind in KINDS), "open_spans", "spans"])


def scan_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every row: counts of the open ones by kind, ``open_spans``, and all ``spans``.

    Spans read ``kind:start:end`` in code points, end exclusive, joined by commas in order. Null and empty
    texts have none. Every row gives one row, repeated rows and null ids included; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_find, f"id {kind}, n_assign long, n_access long, n_hex long, open_spans string, spans string")
            .withColumnRenamed("id", id_column))


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the open ones."""
    found = scan_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.encode("open_spans", "utf-8"), 256).alias("base_sha256"), "spans")
