"""Byte-level BPE by dynamic programming over prefixes.

For a fixed vocabulary the encoding of a byte string is settled by one number per prefix: the last token
of that prefix's encoding. A token may end a prefix only if the two tokens at the seam stay apart when
their bytes are encoded together, and exactly one token of each prefix passes that test. Walking back over the last tokens
gives the encoding. Because a prefix never depends on what follows, bytes can be appended without encoding
anything again, and after an edit only the bytes near it need new last tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Most texts, and most pairs of tokens, whose encoding a Python worker remembers; about a hundred megabytes each at most.
REMEMBERED = 1 << 19


class Vocabulary:
    """Tokens by rank, with what the prefix method needs: tokens ending at a byte, and pairs that stay apart."""

    def __init__(self, rank_lines: bytes) -> None:
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._pieces = _Remembered(self.encode_piece)
        self._stretches = _Remembered(lambda text: self._matches(" " + text))
        self._apart = _Seams(self)
        self._endings = ahocorasick.Automaton()
        self._halves: dict[int, tuple[int, int]] = {}
        for token, rank in self.ranks.items():
            halves = self._merged(token, rank)
            if len(halves) == 2:
                self._halves[rank] = (self.ranks[halves[0]], self.ranks[halves[1]])
            if len(halves) == 2 or len(token) == 1:
                self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()

    def _merged(self, token: bytes, rank: int) -> list[bytes]:
        """The parts of a token just before its own, last merge: lowest-ranked neighbours join first."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == rank:
                break
            at = joined.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their joint bytes.

        Looks back through the merges that built them. At no time may the two parts that then met at the
        seam have been due to join before the next merge took one of them away.
        """
        tokens, until = self.tokens, len(self.ranks)
        while True:
            if self.ranks.get(tokens[left] + tokens[right], until) < until:
                return False
            later = left if left > right else right
            if later not in self._halves:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                until, right = right + 1, self._halves[right][0]

    def encode_piece(self, piece: str) -> bytes:
        """Tokens of one match of the split pattern, packed. A piece that is itself a token stays whole."""
        data = piece.encode()
        whole = self.ranks.get(data)
        return pack(f"<{len(ids)}I", *ids) if (ids := self._new_ids(data) if whole is None else [whole]) else b""

    def _new_ids(self, data: bytes) -> list[int]:
        """Tokens of bytes that are met for the first time: their last tokens from front to back, then the way back."""
        last: list[int] = []
        sizes: list[int] = []
        apart, reached = self._apart, 0
        for at, (token, size) in self._endings.iter(data.decode("latin-1")):
            if at == reached and (size > at or apart[last[at - size], token]):
                last.append(token)
                sizes.append(size)
                reached += 1
        found, at = [], len(last) - 1
        while at >= 0:
            found.append(last[at])
            at -= sizes[at]
        found.reverse()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, each match of the split pattern encoded by itself.

        A single space between two visible characters always begins a match, and no match reaches across it,
        so the text is first cut there and each stretch is split by the pattern only once.
        """
        first, *others = _SINGLE_SPACE.split(text)
        return np.frombuffer(self._matches(first) + b"".join(map(self._stretches.__getitem__, others)), "<u4")

    def _matches(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _SPLIT.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class _Remembered(dict):
    """Packed tokens of the short texts met so far; starts again when it holds ``REMEMBERED`` of them."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = ids
        return ids


class _Seams(dict):
    """Which neighbouring tokens stay apart, for the pairs met so far; starts again when it holds too many."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, seam: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[seam] = apart = self.vocabulary.stay_apart(*seam)
        return apart


_SPLIT = regex.compile(SPLIT_PATTERN)
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=1)
def _vocabulary(rank_lines: bytes) -> Vocabulary:
    """The vocabulary of a rank file, kept with its known pieces for the later tasks of a Python worker."""
    return Vocabulary(rank_lines)


@lru_cache(maxsize=1)
def _tokens(rank_lines: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_lines.splitlines())}


class PrefixEncoding:
    """The encoding of every prefix of a growing or edited byte string (not split by any pattern)."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; no earlier prefix is looked at again."""
        self.replace(len(self.data), len(self.data), data)

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in the place of bytes ``start`` to ``end``.

        Last tokens before ``start`` stay. After the new bytes, work stops once as many last tokens in a row
        as the longest token has bytes are what they were: all later ones then follow from equal ones.
        """
        old, shift = self.last, len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[:start]
        if end == len(old):
            for _, token in self._last_tokens(start):
                self.last.append(token)
            return
        same = 0
        for done, token in self._last_tokens(start):
            self.last.append(token)
            before = done - 1 - shift
            same = same + 1 if done > start + len(data) and old[before] == token else 0
            if same >= self.vocabulary.longest:
                self.last += old[before + 1:]
                break

    def _last_tokens(self, start: int) -> Iterator[tuple[int, int]]:
        """The end and the last token of each prefix longer than ``start``, in order."""
        last, apart = self.last, self.vocabulary._apart
        context = max(0, start - self.vocabulary.longest)
        reached = start
        for at, (token, size) in self.vocabulary._endings.iter(self.data[context:].decode("latin-1")):
            end = context + at + 1
            if end <= reached:
                continue
            if size < end and not apart[last[end - size - 1], token]:
                continue
            reached = end
            yield end, token

    def ids(self, end: int | None = None) -> list[int]:
        """Tokens of the first ``end`` bytes (default: all)."""
        at, found = len(self.data) if end is None else end, []
        while at:
            found.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's bytes. ``folder`` defaults to the environment variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_lines: bytes, text_column: str = "text", ids_column: str = "token_ids",
                 decoded_column: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as little-endian unsigned 32-bit integers in one binary column.

    Null and empty texts have no tokens. A column already named ``ids_column`` is replaced; all others,
    and repeated rows, stay as they are. With ``decoded_column``, the ids are decoded again in the same pass,
    and the bytes that come out take the place of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            ids = [vocabulary.encode(text.as_py() or "") for text in batch.column(text_column)]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {ids_column: pa.array([i.tobytes() for i in ids], pa.binary())}
            if decoded_column:
                del columns[text_column]
                columns[decoded_column] = pa.array(map(vocabulary.decode, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    docs = docs.drop(ids_column)
    result = docs.withColumn(ids_column, F.lit(b""))
    return docs.mapInArrow(run, (result.drop(text_column).withColumn(decoded_column, F.lit(b"")) if decoded_column else result).schema)


def decode_texts(encoded: DataFrame, rank_lines: bytes, ids_column: str = "token_ids", data_column: str = "decoded") -> DataFrame:
    """Add the bytes that every row's token ids stand for. Null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared.value)
        for batch in batches:
            data = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                    for ids in batch.column(ids_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, data_column])

    encoded = encoded.drop(data_column)
    return encoded.mapInArrow(run, encoded.withColumn(data_column, F.lit(b"")).schema)


def token_digests_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded bytes."""
    ranks = read_ranks()
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return encode_texts(docs, ranks, decoded_column="decoded").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
