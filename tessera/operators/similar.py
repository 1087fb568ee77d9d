"""Texts that differ by one character, found through what they have in common once a character is left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
OWN, SHORTENED, OPEN = 0, 1, 2


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def variant_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's variants, and the kind of each.

    ``OWN`` is the text itself; ``SHORTENED`` the text without one code point, each result once; ``OPEN`` the same with the place
    of the gap. The first code point always stays. All hashes come from one running sum, so a text of n characters costs n
    steps, not n times n.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.full(len(codes), _BASE, np.uint64)
    powers[:1] = 1
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * np.multiply.accumulate(powers), out=sums[1:])
    gap = np.arange(1, len(codes))
    without = sums[gap] + (sums[-1] - sums[gap + 1]) * _INVERSE
    parts = [_scrambled(sums[-1:]), np.unique(_scrambled(without)), _scrambled(_scrambled(without) + gap.astype(np.uint64))]
    return np.concatenate(parts).view(np.int64), np.repeat([OWN, SHORTENED, OPEN], [len(part) for part in parts])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, text in zip(batch["number"].to_numpy(), batch["text"], strict=True):
            hashes, kinds = variant_hashes(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), number)), pa.array(hashes), pa.array(kinds.astype(np.int32))], ["number", "hash", "kind"])


def one_edit_apart(texts: DataFrame, scratch_uri: str) -> DataFrame:
    """Pairs of rows whose ``text`` differs by one code point put in, left out or replaced, after an equal first one.

    ``texts`` holds every text once, with a 64-bit ``number``. Returns ``a`` and ``b``, the numbers of each pair, once.
    Texts meet only if they share a variant: one equals the other without a character, or both are equal but for the same
    place. Apart from chance hits of the hash, which callers should check for, every meeting is a result.
    """
    texts.select("number", "text").mapInArrow(_variants, "number long, hash long, kind int").write.parquet(scratch_uri)
    variants = texts.sparkSession.read.parquet(scratch_uri)
    of = lambda kind, name: variants.where(F.col("kind") == kind).select(F.col("number").alias(name), "hash")
    longer = of(OWN, "a").join(of(SHORTENED, "b"), "hash")
    replaced = of(OPEN, "a").join(of(OPEN, "b"), "hash").where("a < b")
    return longer.union(replaced).select("a", "b")
