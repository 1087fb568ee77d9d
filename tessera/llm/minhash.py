"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct shingles: runs of ``shingle_words`` consecutive words. Two
documents are linked when the Jaccard similarity of their sets reaches the threshold, and linked
documents form groups. Steps:

1. Each set is sketched into ``REGISTERS`` buckets. A bucket keeps the smallest hash that falls into it,
   compressed to its count of leading zeros and ``MANTISSA_BITS`` bits after them. Buckets that no
   shingle falls into are filled by hashing all shingles again for that bucket, so short documents
   compare as well as long ones.
2. Equal sets are represented by their smallest id from here on.
3. Runs of ``BAND_ROWS`` registers are hashed to bands. Documents that share a band with the smallest id
   of that band are compared by ``ROUGH`` registers, corrected for chance collisions of compressed
   registers, and roughly similar ones form cohorts. Only the texts of cohorts are moved again.
4. Within each cohort all documents are compared, in blocks: by registers first, then by their full
   shingle sets. Pairs already known to be connected need no second look, so only a spanning set of
   links is written, never all pairs of a group.

A pair at similarity 0.8 shares no band with probability (1 - 0.8**6)**40, about 5 in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.links import connected_components, in_block_pairs, likely_members
from tessera.llm.storage import materialize
from tessera.llm.words import Words, mix, split_words
from tessera.sources.tables import read_table

REGISTERS, BAND_ROWS, MANTISSA_BITS = 240, 6, 10
BLOCK_ROWS = 1024
ROUGH, COHORT_SLACK = 80, 0.35
DEVIATIONS = 5.0
_EMPTY = np.uint64(np.iinfo(np.uint64).max)
_REFILL = mix(np.arange(REGISTERS, dtype=np.uint64), 7) | np.uint64(1)


def shingle_sets(words: Words, k: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; fewer than ``k`` words make one shingle."""
    one = words.hashes()
    runs = one.copy()
    for j in range(1, k):
        runs[:-j] = runs[:-j] * np.uint64(0xD6E8FEB86659FD93) + one[j:]
    runs = mix(runs, k)
    sets = []
    for begin, n in zip(words.bounds[:-1].tolist(), words.counts.tolist(), strict=True):
        if n >= k:
            sets.append(np.unique(runs[begin:begin + n - k + 1]))
        elif n:
            whole = np.uint64(0)
            for h in one[begin:begin + n]:
                whole = mix(np.array([whole ^ h]), n)[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers of a non-empty set, as 16-bit numbers."""
    lowest = np.full(REGISTERS, _EMPTY)
    slot = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    np.minimum.at(lowest, slot.astype(np.intp), mix(shingles, 1))
    empty = np.flatnonzero(lowest == _EMPTY)
    step = max(1, (1 << 18) // len(shingles))
    for at in range(0, len(empty), step):
        some = empty[at:at + step]
        lowest[some] = ((shingles[:, None] ^ _REFILL[some]) * _REFILL[some]).min(axis=0)
    part, exponent = np.frexp(lowest.astype(np.float64) + 1)
    zeros = (65 - exponent).astype(np.uint16)
    mantissa = ((part - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16)
    return (zeros << np.uint16(MANTISSA_BITS)) | (mantissa & np.uint16((1 << MANTISSA_BITS) - 1))


def chance_collision(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """How often compressed registers of two disjoint sets of these sizes agree by chance."""
    octave = 0.5 ** np.arange(48)
    reach = lambda n: np.exp(-np.maximum(1.0, n / REGISTERS)[..., None] * octave)
    same = np.diff(reach(n_a), axis=-1) * np.diff(reach(n_b), axis=-1)
    return same.sum(axis=-1) / (1 << MANTISSA_BITS)


def estimated_similarity(agreeing: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the share of equal registers, corrected for chance collisions."""
    chance = chance_collision(np.asarray(n_a, float), np.asarray(n_b, float))
    return np.clip((agreeing - chance) / (1 - chance), 0.0, 1.0)


def _sketch(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text")):
                sets = shingle_sets(words, k)
                prints = np.array([[s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s, 3))] for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(words.first, words.n_texts),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], ["id", "n_shingles", "print_a", "print_b", "registers"])
    return run


def _roughly_similar(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, ROUGH)
                    for c in ("registers_a", "registers_b"))
            sizes = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            close = estimated_similarity((a == b).mean(axis=1), *sizes) >= least
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(close)) for c in ("a", "b")], ["a", "b"])
    return run


def _links_in_block_pair(k: int, threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Spanning links between the documents of one pair of blocks, each checked on full sets."""
    parts = 10_000
    least = round(threshold * parts)
    slack = DEVIATIONS * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def run(table: pa.Table) -> pa.Table:
        ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
        crossing = len(np.unique(block)) > 1
        sets = [s for words in split_words(table.column("text")) for s in shingle_sets(words, k)]
        sizes = np.array([len(s) for s in sets])
        sketches = np.stack([registers(s) for s in sets])
        group = np.arange(len(sets))
        found: list[tuple[int, int]] = []
        for x in range(1, len(sets)):
            agreeing = (sketches[:x] == sketches[x]).sum(axis=1)
            likely = agreeing >= (threshold - slack) * REGISTERS
            likely &= np.minimum(sizes[:x], sizes[x]) * parts >= least * np.maximum(sizes[:x], sizes[x])
            if crossing:
                likely &= block[:x] != block[x]
            order = np.flatnonzero(likely)
            for y in order[np.argsort(-agreeing[order], kind="stable")]:
                if group[y] == group[x]:
                    continue
                at = np.searchsorted(sets[y], sets[x])
                shared = int((sets[y][np.minimum(at, sizes[y] - 1)] == sets[x]).sum())
                if shared * parts >= least * int(sizes[x] + sizes[y] - shared):
                    found.append((ids[x], ids[y]))
                    group[group == group[x]] = group[y]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group near-duplicate documents; one row per document id.

    Returns ``id_column``, ``n_shingles`` (size of the document's set), ``component_id`` (smallest id
    reachable through links, itself included) and ``kept`` (true for that smallest id).

    Null texts and texts without words have an empty set and link with nothing. Texts of fewer than
    ``shingle_words`` words are one shingle. An id on several rows stands for the union of their links,
    and shows the largest set size. Rows without an id are left out. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    sketches = materialize(rows.mapInArrow(
        _sketch(shingle_words), "id long, n_shingles long, print_a long, print_b long, registers binary"), "sketches")
    filled = sketches.where("n_shingles > 0")
    prints = ["n_shingles", "print_a", "print_b"]
    unique = materialize(filled.groupBy(*prints).agg(F.min("id").alias("id"), F.first("registers").alias("registers")), "sketches")
    same = unique.select(*prints, F.col("id").alias("first"))

    starts = F.sequence(F.lit(0), F.lit(REGISTERS // BAND_ROWS - 1))
    band = lambda i: F.xxhash64(i, F.substring("registers", 1, 2 * REGISTERS).substr(i * 2 * BAND_ROWS + 1, F.lit(2 * BAND_ROWS)))
    bands = unique.select("id", F.explode(F.transform(starts, band)).alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most").select("band", "b")
    pairs = bands.join(shared, "band").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    side = lambda name: unique.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                      F.substring("registers", 1, 2 * ROUGH).alias(f"registers_{name}"))
    rough = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _roughly_similar(threshold - COHORT_SLACK), "a long, b long")

    cohorts = connected_components(rough).select(F.col("node").alias("id"), F.col("component").alias("cohort"))
    cohorts = materialize(cohorts, "cohorts")
    members = in_block_pairs(cohorts, "cohort", "id", BLOCK_ROWS)
    links = (members.join(likely_members(rows, cohorts, "id"), "id").groupBy("cohort", "low", "high")
             .applyInArrow(_links_in_block_pair(shingle_words, threshold), "a long, b long"))
    copies = filled.select("id", *prints).join(same, prints).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.union(copies))
    return (sketches.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col(id_column)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles at similarity 0.8."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicates(docs, shingle_words=2, threshold=0.8)
