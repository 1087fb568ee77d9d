"""Draw the documents that look most like a target collection.

Texts are hashed into buckets of word runs. How much more often the target fills a bucket than the documents do is the
bucket's gain, and a document weighs as much as the gains of its runs, looked up in one array. Adding Gumbel noise to
the weights and taking the highest sums draws without replacement, in proportion to the exponential of the weights.

The lowest sum that is still drawn is found without sorting all documents: every partition names the median of the keys
that are still in question, and the median of these medians, weighted by how many keys each stands for, rules out at
least a quarter of them, round after round. Only the drawn documents are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.sources.tables import read_table

BUCKETS = 10_000
SHARE_PERCENT, LEAST_WORDS, SEED = 5, 20, 42
# With so few keys in question, they are sorted instead of split further.
FEW_KEYS = 10_000
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def run_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of one to three words.

    Only A-Z are lower-cased. The CRC-32 of a run continues that of the run without its last word.
    """
    words = _WORD.findall((text or b"").lower())
    spaced = [b" " + word for word in words]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced[1:], ones))
    threes = map(crc32, spaced[2:], twos)
    runs = 3 * len(words) - min(len(words), 1) - min(len(words), 2)
    return len(words), np.fromiter(chain(ones, twos, threes), np.int64, runs) % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            counts += np.bincount(run_buckets(text.as_py())[1], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "runs"])


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    texts = docs.select(F.col(text_column).cast("binary").alias("text"))
    sums = texts.mapInArrow(_count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["runs"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in the target and in the source, rounded down."""
    up = (target + 1.0) * float(source.sum() + BUCKETS)
    down = (source + 1.0) * float(target.sum() + BUCKETS)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def _weigh(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(rows, batch.column("text"), strict=True):
                words, buckets = run_buckets(text.as_py())
                row[:] = words, len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, rows.T.copy())],
                                             ["id", "n_words", "n_features", "weight"])
    return run


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """A thousandfold standard Gumbel variate, rounded down, that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _split(low: tuple[int, int], high: tuple[int, int], pivot: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each partition, size and median of its keys above and below the pivot, and how many equal it."""
    def above(keys: np.ndarray, key: tuple[int, int]) -> np.ndarray:
        return (keys[:, 0] > key[0]) | ((keys[:, 0] == key[0]) & (keys[:, 1] > key[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros((0, 2), np.int64)]
        for batch in batches:
            keys = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            kept.append(keys[above(keys, low) & ~above(keys, high) & (keys != high).any(axis=1)])
        keys = np.concatenate(kept)
        keys = keys[np.lexsort((keys[:, 1], keys[:, 0]))]
        upper = above(keys, pivot)
        equal = (keys == pivot).all(axis=1)
        row = [int(equal.sum())]
        for part in (keys[upper], keys[~upper & ~equal]):
            row += [len(part), *(part[len(part) // 2].tolist() if len(part) else (0, 0))]
        yield pa.RecordBatch.from_arrays([pa.array([value], pa.int64()) for value in row], _SPLIT)
    return run


_SPLIT = ["equal", "above", "above_a", "above_b", "below", "below_a", "below_b"]


def weighted_median(keys: list[tuple[int, int]], sizes: list[int]) -> tuple[int, int]:
    """The key at which half of the total size is reached, in ascending order of keys."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    reached = np.cumsum([sizes[i] for i in order])
    return keys[order[int(np.searchsorted(reached, reached[-1] / 2))]]


def nth_highest(keys: DataFrame, n: int, few: int = FEW_KEYS) -> tuple[int, int]:
    """The ``n``-th highest row of a table of two 64-bit columns, in their order; ``n`` is from 1 to the rows.

    A round reads the two columns once and brings one row per partition to the driver. A partition holds its own keys,
    16 bytes each. Once ``few`` keys or fewer are in question, they are fetched and sorted.
    """
    first, second = keys.columns
    low, high, pivot = (_LEAST, _LEAST), (_MOST, _MOST), (_MOST, _MOST)
    while True:
        asked = keys.where(F.col(first).between(low[0], high[0]))
        parts = asked.mapInArrow(_split(low, high, pivot), ", ".join(f"{c} long" for c in _SPLIT)).collect()
        upper, equal = sum(p.above for p in parts), sum(p.equal for p in parts)
        if upper < n <= upper + equal:
            return pivot
        if n <= upper:
            low = pivot
            medians = [((p.above_a, p.above_b), p.above) for p in parts if p.above]
        else:
            n, high = n - upper - equal, pivot
            medians = [((p.below_a, p.below_b), p.below) for p in parts if p.below]
        pivot = weighted_median(*map(list, zip(*medians, strict=True)))
        if sum(size for _, size in medians) <= few:
            key = F.struct(F.col(first), F.col(second))
            bound = lambda pair: F.struct(*[F.lit(value).cast("long").alias(c) for value, c in zip(pair, keys.columns, strict=True)])
            left = sorted(map(tuple, keys.where((key > bound(low)) & (key < bound(high))).collect()), reverse=True)
            return left[n - 1]


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with their ``rank`` from 1 in the given order, by one distributed sort and the sizes of its partitions."""
    placed = materialize(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_place", 33).alias("_part")
    before, starts = 0, {}
    for row in placed.groupBy(part).count().orderBy("_part").toLocalIterator():
        starts[row["_part"]] = before
        before += row["count"]
    if not starts:
        return placed.withColumn("rank", F.lit(0).cast("long")).drop("_place")
    start = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in starts.items() for x in pair]), F.shiftright("_place", 33))
    return placed.withColumn("rank", start + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).drop("_place")


def sample_towards(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS,
                   seed: int = SEED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``share_percent`` percent of the documents with ``least_words`` words or more, the likelier the more they
    resemble the texts of ``target``, which has the same ``text_column``.

    Returns one row per document: ``id_column``, ``n_words``, ``n_features`` (its word runs), ``weight``, ``score`` (the
    weight with noise) and ``rank`` (from 1 by falling score, ties to the smaller id; null if not drawn). Null and empty
    texts have no runs and weigh 0. Rows without an id have no score and are never drawn. Repeated rows each count; should
    equal rows meet the cutoff, as many are drawn as fit.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    weighed = texts.mapInArrow(_weigh(gains), "id long, n_words long, n_features long, weight long")
    weighed = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "weighed")
    fit = F.col("id").isNotNull() & (F.col("n_words") >= least_words)
    draws = share_percent * weighed.where(fit).count() // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if draws:
        # The complement turns the order of ids round without overflow.
        keys = weighed.where(fit).select("score", F.bitwise_not("id").alias("turned"))
        score, turned = nth_highest(keys, draws)
        drawn = fit & ((F.col("score") > score) | ((F.col("score") == score) & (F.bitwise_not("id") >= turned)))
        ranked = numbered(weighed.where(drawn), F.desc("score"), F.asc("id"))
        ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
        result = ranked.union(weighed.where(~drawn).select("*", unranked))
    else:
        result = weighed.select("*", unranked)
    return result.withColumnRenamed("id", id_column)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the rank of the 5% drawn."""
    found = sample_towards(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark", ["text"]))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
