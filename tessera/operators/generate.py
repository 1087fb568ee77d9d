"""Row generation on executors: id ranges, payload rows and seeded random text.

Generation requests are small rows; the rows they ask for are produced by
``explode(sequence(...))`` inside tasks, never on the driver. Each request is
first cut into chunks of at most ``chunk`` ids, and the chunks are spread over
an explicit number of partitions, so one large request does not land in one
task and no single generated array is larger than a chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 4096


def rows_per_partition(row_limit: Column) -> Column:
    """Rows a partition yields when it appends ten at a time until it holds more than ``row_limit``.

    The first ten are appended before the first check, so it is never below ten.
    """
    return F.greatest(F.lit(10).cast("long"), ((F.floor(row_limit / 10) + 1) * 10).cast("long"))


def expand_range(df: DataFrame, start: str, stop: str, out: str = "id", chunk: int = DEFAULT_CHUNK,
                 partitions: int | None = None) -> DataFrame:
    """One output row per integer in [start, stop) of each input row, keeping the input's other columns."""
    nonempty = df.where(F.col(stop) > F.col(start))
    chunks = nonempty.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil((F.col(stop) - F.col(start)) / chunk) - 1))
    ).withColumn("_lo", F.col(start) + F.col("_chunk") * chunk) \
        .withColumn("_hi", F.least(F.col("_lo") + chunk, F.col(stop)))
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(n)
    keep = [c for c in df.columns if c not in (start, stop)]
    return spread.select(*keep, F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1)).alias(out))


def seeded_uniform(seed: int, *cols: str) -> Column:
    """A number in [0, 1) drawn from a 64-bit hash of the seed and ``cols``; independent of partitioning."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def decimal_text(u: Column) -> Column:
    """Plain decimal text of a number in [0, 1) with 17 digits after the point (never rounds up to 1)."""
    return F.format_number(u, 17)
