"""Partition-level operators: placement by key, even spreading, per-partition dumps and counts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.text import read_lines

HEADER_PREFIX = "# partition "


def hash_placement(df: DataFrame, n: int, key: str) -> DataFrame:
    """Hash-partition ``df`` into ``n`` partitions so that equal keys share one partition."""
    return df.repartition(n, key)


def placement_report(placed: DataFrame, key: str) -> DataFrame:
    """Rows per (partition, key) of an already placed DataFrame, counted where they sit."""
    return placed.groupBy(F.spark_partition_id().alias("partition_id"), key).agg(
        F.count(F.lit(1)).alias("line_count")
    )


def _slot_keys(spark: SparkSession, n: int, key: str) -> DataFrame:
    """For each slot 0..n-1, a long whose hash placement among n partitions is exactly that slot.

    Hash placement sends a key to ``pmod(hash(key), n)``; probing a run of longs
    with the same function finds one representative per residue. The table has
    exactly n rows, so it is safe to broadcast for any n the caller can afford
    as a partition count.
    """
    probe = spark.range(0, max(64, 64 * n)).select(
        F.col("id").alias(key), F.pmod(F.hash(F.col("id")), F.lit(n)).alias("slot")
    )
    keys = probe.groupBy("slot").agg(F.min(key).alias(key))
    if keys.count() != n:
        raise RuntimeError(f"no key found for some of {n} partitions")
    return keys


def spread_evenly(df: DataFrame, n: int) -> DataFrame:
    """Place the rows of ``df`` into exactly ``n`` partitions whose sizes differ by at most one.

    Plain round-robin repartitioning starts each input partition at its own
    position, so totals can drift by up to the number of input partitions. Here
    every row gets a global position from per-input-partition offsets (one small
    row per input partition), and position mod n picks its slot. No row values
    are looked at.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_pos", F.monotonically_increasing_id())
    part_sizes = (
        tagged.groupBy(F.shiftright("_pos", 33).alias("_src"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    offsets = part_sizes.select(
        "_src", (F.sum("_n").over(Window.orderBy("_src")) - F.col("_n")).alias("_offset")
    )
    local_pos = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    slotted = (
        tagged.join(F.broadcast(offsets), F.shiftright("_pos", 33) == offsets["_src"])
        .withColumn("slot", F.pmod(F.col("_offset") + local_pos, F.lit(n)))
        .join(F.broadcast(_slot_keys(spark, n, "_slot_key")), "slot")
    )
    return slotted.repartition(n, "_slot_key").drop("_pos", "_src", "_offset", "slot", "_slot_key")


def partition_sizes(df: DataFrame, n: int) -> DataFrame:
    """Rows per partition id 0..n-1 of ``df``, listing empty partitions with 0."""
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("row_count"))
    ids = df.sparkSession.range(0, n).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def _with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pid = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pydict({"value": [f"{HEADER_PREFIX}{pid}"]})
    yield from batches


def write_partition_dump(df: DataFrame, text_col: str, uri: str) -> None:
    """Write one text file per partition of ``df``: a header line naming the partition, then its rows.

    The rows pass through as Arrow batches; only the header line is made in Python.
    """
    lines = df.select(F.col(text_col).alias("value")).mapInArrow(_with_header, "value string")
    lines.write.mode("errorifexists").option("lineSep", "\n").text(uri)


def read_partition_dump(spark: SparkSession, uri: str) -> DataFrame:
    """Read a partition dump back as (partition_id, line); each file's header names its partition.

    The header table has one row per written partition, so it is broadcast.
    """
    lines = read_lines(spark, uri, with_file=True)
    is_header = F.startswith(F.col("value"), F.lit(HEADER_PREFIX))
    headers = lines.where(is_header).select(
        "file_path", F.substring("value", len(HEADER_PREFIX) + 1, 12).cast("int").alias("partition_id")
    )
    rows = lines.where(~is_header)
    return rows.join(F.broadcast(headers), "file_path").select("partition_id", F.col("value").alias("line"))
