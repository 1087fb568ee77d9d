"""Bounded-memory sketches of distinct values and frequent items, by Spark's own aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, min_share: float, tracked: int = 10_000) -> DataFrame:
    """Items that make up at least ``min_share`` of all rows, as (item, count_estimate), in one pass.

    The sketch follows at most ``tracked`` items. Its estimates are never below the true count, so every item at
    the threshold is returned; they exceed it by about 3.5 / ``tracked`` of all rows at most.
    """
    most = min(tracked, 2 * math.ceil(1 / min_share))
    sketch = df.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"))
    return sketch.select("total", F.inline("top").alias("item", "count_estimate")).where(
        F.col("count_estimate") >= min_share * F.col("total")).select("item", "count_estimate")


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct-count estimate with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd)


def file_sketches(lines: DataFrame, file: str, value: Column, precision: int = 14) -> DataFrame:
    """Per file: ``line_count``, its non-null values, and ``sketch``, from which their distinct number can be told.

    Sketches of several files can be united without their lines. The error is about 0.7% at ``precision`` 14.
    """
    return lines.groupBy(file).agg(F.count(value).alias("line_count"), F.hll_sketch_agg(value, precision).alias("sketch"))


def running_union(sketches: DataFrame, file: str, scratch_uri: str) -> DataFrame:
    """Add ``so_far`` to stored sketches: the union of a file's sketch and those of all files before it, by name.

    The files are sorted into ranges. Each range adds up its own sketches, and starts from the union of the ranges before
    it; so no task holds the sketches of all files.
    """
    sketches.orderBy(file).withColumn("_range", F.spark_partition_id()).write.parquet(scratch_uri)
    placed = sketches.sparkSession.read.parquet(scratch_uri)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.hll_union_agg("sketch").alias("_all"))
    before = ranges.select("_range", F.hll_union_agg("_all").over(earlier).alias("_before"))
    own = F.hll_union_agg("sketch").over(Window.partitionBy("_range").orderBy(file).rowsBetween(Window.unboundedPreceding, 0))
    united = placed.withColumn("_own", own).join(F.broadcast(before), "_range")
    so_far = F.when(F.col("_range") == F.lit(0), F.col("_own")).otherwise(F.hll_union("_own", F.coalesce("_before", "_own")))
    return united.withColumn("so_far", so_far).drop("_range", "_own", "_before")
