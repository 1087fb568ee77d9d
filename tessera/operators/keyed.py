"""Keyed grouping and counting over (initial, name) rows.

Every aggregation here first counts lines per (key, name). Spark runs that as a
partial aggregation inside each map task, so a hot name (one name may hold a
large share of all lines) collapses to one row per task before any shuffle.
Per-initial results are then built from the much smaller per-name counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.names import initial, is_kept, strip_one_cr


def keyed_names(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw lines -> (kept columns..., letter, name) for every line with a non-empty name."""
    name = strip_one_cr(F.col(value_col))
    return (
        lines.select(*keep, name.alias("name"))
        .where(is_kept(F.col("name")))
        .select(*keep, initial(F.col("name")).alias("letter"), "name")
    )


def name_counts(keyed: DataFrame, keys: tuple[str, ...] = ("letter",)) -> DataFrame:
    """Lines per (keys..., name); the map-side-combined first step of every keyed count."""
    return keyed.groupBy(*keys, "name").agg(F.count(F.lit(1)).alias("lines"))


def distinct_per_key(keyed: DataFrame, keys: tuple[str, ...] = ("letter",)) -> DataFrame:
    """Distinct names and line counts per key."""
    return (
        name_counts(keyed, keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("distinct_names"), F.sum("lines").alias("line_count"))
    )


def grouped_names(keyed: DataFrame) -> DataFrame:
    """One sorted list of names per initial, with each name repeated once per line.

    Only (name, count) pairs cross the shuffle; the repeated list is expanded
    in the final projection, so the hot name costs one pair, not one element
    per line, until the output row is built.
    """
    pairs = (
        name_counts(keyed)
        .groupBy("letter")
        .agg(F.sort_array(F.collect_list(F.struct("name", F.col("lines").cast("int").alias("n")))).alias("pairs"))
    )
    return pairs.select(
        "letter",
        F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["name"], p["n"]))).alias("names"),
    )


def distinct_name_lists(keyed: DataFrame) -> DataFrame:
    """letter -> its distinct names sorted by code point."""
    return (
        keyed.select("letter", "name").distinct()
        .groupBy("letter")
        .agg(F.sort_array(F.collect_list("name")).alias("names"))
    )


def group_dump_line(letter: Column, names: Column) -> Column:
    """Format a group as ``<initial> --> [name, name, ...]``."""
    return F.concat(letter, F.lit(" --> ["), F.array_join(names, ", "), F.lit("]"))


def top_name_per_key(counts: DataFrame, keys: tuple[str, ...] = ("letter",)) -> DataFrame:
    """Per key: total lines and the name with most lines (ties: smallest name)."""
    return counts.groupBy(*keys).agg(
        F.sum("lines").alias("line_count"),
        F.min_by(F.struct("name", "lines"), F.struct(-F.col("lines"), F.col("name"))).alias("top"),
    ).select(*keys, "line_count", F.col("top.name").alias("top_name"), F.col("top.lines").alias("top_name_lines"))
