"""Audits of lenient casts: how many values each target type silently loses, and which ones.

A value is *lost* when it is not NULL but its cast is NULL. Every audit is one
scan with one aggregation; the three targets are counted side by side and only
the small aggregated row is unpivoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.casts import TARGETS, integer_text, lenient_cast


def with_casts(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add as_string, as_int and as_long columns."""
    value = F.col(value_col)
    return df.withColumns({f"as_{t}": lenient_cast(value, t) for t in TARGETS})


def loss_aggregates(value: Column) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("total_rows"), F.count_if(value.isNull()).alias("null_inputs")]
    for t in TARGETS:
        cast = lenient_cast(value, t)
        cols.append(F.count_if(value.isNotNull() & cast.isNull()).alias(f"lost_{t}"))
        cols.append(F.count_if(cast.isNotNull()).alias(f"kept_{t}"))
    return cols


def unpivot_targets(agg: DataFrame, keys: tuple[str, ...], with_kept: bool) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("target"),
                    F.col(f"lost_{t}").alias("lost"),
                    F.col(f"kept_{t}").alias("kept"),
                )
                for t in TARGETS
            ]
        )
    )
    out = agg.select(*keys, "total_rows", "null_inputs", rows.alias("r"))
    cols = [*keys, F.col("r.target").alias("target"), "total_rows", "null_inputs", F.col("r.lost").alias("lost")]
    if with_kept:
        cols.append(F.col("r.kept").alias("kept"))
    return out.select(*cols)


def cast_loss_counts(df: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per target: total_rows, null_inputs, lost, kept."""
    agg = df.agg(*loss_aggregates(F.col(value_col)))
    return unpivot_targets(agg, (), with_kept=True)


def cast_loss_counts_by(df: DataFrame, keys: tuple[str, ...], value_col: str = "value") -> DataFrame:
    """Per key and target: total_rows, null_inputs, lost."""
    agg = df.groupBy(*keys).agg(*loss_aggregates(F.col(value_col)))
    return unpivot_targets(agg, keys, with_kept=False)


def lost_values(df: DataFrame, targets: tuple[str, ...] = ("int", "long"), value_col: str = "value") -> DataFrame:
    """One row per (input row, target) whose non-NULL value the cast loses, with a ``target`` column."""
    value = F.col(value_col)
    losses = F.array(*[F.when(lenient_cast(value, t).isNull(), F.lit(t)) for t in targets])
    return (
        df.where(value.isNotNull())
        .withColumn("target", F.explode(F.filter(losses, lambda x: x.isNotNull())))
    )


def quarantine_reason(value: Column, target: str = "long") -> Column:
    """Why a value does not load: 'null_input', 'malformed' or 'out_of_range'; NULL when it loads."""
    text = integer_text(value)
    cast = lenient_cast(value, target)
    return (
        F.when(value.isNull(), F.lit("null_input"))
        .when(text.isNull(), F.lit("malformed"))
        .when(cast.isNull(), F.lit("out_of_range"))
    )


def number_profile(df: DataFrame, key: str, number_col: str) -> DataFrame:
    """Per key: rows, NULL numbers, min, max and distinct numbers.

    Counting (key, number) pairs first makes the distinct count a plain count
    over pre-aggregated pairs, so only one shuffle is needed.
    """
    pairs = df.groupBy(key, number_col).agg(F.count(F.lit(1)).alias("n"))
    number = F.col(number_col)
    return pairs.groupBy(key).agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(number.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.count(number).alias("distinct_numbers"),
    )
