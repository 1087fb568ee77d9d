"""As-of joins: for many instants at once, the value that held then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(questions: DataFrame, facts: DataFrame, key: str, asked_at: str, known_at: str, value: str,
                period: str = "day") -> DataFrame:
    """Add to every row of ``questions`` the newest ``value`` that ``facts`` gave its ``key`` strictly before ``asked_at``.

    ``facts`` has the columns ``key``, ``known_at`` and ``value``. Of facts of one instant the largest value counts; those
    with a null say nothing. The column is null where nothing was known yet or ``asked_at`` is null.

    Questions and facts are merged in time order, and the last value met is carried along, so the cost is that of a
    sort, not of comparing instants. Each key's time is cut into periods that are worked on apart; a period starts with
    the last value of the periods before it. So a key with very many rows is spread over many tasks.
    """
    begins = lambda at: F.date_trunc(period, at)
    asked = questions.select(F.struct(*questions.columns).alias("_row"), F.col(key).alias("_key"), F.col(asked_at).alias("_at"),
                             F.lit(None).cast(facts.schema[value].dataType).alias("_value"))
    known = facts.dropna(subset=[key, known_at, value]).select(
        F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), F.col(key).alias("_key"), F.col(known_at).alias("_at"), F.col(value).alias("_value"))

    ends = known.groupBy("_key", begins("_at").alias("_period")).agg(F.max_by("_value", F.struct("_at", "_value")).alias("_last"))
    periods = ends.unionByName(asked.select("_key", begins("_at").alias("_period")).distinct(), allowMissingColumns=True)
    periods = periods.groupBy("_key", "_period").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("_key", "_period", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    # Questions sort before facts of the same instant, since only earlier facts count.
    in_order = Window.partitionBy("_key", "_period").orderBy("_at", F.col("_row").isNull(), "_value").rowsBetween(Window.unboundedPreceding, 0)
    met = asked.union(known).withColumn("_period", begins("_at")).withColumn("_met", F.last("_value", ignorenulls=True).over(in_order))
    answers = met.where(F.col("_row").isNotNull()).join(carried, ["_key", "_period"], "left")
    return answers.select("_row.*", F.coalesce("_met", "_carried").alias(value))
