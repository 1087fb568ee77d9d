"""Removal of lines that many different sites repeat.

A navigation bar or a licence notice shows up on many sites; a refrain shows up often on one. So lines are
judged by the number of distinct sites they occur on, not by how often they occur. Each line's sites are
counted in a HyperLogLog sketch, which merges before and after the shuffle and stays small for the most common
line. Only lines whose estimate lies near the threshold get an exact count. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialize
from tessera.sources.tables import read_table

LEAST_SITES = 4
SKETCH_BITS = 8
UNSURE = 0.35
SALTS = 32


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(line, "\r$", "")))


def boilerplate_lines(occurrences: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Lines on at least ``least_sites`` distinct sites, with the smallest document key that holds each.

    ``occurrences`` has ``line`` (hash), ``site`` and ``document``. Returns ``line`` and ``first``.
    """
    spread = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("document").alias("first"),
        F.count("*").alias("times")).where(F.col("times") >= least_sites)
    spread = materialize(spread.where(F.col("sites") >= least_sites * (1 - UNSURE)), "line-spread")
    unsure = F.col("sites") <= least_sites * (1 + UNSURE)
    near = spread.where(unsure).select("line", "first")
    exact = (occurrences.select("line", "site").join(near.select("line"), "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= least_sites))
    return spread.where(~unsure).select("line", "first").union(near.join(exact, "line", "left_semi"))


def remove_boilerplate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", site_column: str = "source",
                       least_sites: int = LEAST_SITES) -> DataFrame:
    """Take lines that at least ``least_sites`` sites share out of every document but the first that holds them.

    Lines are compared without surrounding spaces and a closing carriage return; blank lines always stay. The
    first document is the one with the smallest id, so each passage survives once. Every row is returned with
    its columns in place; a text that loses all its lines is empty. Null texts stay null, a null site counts
    as one site of its own, and rows without an id are told apart by their text. Rows that repeat an id count
    as one document.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
    site = F.coalesce(F.xxhash64(site_column), F.lit(0)) if site_column in docs.columns else F.lit(0)
    filled = F.filter(_lines(F.col(text_column)), lambda line: F.trim(F.regexp_replace(line, "\r$", "")) != "")
    occurrences = docs.select(key.alias("document"), site.alias("site"),
                              F.explode(F.array_distinct(F.transform(filled, _line_hash))).alias("line"))
    occurrences = materialize(occurrences, "lines")
    common = materialize(boilerplate_lines(occurrences, least_sites), "boilerplate")

    # A common line may sit in a third of all documents, so its rows are spread over several join keys.
    salted = common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    removed = (occurrences.select("document", "line", F.pmod(F.xxhash64("document"), F.lit(SALTS)).cast("int").alias("salt"))
               .join(salted, ["line", "salt"]).where("document != first")
               .groupBy("document").agg(F.collect_set("line").alias("removed")))
    row = docs.select(key.alias("document"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row").getField(text_column)
    kept = F.array_join(F.filter(_lines(text), lambda line: ~F.array_contains("removed", _line_hash(line))), "\n")
    joined = row.join(removed, "document", "left").withColumn("kept", F.when(F.col("removed").isNull(), text).otherwise(kept))
    return joined.select(*[F.col("kept").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that several sources share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))
