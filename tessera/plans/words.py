"""Word counts over documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in all documents, and in how many of them.

    A word is a run of letters, combining marks and decimal digits of any script, in lower case. Each document sends every
    occurrence and, apart from that, every different word once, so one aggregation gives both numbers.
    """
    docs = read_table(spark, data_dir, "documents", ["text"])
    words = docs.select(F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower).alias("words"))
    counted = lambda column, n, docs: F.transform(column, lambda word: F.struct(word.alias("word"), F.lit(n).alias("n"), F.lit(docs).alias("docs")))
    parts = words.select(F.inline(F.concat(counted(F.col("words"), 1, 0), counted(F.array_distinct("words"), 0, 1))))
    return parts.groupBy("word").agg(F.sum("n").alias("occurrences"), F.sum("docs").alias("documents"))


DOCUMENT_WORD_COUNT_SQL = r"""
WITH words AS (
  SELECT d, lower(word) AS word FROM (SELECT row_number() OVER () AS d, unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+')) AS word FROM documents)
)
SELECT word, count(*) AS occurrences, count(DISTINCT d) AS documents FROM words GROUP BY word
"""
