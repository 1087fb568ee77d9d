"""Text folders: one record per line.

Spark's text writer ends every row with a line feed. The reader used here splits
on line feeds only, then treats one carriage return before the line feed as part
of the terminator, so CRLF files read like LF files while a carriage return
inside a line survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.names import strip_one_cr


def write_lines(df: DataFrame, column: str, uri: str, mode: str = "errorifexists") -> None:
    """Write one string column as text lines under ``uri`` (any Hadoop file-system URI)."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(uri)


def read_lines(spark: SparkSession, uri: str, with_file: bool = False) -> DataFrame:
    """Read a text folder line by line into ``value``; optionally keep each line's file path."""
    raw = spark.read.option("lineSep", "\n").text(uri)
    cols = [strip_one_cr(F.col("value")).alias("value")]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias("file_path"))
    return raw.select(*cols)
