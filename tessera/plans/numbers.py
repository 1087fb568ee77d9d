"""Jobs over numeric text lines: lenient casts, their loss audits and a quarantining loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import casts as C
from tessera.session import fresh_path
from tessera.sources.tables import read_table

# The lenient rule in DuckDB: trim codes 0-32 and 127, validate, then cast sign and integer digits.
LENIENT_CTE = """
trimmed AS (
  SELECT line_id, file_name, value,
         regexp_replace(value, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') AS t
  FROM number_lines
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]*\\.[0-9]*)') THEN
              regexp_extract(t, '^([+-]?)([0-9]*)', 1) ||
              CASE WHEN regexp_extract(t, '^([+-]?)([0-9]*)', 2) = '' THEN '0'
                   ELSE regexp_extract(t, '^([+-]?)([0-9]*)', 2) END
            END AS num
  FROM trimmed
),
cast_lines AS (
  SELECT line_id, file_name, value, num, value AS as_string,
         TRY_CAST(num AS INTEGER) AS as_int, TRY_CAST(num AS BIGINT) AS as_long
  FROM parsed
)"""


def _numbers(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, data_dir, "number_lines", columns)


def lenient_numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line cast to string, int and long the lenient way."""
    return C.with_casts(_numbers(spark, data_dir, ["line_id", "value"])).select(
        "line_id", "value", "as_string", "as_int", "as_long"
    )


LENIENT_NUMERIC_CASTS_SQL = f"""
WITH {LENIENT_CTE}
SELECT line_id, value, as_string, as_int, as_long FROM cast_lines
"""


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target type: rows, NULL inputs, values lost by the cast and values kept."""
    return C.cast_loss_counts(_numbers(spark, data_dir, ["value"]))


CAST_LOSS_AUDIT_SQL = f"""
WITH {LENIENT_CTE},
targets AS (
  SELECT 'string' AS target, value, as_string AS v FROM cast_lines
  UNION ALL SELECT 'int', value, CAST(as_int AS VARCHAR) FROM cast_lines
  UNION ALL SELECT 'long', value, CAST(as_long AS VARCHAR) FROM cast_lines
)
SELECT target, count(*) AS total_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_inputs,
       count(*) FILTER (WHERE value IS NOT NULL AND v IS NULL) AS lost,
       count(*) FILTER (WHERE v IS NOT NULL) AS kept
FROM targets GROUP BY target
"""


def cast_loss_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast losses per source file and target type; every file gets all three targets."""
    return C.cast_loss_counts_by(_numbers(spark, data_dir, ["file_name", "value"]), ("file_name",))


CAST_LOSS_BY_FILE_SQL = f"""
WITH {LENIENT_CTE},
targets AS (
  SELECT file_name, 'string' AS target, value, as_string AS v FROM cast_lines
  UNION ALL SELECT file_name, 'int', value, CAST(as_int AS VARCHAR) FROM cast_lines
  UNION ALL SELECT file_name, 'long', value, CAST(as_long AS VARCHAR) FROM cast_lines
)
SELECT file_name, target, count(*) AS total_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_inputs,
       count(*) FILTER (WHERE value IS NOT NULL AND v IS NULL) AS lost
FROM targets GROUP BY file_name, target
"""


def cast_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line whose non-NULL value the int or long cast loses, once per losing target."""
    lost = C.lost_values(_numbers(spark, data_dir, ["line_id", "file_name", "value"]))
    return lost.select("line_id", "target", "file_name", "value")


CAST_LOST_VALUES_SQL = f"""
WITH {LENIENT_CTE}
SELECT line_id, 'int' AS target, file_name, value FROM cast_lines WHERE value IS NOT NULL AND as_int IS NULL
UNION ALL
SELECT line_id, 'long', file_name, value FROM cast_lines WHERE value IS NOT NULL AND as_long IS NULL
"""


def number_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, NULL long casts, min, max and distinct long values."""
    cast = _numbers(spark, data_dir, ["file_name", "value"]).select(
        "file_name", C.lenient_cast(F.col("value"), "long").alias("number")
    )
    return C.number_profile(cast, "file_name", "number")


NUMBER_FILE_PROFILE_SQL = f"""
WITH {LENIENT_CTE}
SELECT file_name, count(*) AS row_count, count(*) FILTER (WHERE as_long IS NULL) AS null_count,
       min(as_long) AS min_number, max(as_long) AS max_number, count(DISTINCT as_long) AS distinct_numbers
FROM cast_lines GROUP BY file_name
"""


def classify_numbers(numbers: DataFrame) -> DataFrame:
    """Add number (lenient long cast), status and reason to (line_id, file_name, value) rows."""
    value = F.col("value")
    reason = C.quarantine_reason(value, "long")
    return numbers.select(
        "line_id", "file_name", "value",
        C.lenient_cast(value, "long").alias("number"),
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def load_with_quarantine(classified: DataFrame, loaded_uri: str, quarantine_uri: str) -> None:
    """Write loaded rows as a typed (line_id, file_name, number) table and the rest, with reasons, apart."""
    classified.where(F.col("status") == "loaded").select("line_id", "file_name", "number") \
        .write.mode("errorifexists").parquet(loaded_uri)
    classified.where(F.col("status") == "quarantined").select("line_id", "file_name", "value", "reason") \
        .write.mode("errorifexists").parquet(quarantine_uri)


def load_numbers_with_quarantine(spark: SparkSession, data_dir: str, target_uri: str | None = None) -> DataFrame:
    """Load numeric text into a typed 64-bit table, setting aside every line that would be lost.

    Writes ``<target>/loaded`` and ``<target>/quarantine`` from one persisted
    classification, and returns every line with its number, status and reason.
    """
    target = target_uri or fresh_path(spark, "numbers-load")
    classified = classify_numbers(_numbers(spark, data_dir, ["line_id", "file_name", "value"])).persist()
    try:
        load_with_quarantine(classified, f"{target}/loaded", f"{target}/quarantine")
    finally:
        classified.unpersist()
    return classified


LOAD_NUMBERS_WITH_QUARANTINE_SQL = f"""
WITH {LENIENT_CTE}
SELECT line_id, file_name, value, as_long AS number,
       CASE WHEN as_long IS NOT NULL THEN 'loaded' ELSE 'quarantined' END AS status,
       CASE WHEN value IS NULL THEN 'null_input'
            WHEN num IS NULL THEN 'malformed'
            WHEN as_long IS NULL THEN 'out_of_range' END AS reason
FROM cast_lines
"""
