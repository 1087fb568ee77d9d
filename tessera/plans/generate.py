"""Jobs that generate rows from requests: payload fan-out, partition counts, id ranges, random text.

A request asks for ``partitions`` partitions, each yielding payload rows ten
at a time until it holds more than ``row_limit`` rows, so every partition
yields R = 10 * (floor(row_limit / 10) + 1) rows (at least ten). A payload is
``fill`` repeated ``payload_chars`` times. Requests with no row limit or with
fewer than one partition yield nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import generate as G
from tessera.session import fresh_path
from tessera.sources.tables import read_table

DEFAULT_SEED = 20260101


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "generate_requests")


def partition_units(requests: DataFrame) -> DataFrame:
    """One row per (request, partition index) that generates rows, with R (``rows_each``) and the request's fields."""
    active = requests.where((F.col("partitions") >= 1) & F.col("row_limit").isNotNull())
    return active.select(
        "request_id", "partitions", "fill", "payload_chars",
        G.rows_per_partition(F.col("row_limit")).alias("rows_each"),
        F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition_index"),
    )


def generated_rows(requests: DataFrame) -> DataFrame:
    """Every payload row: (request_id, partition_index, payload), produced inside executor tasks."""
    units = partition_units(requests).withColumn("_start", F.lit(0).cast("long"))
    rows = G.expand_range(units, "_start", "rows_each", out="row_index")
    return rows.select("request_id", "partition_index", F.repeat(F.col("fill"), F.col("payload_chars")).alias("payload"))


def payload_fanout(spark: SparkSession, data_dir: str, target_uri: str | None = None) -> DataFrame:
    """Generate every request's payload rows, write them as a table, and summarise each request.

    Returns per request: rows, total_chars (code points) and distinct_payloads;
    requests that yield nothing report zeros.
    """
    target = target_uri or fresh_path(spark, "payload-rows")
    requests = _requests(spark, data_dir)
    generated_rows(requests).write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    summary = written.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.char_length("payload")).alias("total_chars"),
        F.count_distinct("payload").alias("distinct_payloads"),
    )
    return requests.select("request_id").join(summary, "request_id", "left").select(
        "request_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                        ("rows", "total_chars", "distinct_payloads")],
    )


# DuckDB: rows per partition, as stated for the generator.
ROWS_EACH = "greatest(10, (floor(row_limit / 10) + 1) * 10)"

PAYLOAD_FANOUT_SQL = f"""
WITH r AS (
  SELECT request_id, payload_chars, length(fill) AS fill_chars,
         CASE WHEN partitions >= 1 AND row_limit IS NOT NULL THEN partitions * {ROWS_EACH} ELSE 0 END AS n
  FROM generate_requests
)
SELECT request_id, CAST(n AS BIGINT) AS rows, CAST(n * payload_chars * fill_chars AS BIGINT) AS total_chars,
       CAST(CASE WHEN n > 0 THEN 1 ELSE 0 END AS BIGINT) AS distinct_payloads
FROM r
"""


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated rows per requested partition, listing partitions that received none with 0."""
    requests = _requests(spark, data_dir)
    units = partition_units(requests).select("request_id", "partition_index")
    counts = generated_rows(requests).groupBy("request_id", "partition_index").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return units.join(counts, ["request_id", "partition_index"], "left").select(
        "request_id", F.col("partition_index").alias("partition_id"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )


PARTITION_ROW_COUNTS_SQL = f"""
SELECT request_id, CAST(unnest(range(0, partitions)) AS INTEGER) AS partition_id,
       CAST({ROWS_EACH} AS BIGINT) AS row_count
FROM generate_requests WHERE partitions >= 1 AND row_limit IS NOT NULL
"""


def distinct_generated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (request, payload) rows; payloads are compared whole."""
    distinct = generated_rows(_requests(spark, data_dir)).select("request_id", "payload").distinct()
    return distinct.select(
        "request_id", F.char_length("payload").cast("long").alias("payload_chars"),
        F.left(F.col("payload"), F.lit(16)).alias("payload_prefix"),
    )


DISTINCT_GENERATED_ROWS_SQL = """
SELECT request_id, CAST(payload_chars * length(fill) AS BIGINT) AS payload_chars,
       left(repeat(fill, least(payload_chars, 16)), 16) AS payload_prefix
FROM generate_requests WHERE partitions >= 1 AND row_limit IS NOT NULL
"""


def range_partition_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's ids 0..n-1 split into contiguous slices, one per partition, tagged with it."""
    units = partition_units(_requests(spark, data_dir))
    n = F.col("partitions") * F.col("rows_each")
    k = F.col("partition_index")
    bounds = units.select(
        "request_id", k.alias("partition_id"),
        F.floor(k * n / F.col("partitions")).cast("long").alias("_start"),
        F.floor((k + 1) * n / F.col("partitions")).cast("long").alias("_stop"),
    )
    return G.expand_range(bounds, "_start", "_stop", out="id").select(
        "request_id", "id", F.col("partition_id").cast("int").alias("partition_id")
    )


RANGE_PARTITION_TAGS_SQL = f"""
WITH r AS (SELECT request_id, partitions AS p, partitions * {ROWS_EACH} AS n FROM generate_requests
           WHERE partitions >= 1 AND row_limit IS NOT NULL),
slices AS (SELECT request_id, p, n, unnest(range(0, p)) AS k FROM r)
SELECT request_id,
       CAST(unnest(range(CAST(floor(k * n / p) AS BIGINT), CAST(floor((k + 1) * n / p) AS BIGINT))) AS BIGINT) AS id,
       CAST(k AS INTEGER) AS partition_id
FROM slices
"""


def synthetic_strings(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows 0..row_limit-1 per request whose text is the prefix plus a seeded uniform number in [0, 1)."""
    requests = _requests(spark, data_dir).where(F.col("row_limit") >= 1).select(
        "request_id", "prefix", F.lit(0).cast("long").alias("_start"), F.col("row_limit").cast("long").alias("_stop")
    )
    rows = G.expand_range(requests, "_start", "_stop", out="id")
    u = G.seeded_uniform(seed, "request_id", "id")
    return rows.select("request_id", "id", F.concat(F.col("prefix"), G.decimal_text(u)).alias("large_string"))
