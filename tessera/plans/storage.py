"""Storage jobs over the base rows: bucketed catalog tables, copies to any file-system URI, per-file profiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path
from tessera.sources.tables import read_table

DATA_FILE_BUCKETS = 8


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_ids", ["id"])


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int, location: str, files_per_bucket: int = 2) -> None:
    """Save ``df`` as an external catalog table bucketed by ``key``, stored at ``location``.

    Every bucket gets at most ``files_per_bucket`` files, whatever the size of the input; raise it where one key
    owns so many rows that a task should not write them alone.
    """
    part = F.pmod(F.spark_partition_id(), F.lit(files_per_bucket))
    placed = df.repartition(buckets * files_per_bucket, F.pmod(F.hash(key), F.lit(buckets)), part)
    placed.write.bucketBy(buckets, key).mode("errorifexists").option("path", location).saveAsTable(name)


def bucketed_id_table(spark: SparkSession, data_dir: str, table_name: str | None = None,
                      location: str | None = None, buckets: int = 16) -> DataFrame:
    """Save the base rows as a catalog table bucketed by id, read it back by name and count rows per id.

    Counting on the bucket key reads each bucket's files in one task, so the
    aggregation needs no shuffle.
    """
    name = table_name or f"base_ids_bucketed_{uuid.uuid4().hex[:12]}"
    save_bucketed(_base(spark, data_dir), name, "id", buckets, location or fresh_path(spark, "bucketed"))
    return spark.table(name).groupBy("id").agg(F.count(F.lit(1)).alias("row_count"))


BUCKETED_ID_TABLE_SQL = "SELECT id, count(*) AS row_count FROM base_ids GROUP BY id"


def bucketed_order_lines(spark: SparkSession, data_dir: str, buckets: int = 16, names: tuple[str, str] | None = None,
                         location: str | None = None) -> DataFrame:
    """Save orders and their lines as catalog tables bucketed by order key, and join them into one row per order.

    Both tables are cut in the same way, so buckets are summed and merged side by side without a shuffle.
    """
    suffix, base = uuid.uuid4().hex[:12], location or fresh_path(spark, "bucketed-orders")
    orders, lines = names or (f"orders_{suffix}", f"order_lines_{suffix}")
    save_bucketed(read_table(spark, data_dir, "orders"), orders, "o_orderkey", buckets, f"{base}/orders")
    save_bucketed(read_table(spark, data_dir, "lineitem"), lines, "l_orderkey", buckets, f"{base}/lines")
    sums = spark.table(lines).groupBy("l_orderkey").agg(F.count("*").alias("line_count"), F.sum("l_quantity").alias("quantity"))
    joined = spark.table(orders).select("o_orderkey").join(sums.hint("merge"), F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return joined.select(F.col("o_orderkey").alias("order_key"), F.coalesce("line_count", F.lit(0)).alias("line_count"), "quantity")


BUCKETED_ORDER_LINES_SQL = """
SELECT o.o_orderkey AS order_key, coalesce(l.line_count, 0) AS line_count, l.quantity
FROM orders o LEFT JOIN (SELECT l_orderkey, count(*) AS line_count, sum(l_quantity) AS quantity FROM lineitem GROUP BY l_orderkey) l
  ON l.l_orderkey = o.o_orderkey
"""


def object_store_copy(spark: SparkSession, data_dir: str, uri: str | None = None) -> DataFrame:
    """Write the base rows as Parquet at ``uri`` (any Hadoop file-system URI, e.g. s3a://) and read them back."""
    target = uri or fresh_path(spark, "copy")
    _base(spark, data_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


OBJECT_STORE_COPY_SQL = "SELECT id FROM base_ids"


def bucket_of(id_col) -> F.Column:
    """id modulo the bucket count, taken as 0..n-1; NULL ids form bucket -1."""
    return F.when(id_col.isNull(), F.lit(-1)).otherwise(F.pmod(id_col, F.lit(DATA_FILE_BUCKETS))).cast("int")


def write_one_file_per_bucket(df: DataFrame, bucket_col: str, uri: str) -> None:
    """Write ``df`` partitioned by ``bucket_col`` with exactly one data file per bucket.

    Repartitioning by the bucket column puts every row of a bucket in one task,
    which then writes that bucket's single file.
    """
    df.repartition(bucket_col).write.mode("errorifexists").partitionBy(bucket_col).parquet(uri)


def file_profile(spark: SparkSession, uri: str, bucket_col: str, value_col: str) -> DataFrame:
    """Per written data file: its bucket, size on storage, rows, min, max and NULL count of ``value_col``."""
    files = spark.read.parquet(uri).select(
        bucket_col, value_col, F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_bytes"),
    )
    value = F.col(value_col)
    return files.groupBy(bucket_col, "file_path", "file_bytes").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(value).alias("min_id"), F.max(value).alias("max_id"),
        F.count_if(value.isNull()).alias("null_count"),
    )


def data_file_profile(spark: SparkSession, data_dir: str, uri: str | None = None) -> DataFrame:
    """Write the base rows as one Parquet file per id bucket and profile each written file."""
    target = uri or fresh_path(spark, "data-files")
    write_one_file_per_bucket(_base(spark, data_dir).withColumn("bucket", bucket_of(F.col("id"))), "bucket", target)
    return file_profile(spark, target, "bucket", "id").select(
        F.col("bucket").cast("int").alias("bucket"), F.col("file_bytes").cast("long").alias("file_bytes"),
        "row_count", "min_id", "max_id", "null_count",
    )
