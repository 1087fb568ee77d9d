"""Streaming jobs that keep the headline counts, the cast-loss audit and the table history current.

Each job reads its table as a file stream, keeps an update-mode aggregation
in Spark's state store (checkpointed with the stream's progress), and writes
updated rows per micro-batch through the batch-folder sink. ``run_*`` starts
the query, ``current_*`` reads the present result, and the ``streaming_*``
functions run a stream until it has caught up and return that result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tessera.operators import casts as C
from tessera.operators import commit_log as L
from tessera.operators import keyed as K
from tessera.session import fresh_path
from tessera.streaming.sinks import file_stream, latest_rows, run_update_stream

NAME_LINES = StructType([
    StructField("line_id", LongType()), StructField("file_name", StringType()), StructField("line_no", IntegerType()),
    StructField("value", StringType()),
])
NUMBER_LINES = StructType([
    StructField("line_id", LongType()), StructField("file_name", StringType()), StructField("value", StringType()),
])
COMMIT_LINES = StructType([
    StructField("log_path", StringType()), StructField("file_name", StringType()), StructField("line_no", IntegerType()),
    StructField("line", StringType()), StructField("received_at", TimestampType()),
])

INITIAL_COUNTS = StructType([StructField("letter", StringType()), StructField("distinct_names", LongType()),
                             StructField("line_count", LongType())])
INITIAL_COUNTS_WITH_BATCH = StructType([*INITIAL_COUNTS.fields, StructField("batch_id", LongType())])
LOSS_TOTALS = StructType(
    [StructField("total_rows", LongType()), StructField("null_inputs", LongType())]
    + [StructField(f"{kind}_{t}", LongType()) for t in ("string", "int", "long") for kind in ("lost", "kept")]
)
VERSION_STATE = StructType([
    StructField("log_path", StringType()), StructField("version", LongType()),
    StructField("files_added", LongType()), StructField("files_removed", LongType()),
    StructField("info", StructType([
        StructField("committed_at", TimestampType()), StructField("operation", StringType()),
        StructField("read_version", LongType()), StructField("has_info", BooleanType()),
    ])),
])


# Distinct names per initial


def run_distinct_names(spark: SparkSession, source: str, root: str, pattern: str | None = "name_lines.parquet",
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep distinct names and lines per initial current; write the full per-initial table after each batch.

    Every kept line counts once under its (initial, name) pair and once under
    its initial alone (a NULL name). Spark's state store keeps, per key, the
    line count and the times of the first and last micro-batch that touched it.
    In a batch's output, a pair whose first and last times are equal is new, so
    each batch adds its new pairs to the initial's distinct count and takes the
    initial's line count from its own key. The per-initial table of the previous
    batch is small (one row per initial), so a batch costs its own input plus
    that table, however long the stream has run.
    """
    lines = file_stream(spark, source, NAME_LINES, pattern, max_files_per_trigger)
    keyed = K.keyed_names(lines)
    both = keyed.select(
        "letter", F.explode(F.array(F.col("name"), F.lit(None).cast("string"))).alias("name"),
        F.current_timestamp().alias("seen"),
    )
    state = both.groupBy("letter", "name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
    )
    initials = f"{root}/initials"

    def update_initials(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy("letter").agg(
            F.max(F.when(F.col("name").isNull(), F.col("lines"))).alias("lines_now"),
            F.count_if(F.col("name").isNotNull() & (F.col("first_seen") == F.col("last_seen"))).alias("new_names"),
        )
        before = _initials_before(spark, initials, batch_id)
        merged = before.join(changes, "letter", "full").select(
            "letter",
            (F.coalesce("distinct_names", F.lit(0)) + F.coalesce("new_names", F.lit(0))).cast("long")
            .alias("distinct_names"),
            F.coalesce("lines_now", "line_count").cast("long").alias("line_count"),
        )
        merged.write.mode("overwrite").parquet(f"{initials}/batch_id={batch_id}")

    writer = (
        state.writeStream.outputMode("update").foreachBatch(update_initials)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _initials_before(spark: SparkSession, initials: str, batch_id: int) -> DataFrame:
    """The per-initial table written by the newest batch before ``batch_id`` (empty before the first)."""
    try:
        written = spark.read.schema(INITIAL_COUNTS_WITH_BATCH).parquet(initials)
    except AnalysisException:
        return spark.createDataFrame([], INITIAL_COUNTS)
    last = written.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], INITIAL_COUNTS)
    return written.where(F.col("batch_id") == last).drop("batch_id")


def current_distinct_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names and lines per initial over everything the stream has consumed so far."""
    return _initials_before(spark, f"{root}/initials", 1 << 62)


def streaming_distinct_names_per_initial(spark: SparkSession, data_dir: str, root: str | None = None,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the distinct-names stream over the name lines until caught up; return the current counts."""
    root = root or fresh_path(spark, "stream-names")
    run_distinct_names(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return current_distinct_names(spark, root)


# Cast-loss audit


def run_cast_loss_audit(spark: SparkSession, source: str, root: str, pattern: str | None = "number_lines.parquet",
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the running cast-loss totals (one state row) current as numeric lines arrive."""
    lines = file_stream(spark, source, NUMBER_LINES, pattern, max_files_per_trigger)
    totals = lines.agg(*C.loss_aggregates(F.col("value"))).withColumn("_key", F.lit(0))
    return run_update_stream(totals, f"{root}/totals", f"{root}/checkpoint", available_now)


def current_cast_loss_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per target type: total_rows, null_inputs, lost and kept over everything consumed so far."""
    schema = StructType([StructField("_key", IntegerType()), *LOSS_TOTALS.fields])
    totals = latest_rows(spark, f"{root}/totals", schema, ["_key"]).drop("_key")
    return C.unpivot_targets(totals, (), with_kept=True)


def streaming_cast_loss_audit(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the cast-loss stream over the numeric lines until caught up; return the current audit."""
    root = root or fresh_path(spark, "stream-casts")
    run_cast_loss_audit(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return current_cast_loss_audit(spark, root)


# Table history


def run_table_history(spark: SparkSession, source: str, root: str, pattern: str | None = "commit_lines.parquet",
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-version history rows current; late lines update their version's row, repeats count once.

    Repeated deliveries are dropped by a de-duplication keyed on the line identity with no watermark, so a repeat
    is recognised, and a late line counted, however late it comes; that state grows with the number of distinct lines.
    """
    lines = file_stream(spark, source, COMMIT_LINES, pattern, max_files_per_trigger)
    records = L.parse_records(L.classify_lines(lines))
    is_info = F.col("record_type") == "commitInfo"
    info = F.when(is_info, F.struct(
        F.col("commit_ts").alias("committed_at"), "operation", "read_version", F.lit(True).alias("has_info")
    ))
    state = records.groupBy("log_path", "version").agg(
        F.count_if(F.col("record_type") == "add").alias("files_added"),
        F.count_if(F.col("record_type") == "remove").alias("files_removed"),
        F.min_by(info, F.when(is_info, F.col("line_no"))).alias("info"),
    )
    return run_update_stream(state, f"{root}/versions", f"{root}/checkpoint", available_now)


def current_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Per log_path and version: committed_at, operation, read_version, files_added, files_removed."""
    rows = latest_rows(spark, f"{root}/versions", VERSION_STATE, ["log_path", "version"])
    return rows.select(
        "log_path", "version", F.col("info.committed_at").alias("committed_at"),
        F.col("info.operation").alias("operation"),
        F.when(F.col("version") > 0, F.col("info.read_version")).alias("read_version"),
        "files_added", "files_removed",
    )


def streaming_table_history(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the history stream over the commit lines until caught up; return the current history."""
    root = root or fresh_path(spark, "stream-history")
    run_table_history(spark, data_dir, root, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return current_table_history(spark, root)
