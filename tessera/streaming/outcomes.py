"""What became of every change command, kept right while the source rows of merges and overwrites stream in.

Commands apply in their order, however their rows arrive. When new rows come in for a command, its outcome and those of all
later commands are taken back: the table is branched off the version before that command, and the commands from there on
are applied again with all rows received so far. So batch sizes, repeated deliveries and restarts leave no trace in the result.

Layout under the job's root::

    base/                    the table as it was before any command
    arrived/batch_id=<n>/    source rows first delivered by micro-batch n
    runs/<n>-<id>/           versions made after micro-batch n
    outcomes/batch_id=<n>/   outcomes decided after micro-batch n; a command's newest one counts

A replayed batch only looks at the folders of earlier batches and replaces its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tessera.plans.versioned import SOURCE_KINDS, apply_commands
from tessera.session import fresh_path
from tessera.sources.tables import read_table
from tessera.sources.versioned import DEFAULT_CREATED_AT, VersionedTable
from tessera.streaming.sinks import file_stream

SOURCE_ROWS = StructType([StructField(c, LongType()) for c in ("row_id", "request_id", "id", "number")] + [StructField("arrived_at", TimestampType())])
BATCH = StructField("batch_id", LongType())
COUNTS = ["rows_updated", "rows_inserted", "rows_deleted"]
OUTCOMES = "request_id long, requested_at timestamp, version long, reason string, rows_updated long, rows_inserted long, rows_deleted long, live_rows long, snapshot string, place long"
ORDER = ("requested_at", "request_id")


class OutcomeLog:
    """Arrived rows and decided outcomes under ``root``, as micro-batches leave them."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, commands: DataFrame) -> None:
        self.spark, self.root, self.commands = spark, root.rstrip("/"), commands
        table = VersionedTable(spark, f"{self.root}/base")
        # Empty first batches make the folders, so that later reads need not ask whether there is anything yet.
        self.start = table.latest()
        if self.start is None:
            spark.createDataFrame([], SOURCE_ROWS).write.mode("overwrite").parquet(f"{self.root}/arrived/batch_id=-1")
            spark.createDataFrame([], OUTCOMES).write.mode("overwrite").parquet(f"{self.root}/outcomes/batch_id=-1")
            self.start = table.create(base, DEFAULT_CREATED_AT, check_exists=False)
        self.base_path = table.snapshot_path(0)

    def arrived(self, through: int | None = None) -> DataFrame:
        rows = self.spark.read.schema(StructType([*SOURCE_ROWS.fields, BATCH])).parquet(f"{self.root}/arrived")
        return (rows if through is None else rows.where(F.col("batch_id") <= through)).drop("batch_id")

    def outcomes(self, through: int | None = None) -> DataFrame:
        """The newest outcome of every command."""
        rows = self.spark.read.schema(f"{OUTCOMES}, batch_id long").parquet(f"{self.root}/outcomes")
        rows = rows if through is None else rows.where(F.col("batch_id") <= through)
        newest = rows.groupBy("request_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "request_id"]), "batch_id").alias("o"))
        return newest.select("request_id", "o.*").drop("batch_id")

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Add the source rows of one micro-batch and decide anew every command that they can change."""
        owners = self.commands.where(F.col("kind").isin(*SOURCE_KINDS)).select("request_id", "requested_at")
        new = batch.join(self.arrived(batch_id - 1).select("row_id"), "row_id", "left_anti").dropDuplicates(["row_id"])
        new.select(*SOURCE_ROWS.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/arrived/batch_id={batch_id}")
        decided = self.outcomes(batch_id - 1)
        pending = self.commands
        if not decided.isEmpty():
            mine = self.spark.read.schema(SOURCE_ROWS).parquet(f"{self.root}/arrived/batch_id={batch_id}")
            first = owners.join(mine, "request_id", "left_semi").agg(F.min(F.struct(*ORDER)).alias("at")).first()["at"]
            if first is None:
                self.spark.createDataFrame([], OUTCOMES).write.mode("overwrite").parquet(f"{self.root}/outcomes/batch_id={batch_id}")
                return
            at = F.struct(F.lit(first["requested_at"]).alias("requested_at"), F.lit(first["request_id"]).alias("request_id"))
            pending, decided = pending.where(F.struct(*ORDER) >= at), decided.where(F.struct(*ORDER) < at)
        last = decided.where("version IS NOT NULL").orderBy(F.desc("version")).first()
        state = last.asDict() if last else self.start
        run = f"{self.root}/runs/{batch_id}-{uuid.uuid4().hex}"
        table = VersionedTable(self.spark, f"{run}/table", branch_of=(state["version"], last["snapshot"], last["place"]) if last else (0, self.base_path))
        apply_commands(table, state, pending.orderBy(*ORDER).toLocalIterator(), self.arrived(batch_id))
        made = F.when(F.col("version").isNotNull(), F.concat(F.lit(f"{table.root}/spans/version="), F.col("stored_with").cast("string")))
        table.log().select("request_id", F.coalesce("requested_at", "committed_at").alias("requested_at"), "version", "reason", *COUNTS, "live_rows",
                           made.alias("snapshot"), "place").write.mode("overwrite").parquet(f"{self.root}/outcomes/batch_id={batch_id}")

    def by_source_command(self) -> DataFrame:
        """One row for every merge and overwrite command: its source rows, late ones among them, and its outcome."""
        owners = self.commands.where(F.col("kind").isin(*SOURCE_KINDS)).select("request_id", "kind", "requested_at")
        counts = self.arrived().groupBy("request_id", "arrived_at").agg(F.count("*").alias("n")).join(owners, "request_id").groupBy("request_id").agg(
            F.sum("n").alias("source_rows"), F.sum(F.when(F.col("arrived_at") > F.col("requested_at"), F.col("n"))).alias("late_rows"))
        found = owners.join(counts, "request_id", "left").join(self.outcomes().drop("requested_at"), "request_id", "left")
        filled = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
        return found.select("request_id", "kind", filled("source_rows"), filled("late_rows"), "version", "reason", *map(filled, COUNTS))


def run_outcomes(spark: SparkSession, data_dir: str, source: str, root: str, pattern: str | None = "upsert_rows.parquet",
                 max_files_per_trigger: int | None = None) -> OutcomeLog:
    """Take in all source rows that ``source`` holds and ``root`` has not seen yet, then stop."""
    commands = read_table(spark, data_dir, "change_requests", ["request_id", "kind", "match_id", "addend", "modulus", "requested_at"]).distinct()
    log = OutcomeLog(spark, root, read_table(spark, data_dir, "base_ids", ["id"]), commands)
    rows = file_stream(spark, source, SOURCE_ROWS, pattern, max_files_per_trigger)
    (rows.writeStream.foreachBatch(log.take_in).option("checkpointLocation", f"{log.root}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    if log.outcomes().isEmpty():
        log.take_in(spark.createDataFrame([], SOURCE_ROWS), 0)
    return log


def streaming_merge_rows_by_command(spark: SparkSession, data_dir: str, root: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the upsert rows in until caught up; return what became of every merge and overwrite command."""
    root = root or fresh_path(spark, "stream-outcomes")
    return run_outcomes(spark, data_dir, data_dir, root, max_files_per_trigger=max_files_per_trigger).by_source_command()
