"""Jobs over ordered upserts: a table of several columns kept current, and the dated history of every number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.upserts import INSERTED, TOUCHED, ambiguous_commands, fold_upserts
from tessera.session import fresh_path
from tessera.sources.tables import read_table
from tessera.sources.versioned import VersionedTable, observation

# What a matched row takes over, and what a new row starts with.
SET_COLUMNS = {"number": "source.number", "updated_by": "source.request_id"}
FILL_COLUMNS = {"id": "source.id", "number": "source.number", "created_by": "source.request_id"}
ORDER = ["requested_at", "request_id"]


def _merges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_requests", ["request_id", "kind", "requested_at"]).where("kind = 'merge'").distinct()


def _upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upsert_rows").distinct().join(_merges(spark, data_dir).drop("kind"), "request_id")


def merge_into_wide_table(spark: SparkSession, data_dir: str, key: str = "id", set_columns: dict | None = None,
                          fill_columns: dict | None = None, root: str | None = None) -> DataFrame:
    """Apply every merge command's rows to a table of ids, numbers and the commands that made and changed them.

    Commands apply in order of ``requested_at``, ties by ``request_id``, each to the table as the one before left it, but
    all of them are written as one version. A command that would match one row with two different source rows changes
    nothing and is recorded as skipped (``ambiguous_match``), as is one without source rows (``no_change``). No row is removed.
    """
    table = VersionedTable(spark, root or fresh_path(spark, "wide-table"))
    base = read_table(spark, data_dir, "base_ids", ["id"])
    state = table.create(base.select("id", *[F.lit(None).cast("long").alias(c) for c in ("number", "created_by", "updated_by")]),
                         check_exists=root is not None)
    rows, commands = table.read(0, verify=False), _merges(spark, data_dir)
    staged = fresh_path(spark, "upsert-sources")
    _upserts(spark, data_dir).write.parquet(staged)
    sources = spark.read.parquet(staged)
    ambiguous = ambiguous_commands(rows, sources, key, ORDER, "request_id")
    idle = commands.join(sources.select("request_id"), "request_id", "left_anti").select("request_id")
    reasons = {c: "ambiguous_match" for c in ambiguous} | {r.request_id: "no_change" for r in idle.toLocalIterator()}
    skipped = [(c.request_id, c.kind, c.requested_at, reasons[c.request_id])
               for c in commands.orderBy(*ORDER).toLocalIterator() if c.request_id in reasons]
    applied = sources.where(~F.col("request_id").isin(*ambiguous)) if ambiguous else sources
    last = applied.agg(F.max("requested_at")).first()[0]
    if last is None:
        table.record_skips(skipped)
        return rows
    counts = observation("upserts")
    merged = fold_upserts(rows, applied, key, ORDER, set_columns or SET_COLUMNS, fill_columns or FILL_COLUMNS).observe(
        counts, F.count_if(F.col(TOUCHED) & ~F.col(INSERTED)).alias("updated"), F.count_if(INSERTED).alias("inserted"), F.count("*").alias("live"))
    table.commit(merged.select(*rows.columns), "MERGE", last, observation=counts, base=state, skipped_before=skipped)
    return table.read()


def dated_number_history(spark: SparkSession, data_dir: str, target_uri: str | None = None) -> DataFrame:
    """Every number that merge commands gave an id, with the time from which and until which it held.

    Commands that give an id twice are set aside whole, and so are rows without an id. The history is written to
    ``<target>/history`` and what was set aside to ``<target>/set_aside``, with its reason.
    """
    target = target_uri or fresh_path(spark, "number-history")
    rows = _upserts(spark, data_dir)
    named = rows.where("id IS NOT NULL")
    twice = named.groupBy("request_id", "id").agg(F.count("*").alias("n")).where("n > 1").select("request_id").distinct()
    aside = rows.join(twice, "request_id", "left_semi").withColumn("reason", F.lit("repeated_id")).unionByName(
        rows.join(twice, "request_id", "left_anti").where("id IS NULL").withColumn("reason", F.lit("no_id")))
    aside.select("request_id", "row_id", "id", "number", "reason").write.parquet(f"{target}/set_aside")

    in_order = Window.partitionBy("id").orderBy(*ORDER)
    before = F.lag(F.struct("number")).over(in_order)
    given = named.join(twice, "request_id", "left_anti").withColumn("before", before)
    periods = given.where(F.col("before").isNull() | ~F.col("number").eqNullSafe(F.col("before.number"))).select(
        "id", "number", "request_id", F.col("requested_at").alias("valid_from"), F.lead("requested_at").over(in_order).alias("valid_to"))
    periods.write.parquet(f"{target}/history")
    return spark.read.parquet(f"{target}/history")


DATED_NUMBER_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT u.row_id, u.request_id, u.id, u.number, u.arrived_at, c.requested_at
  FROM upsert_rows u JOIN change_requests c ON c.request_id = u.request_id AND c.kind = 'merge' WHERE u.id IS NOT NULL
),
given AS (
  SELECT * FROM rows WHERE request_id NOT IN (SELECT request_id FROM rows GROUP BY request_id, id HAVING count(*) > 1)
),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(number) OVER w AS before FROM given WINDOW w AS (PARTITION BY id ORDER BY requested_at, request_id)
)
SELECT id, number, request_id, requested_at AS valid_from,
       lead(requested_at) OVER (PARTITION BY id ORDER BY requested_at, request_id) AS valid_to
FROM compared WHERE place = 1 OR number IS DISTINCT FROM before
"""
