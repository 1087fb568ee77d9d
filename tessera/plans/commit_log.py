"""Jobs over copied commit logs: parsing, table history, live files, totals, audits and time travel.

A commit log is a folder of numbered JSON-lines commit files. The copied
lines may arrive twice, late or cut short; every job here counts a line once
and ignores (or reports) lines that are not valid records.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.commit_log import version_of, whole_number
from tessera.operators import commit_log as L
from tessera.session import fresh_path
from tessera.sources.tables import read_table

DEFAULT_AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)
DEFAULT_LOOKUP_ID = 500_000_000
DEFAULT_NOW = datetime(2026, 7, 1, tzinfo=timezone.utc)

RECORD_COLUMNS = [
    "log_path", "version", "line_no", "record_type", "operation", "commit_ts", "read_version", "file_path",
    "file_size", "data_change", "num_records", "min_id", "max_id", "null_count",
]

# DuckDB: de-duplicated lines, their record type and typed fields.
RECORDS_CTE = """
lines AS (
  SELECT DISTINCT ON (log_path, file_name, line_no) log_path, file_name, line_no, line, received_at
  FROM commit_lines ORDER BY log_path, file_name, line_no, received_at, line
),
checked AS (
  SELECT *, CAST(substr(file_name, 1, 20) AS BIGINT) AS version,
         CASE WHEN json_valid(line) THEN line ELSE '0' END AS j
  FROM lines
),
classified AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(j) = 'OBJECT' AND len(json_keys(j)) = 1
                  AND json_keys(j)[1] IN ('commitInfo', 'metaData', 'protocol', 'add', 'remove')
                 THEN json_keys(j)[1] END AS record_type
  FROM checked
),
typed AS (
  SELECT *, json_transform(j, '{"commitInfo": {"timestamp": "BIGINT", "operation": "VARCHAR",
      "readVersion": "BIGINT", "operationMetrics": "MAP(VARCHAR, VARCHAR)"},
      "add": {"path": "VARCHAR", "size": "BIGINT", "dataChange": "BOOLEAN", "stats": "VARCHAR"},
      "remove": {"path": "VARCHAR", "size": "BIGINT", "dataChange": "BOOLEAN", "deletionTimestamp": "BIGINT"}}') AS r
  FROM classified WHERE record_type IS NOT NULL
),
records AS (
  SELECT log_path, version, line_no, record_type, received_at,
         r.commitInfo.operation AS operation, epoch_ms(r.commitInfo.timestamp) AS commit_ts,
         r.commitInfo.readVersion AS read_version, r.commitInfo.operationMetrics AS metrics,
         CASE record_type WHEN 'add' THEN r.add.path WHEN 'remove' THEN r.remove.path END AS file_path,
         CASE record_type WHEN 'add' THEN r.add.size WHEN 'remove' THEN r.remove.size END AS file_size,
         CASE record_type WHEN 'add' THEN r.add.dataChange WHEN 'remove' THEN r.remove.dataChange END
           AS data_change,
         CASE record_type WHEN 'remove' THEN epoch_ms(r.remove.deletionTimestamp) END AS removed_at,
         record_type = 'add' AND r.add.stats IS NOT NULL AS has_stats,
         json_transform(CASE WHEN record_type = 'add' THEN r.add.stats END,
           '{"numRecords": "BIGINT", "minValues": {"id": "BIGINT"}, "maxValues": {"id": "BIGINT"},
             "nullCount": {"id": "BIGINT"}}') AS s
  FROM typed
),
events AS (
  SELECT log_path, file_path, version, record_type = 'add' AS is_add, file_size, s.numRecords AS num_records,
         s.minValues.id AS min_id, s.maxValues.id AS max_id, s.nullCount.id AS null_count, has_stats
  FROM records WHERE record_type IN ('add', 'remove')
)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commit_lines", ["log_path", "file_name", "line_no", "line", "received_at"])


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_records(L.classify_lines(_lines(spark, data_dir)))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line, classified and parsed once, written to the shared folder and read back.

    Reports that look at the lines three or more ways (versions, records, live
    files) read this table instead of de-duplicating and parsing the JSON again
    in every branch of their plan; the one extra write is cheaper than repeated
    parsing once logs are large. Invalid lines keep a NULL record_type.
    """
    target = fresh_path(spark, "commit-lines-parsed")
    L.parse_records(L.classify_lines(_lines(spark, data_dir)), keep_invalid=True).write.parquet(target)
    return spark.read.parquet(target)


def parse_commit_log(spark: SparkSession, data_dir: str, target_uri: str | None = None) -> DataFrame:
    """Parse raw lines with a fixed schema into typed records, quarantining invalid lines.

    Writes ``<target>/records`` (the typed records) and ``<target>/quarantine``
    (log_path, file_name and line_no of every invalid line), and returns the
    records read back.
    """
    target = target_uri or fresh_path(spark, "commit-log")
    classified = L.classify_lines(_lines(spark, data_dir)).persist()
    try:
        classified.where(F.col("record_type").isNull()).select("log_path", "file_name", "line_no", "line") \
            .write.mode("errorifexists").parquet(f"{target}/quarantine")
        L.parse_records(classified).select(*RECORD_COLUMNS).write.mode("errorifexists").parquet(f"{target}/records")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{target}/records")


PARSE_COMMIT_LOG_SQL = f"""
WITH {RECORDS_CTE}
SELECT log_path, version, line_no, record_type, operation, commit_ts, read_version, file_path, file_size,
       data_change, s.numRecords AS num_records, s.minValues.id AS min_id, s.maxValues.id AS max_id,
       s.nullCount.id AS null_count
FROM records
"""


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged table and version: commit time, operation, read version, files added and removed."""
    return L.history(_records(spark, data_dir))


TABLE_HISTORY_SQL = f"""
WITH {RECORDS_CTE},
info AS (SELECT log_path, version, arg_min(struct_pack(commit_ts, operation, read_version), line_no) AS c
         FROM records WHERE record_type = 'commitInfo' GROUP BY log_path, version)
SELECT v.log_path, v.version, i.c.commit_ts AS committed_at, i.c.operation AS operation,
       CASE WHEN v.version > 0 THEN i.c.read_version END AS read_version,
       count(*) FILTER (WHERE record_type = 'add') AS files_added,
       count(*) FILTER (WHERE record_type = 'remove') AS files_removed
FROM records v LEFT JOIN info i ON v.log_path = i.log_path AND v.version = i.version
GROUP BY v.log_path, v.version, i.c
"""


def commit_operation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per operation-metric entry of each commit, its text read as a whole number."""
    infos = _records(spark, data_dir).where(F.col("record_type") == "commitInfo")
    entries = infos.select("log_path", "version", "operation", F.explode("metrics").alias("metric", "text"))
    return entries.select("log_path", "version", "operation", "metric", whole_number(F.col("text")).alias("value"))


COMMIT_OPERATION_METRICS_SQL = f"""
WITH {RECORDS_CTE},
entries AS (
  SELECT log_path, version, operation, unnest(map_entries(metrics)) AS e
  FROM records WHERE record_type = 'commitInfo' AND metrics IS NOT NULL
)
SELECT log_path, version, operation, e.key AS metric,
       CASE WHEN regexp_full_match(e.value, '[+-]?[0-9]+') THEN TRY_CAST(e.value AS BIGINT) END AS value
FROM entries
"""


def live_files_as_of_version(spark: SparkSession, data_dir: str, v: int | None = None) -> DataFrame:
    """Files making up each table as of version ``v`` (default: each table's newest), with their statistics."""
    return L.live_files(_records(spark, data_dir), v).drop("has_stats")


LIVE_FILES_AS_OF_VERSION_SQL = f"""
WITH {RECORDS_CTE},
newest AS (
  SELECT log_path, file_path, arg_max(e, (version, is_add)) AS e
  FROM (SELECT *, struct_pack(version, is_add, file_size, num_records, min_id, max_id, null_count) AS e FROM events)
  GROUP BY log_path, file_path
)
SELECT log_path, file_path, e.version AS added_version, e.file_size AS file_size, e.num_records AS num_records,
       e.min_id AS min_id, e.max_id AS max_id, e.null_count AS null_count
FROM newest WHERE e.is_add
"""


def live_totals_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and version 0..newest: files added and removed, and live files, rows and bytes after it."""
    lines = parsed_lines(spark, data_dir)
    records = lines.where(F.col("record_type").isNotNull())
    return L.live_totals(records, L.versions_per_table(records))


# Brute force: for every version, the newest event of each path at or before it.
LIVE_AT_EACH_VERSION_CTE = """
versions AS (
  SELECT log_path, unnest(range(0, max(version) + 1)) AS version FROM records GROUP BY log_path
),
newest_at AS (
  SELECT v.log_path, v.version, e.file_path,
         arg_max(struct_pack(is_add, file_size, num_records, has_stats), (e.version, e.is_add)) AS n
  FROM versions v JOIN events e ON e.log_path = v.log_path AND e.version <= v.version
  GROUP BY v.log_path, v.version, e.file_path
),
totals AS (
  SELECT log_path, version, count(*) FILTER (WHERE n.is_add) AS live_files,
         CASE WHEN bool_and(n.has_stats) FILTER (WHERE n.is_add) IS NOT FALSE
              THEN coalesce(sum(n.num_records) FILTER (WHERE n.is_add), 0) END AS live_rows,
         coalesce(sum(n.file_size) FILTER (WHERE n.is_add), 0) AS live_bytes
  FROM newest_at GROUP BY log_path, version
)"""

LIVE_TOTALS_PER_VERSION_SQL = f"""
WITH {RECORDS_CTE}, {LIVE_AT_EACH_VERSION_CTE},
counts AS (
  SELECT log_path, version, count(*) FILTER (WHERE record_type = 'add') AS files_added,
         count(*) FILTER (WHERE record_type = 'remove') AS files_removed
  FROM records GROUP BY log_path, version
)
SELECT v.log_path, v.version, coalesce(c.files_added, 0) AS files_added, coalesce(c.files_removed, 0) AS files_removed,
       coalesce(t.live_files, 0) AS live_files, CASE WHEN t.log_path IS NULL THEN 0 ELSE t.live_rows END AS live_rows,
       CAST(coalesce(t.live_bytes, 0) AS BIGINT) AS live_bytes
FROM versions v
LEFT JOIN counts c ON c.log_path = v.log_path AND c.version = v.version
LEFT JOIN totals t ON t.log_path = v.log_path AND t.version = v.version
"""


def table_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged table: newest version, commits, commit span and current size."""
    records = parsed_lines(spark, data_dir).where(F.col("record_type").isNotNull())
    latest = records.groupBy("log_path").agg(F.max("version").alias("latest_version"))
    spans = L.commits(records).groupBy("log_path").agg(
        F.count(F.lit(1)).alias("commits"), F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
    )
    files = L.live_files(records).groupBy("log_path").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.when(F.bool_and("has_stats"), F.sum("num_records")).alias("live_rows"),
        F.sum("file_size").alias("live_bytes"),
    )
    return latest.join(spans, "log_path", "left").join(files, "log_path", "left").select(
        "log_path", "latest_version", F.coalesce("commits", F.lit(0)).alias("commits"), "first_commit_at",
        "last_commit_at", F.coalesce("live_files", F.lit(0)).alias("live_files"),
        F.when(F.col("live_files").isNull(), F.lit(0)).otherwise(F.col("live_rows")).cast("long").alias("live_rows"),
        F.coalesce("live_bytes", F.lit(0)).cast("long").alias("live_bytes"),
    )


TABLE_CATALOG_SUMMARY_SQL = f"""
WITH {RECORDS_CTE},
latest AS (SELECT log_path, max(version) AS latest_version FROM records GROUP BY log_path),
infos AS (SELECT DISTINCT log_path, version, first(commit_ts ORDER BY line_no) OVER (PARTITION BY log_path, version) AS ts
          FROM records WHERE record_type = 'commitInfo'),
spans AS (SELECT log_path, count(*) AS commits, min(ts) AS first_commit_at, max(ts) AS last_commit_at
          FROM infos GROUP BY log_path),
newest AS (
  SELECT log_path, file_path, arg_max(struct_pack(is_add, file_size, num_records, has_stats), (version, is_add)) AS n
  FROM events GROUP BY log_path, file_path
),
files AS (
  SELECT log_path, count(*) AS live_files,
         CASE WHEN bool_and(n.has_stats) THEN sum(n.num_records) END AS live_rows, sum(n.file_size) AS live_bytes
  FROM newest WHERE n.is_add GROUP BY log_path
)
SELECT l.log_path, l.latest_version, coalesce(s.commits, 0) AS commits, s.first_commit_at, s.last_commit_at,
       coalesce(f.live_files, 0) AS live_files,
       CAST(CASE WHEN f.log_path IS NULL THEN 0 ELSE f.live_rows END AS BIGINT) AS live_rows,
       CAST(coalesce(f.live_bytes, 0) AS BIGINT) AS live_bytes
FROM latest l LEFT JOIN spans s ON s.log_path = l.log_path LEFT JOIN files f ON f.log_path = l.log_path
"""


def commit_log_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defect found in the commit logs, one row per finding.

    Issues: malformed_line, missing_commit_info, read_version_mismatch,
    missing_stats, unknown_remove and version_gap.
    """
    classified = parsed_lines(spark, data_dir)
    records = classified.where(F.col("record_type").isNotNull())

    def finding(df: DataFrame, issue: str, line_no=None) -> DataFrame:
        line = F.col("line_no") if line_no is None else F.lit(line_no)
        return df.select("log_path", "version", line.cast("int").alias("line_no"), F.lit(issue).alias("issue"))

    malformed = finding(classified.where(F.col("record_type").isNull()), "malformed_line")
    with_lines = classified.select("log_path", "version").distinct()
    info = L.commits(records)
    missing_info = finding(with_lines.join(info, ["log_path", "version"], "left_anti"), "missing_commit_info", 0)
    infos = records.where(F.col("record_type") == "commitInfo")
    bad_read = infos.where(
        F.when(F.col("version") == 0, F.col("read_version").isNotNull())
        .otherwise(~F.col("read_version").eqNullSafe(F.col("version") - 1))
    )
    mismatch = finding(bad_read, "read_version_mismatch")
    no_stats = finding(records.where((F.col("record_type") == "add") & ~F.col("has_stats")), "missing_stats")
    state = L.file_events(records).groupBy("log_path", "file_path", "version").agg(
        F.bool_or("is_add").alias("ends_added"), F.bool_or(~F.col("is_add")).alias("has_remove")
    )
    before = state.withColumn(
        "live_before",
        F.coalesce(F.lag("ends_added").over(Window.partitionBy("log_path", "file_path").orderBy("version")),
                   F.lit(False)),
    )
    unknown = before.where(F.col("has_remove") & ~F.col("live_before")).select("log_path", "file_path", "version")
    removes = records.where(F.col("record_type") == "remove").select("log_path", "file_path", "version", "line_no")
    unknown_remove = finding(removes.join(unknown, ["log_path", "file_path", "version"], "left_semi"),
                             "unknown_remove")
    gaps = finding(L.versions_per_table(classified).join(with_lines, ["log_path", "version"], "left_anti"),
                   "version_gap", 0)
    return malformed.unionByName(missing_info).unionByName(mismatch).unionByName(no_stats) \
        .unionByName(unknown_remove).unionByName(gaps)


COMMIT_LOG_CONSISTENCY_CHECK_SQL = f"""
WITH {RECORDS_CTE},
present AS (SELECT DISTINCT log_path, version FROM classified),
infos AS (SELECT DISTINCT log_path, version FROM records WHERE record_type = 'commitInfo'),
all_versions AS (SELECT log_path, unnest(range(0, max(version) + 1)) AS version FROM classified GROUP BY log_path),
removes AS (SELECT log_path, file_path, version, line_no FROM records WHERE record_type = 'remove')
SELECT log_path, version, line_no, 'malformed_line' AS issue FROM classified WHERE record_type IS NULL
UNION ALL
SELECT p.log_path, p.version, 0, 'missing_commit_info' FROM present p
WHERE NOT EXISTS (SELECT 1 FROM infos i WHERE i.log_path = p.log_path AND i.version = p.version)
UNION ALL
SELECT log_path, version, line_no, 'read_version_mismatch' FROM records
WHERE record_type = 'commitInfo' AND CASE WHEN version = 0 THEN read_version IS NOT NULL
                                          ELSE read_version IS DISTINCT FROM version - 1 END
UNION ALL
SELECT log_path, version, line_no, 'missing_stats' FROM records WHERE record_type = 'add' AND NOT has_stats
UNION ALL
SELECT r.log_path, r.version, r.line_no, 'unknown_remove' FROM removes r
WHERE coalesce((SELECT arg_max(e.is_add, (e.version, e.is_add)) FROM events e
                WHERE e.log_path = r.log_path AND e.file_path = r.file_path AND e.version < r.version), false) = false
UNION ALL
SELECT a.log_path, a.version, 0, 'version_gap' FROM all_versions a
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.log_path = a.log_path AND p.version = a.version)
"""


def late_commit_files(spark: SparkSession, data_dir: str, threshold: int = 3600) -> DataFrame:
    """Commit files first received more than ``threshold`` seconds after their commit time."""
    lines = _lines(spark, data_dir)
    first = lines.groupBy("log_path", "file_name").agg(F.min("received_at").alias("first_received_at")) \
        .withColumn("version", version_of(F.col("file_name")))
    info = L.commits(_records(spark, data_dir))
    joined = info.join(first, ["log_path", "version"])
    delay_us = F.unix_micros("first_received_at") - F.unix_micros("committed_at")
    return joined.where(delay_us > F.lit(threshold * 1_000_000)).select(
        "log_path", "version", "committed_at", "first_received_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


LATE_COMMIT_FILES_SQL = f"""
WITH {RECORDS_CTE},
info AS (SELECT log_path, version, arg_min(commit_ts, line_no) AS committed_at
         FROM records WHERE record_type = 'commitInfo' GROUP BY log_path, version),
first AS (SELECT log_path, CAST(substr(file_name, 1, 20) AS BIGINT) AS version, min(received_at) AS first_received_at
          FROM commit_lines GROUP BY ALL)
SELECT i.log_path, i.version, i.committed_at, f.first_received_at,
       CAST(floor(date_diff('microsecond', i.committed_at, f.first_received_at::TIMESTAMP) / 1000000) AS BIGINT)
         AS delay_seconds
FROM info i JOIN first f ON f.log_path = i.log_path AND f.version = i.version
WHERE date_diff('microsecond', i.committed_at, f.first_received_at::TIMESTAMP) > CAST(3600 AS BIGINT) * 1000000
"""


def logged_version_as_of_time(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per logged table, the newest version whose commit time is at or before ``t``."""
    info = L.commits(_records(spark, data_dir)).where(F.col("committed_at") <= F.lit(t))
    chosen = info.groupBy("log_path").agg(F.max_by(F.struct("version", "committed_at"), F.col("version")).alias("c"))
    return chosen.select("log_path", F.col("c.version").alias("version"), F.col("c.committed_at").alias("committed_at"))


LOGGED_VERSION_AS_OF_TIME_SQL = f"""
WITH {RECORDS_CTE},
info AS (SELECT log_path, version, arg_min(commit_ts, line_no) AS committed_at
         FROM records WHERE record_type = 'commitInfo' GROUP BY log_path, version)
SELECT log_path, max(version) AS version, arg_max(committed_at, version) AS committed_at
FROM info WHERE committed_at <= TIMESTAMP '2026-04-01 00:00:00' GROUP BY log_path
"""


def files_for_id_lookup(spark: SparkSession, data_dir: str, x: int = DEFAULT_LOOKUP_ID) -> DataFrame:
    """Live files of each table's newest version that may hold id ``x`` (range covers it, or no statistics)."""
    live = L.live_files(_records(spark, data_dir))
    may_hold = ~F.col("has_stats") | ((F.col("min_id") <= F.lit(x)) & (F.col("max_id") >= F.lit(x)))
    return live.where(may_hold).select(
        "log_path", "file_path", F.when(F.col("has_stats"), F.col("min_id")).alias("min_id"),
        F.when(F.col("has_stats"), F.col("max_id")).alias("max_id"),
    )


FILES_FOR_ID_LOOKUP_SQL = f"""
WITH {RECORDS_CTE},
newest AS (
  SELECT log_path, file_path, arg_max(struct_pack(is_add, min_id, max_id, has_stats), (version, is_add)) AS n
  FROM events GROUP BY log_path, file_path
)
SELECT log_path, file_path, n.min_id AS min_id, n.max_id AS max_id FROM newest
WHERE n.is_add AND (NOT n.has_stats OR (n.min_id <= 500000000 AND n.max_id >= 500000000))
"""


def expired_data_files(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW, retention_hours: int = 168) -> DataFrame:
    """Files that no table needs at its newest version and that were removed more than ``retention_hours`` before ``now``."""
    return L.expired_files(_records(spark, data_dir), now - timedelta(hours=retention_hours))


EXPIRED_DATA_FILES_SQL = f"""
WITH {RECORDS_CTE},
newest AS (SELECT log_path, file_path, arg_max(is_add, (version, is_add)) AS live FROM events GROUP BY log_path, file_path),
removes AS (
  SELECT DISTINCT ON (log_path, file_path) log_path, file_path, version AS removed_version, removed_at, file_size
  FROM records WHERE record_type = 'remove' AND file_path IS NOT NULL ORDER BY log_path, file_path, version DESC, line_no
)
SELECT r.log_path, r.file_path, r.removed_version, r.removed_at, r.file_size
FROM removes r JOIN newest n ON n.log_path = r.log_path AND n.file_path = r.file_path
WHERE NOT n.live AND r.removed_at < TIMESTAMP '2026-06-24 00:00:00'
"""


def log_copy_reader_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version in the copied logs: when its file arrived, when readers could use it, and what they saw until then."""
    return L.reader_view(read_table(spark, data_dir, "commit_lines", [*L.LINE_KEY, "received_at"]))


LOG_COPY_READER_VIEW_SQL = """
WITH lines AS (
  SELECT log_path, file_name, line_no, min(received_at) AS received_at FROM commit_lines
  WHERE regexp_full_match(file_name, '[0-9]{20}\\.json') GROUP BY ALL
),
files AS (
  SELECT log_path, CAST(substr(file_name, 1, 20) AS BIGINT) AS version, max(received_at) AS arrived_at FROM lines GROUP BY ALL
),
readable AS (
  SELECT f.log_path, f.version, f.arrived_at, CASE WHEN count(*) = f.version + 1 THEN max(g.arrived_at) END AS readable_at
  FROM files f JOIN files g ON g.log_path = f.log_path AND g.version <= f.version
  GROUP BY f.log_path, f.version, f.arrived_at
)
SELECT r.log_path, r.version, r.arrived_at, r.readable_at,
       (SELECT max(s.version) FROM readable s WHERE s.log_path = r.log_path AND s.readable_at < r.arrived_at) AS seen_version
FROM readable r
"""
