"""The versioned-table jobs: conditional update, delete and merge, change commands, time travel.

Version 0 of the table holds the base rows. Change commands then apply in
order of ``requested_at`` (ties by ``request_id``):

- ``update``: rows with ``id = match_id`` get ``id + addend``.
- ``delete``: rows with ``id % modulus = 0`` (remainder signed like ``id``) go.
- ``merge``: rows whose id equals a source id take that source row's number;
  source rows whose id matches no row are inserted. A merge where one row
  matches two or more different source rows is skipped as ambiguous.
- ``overwrite``: the rows become the source ids.

An update, delete or merge that touches no row makes no version; such commands,
ambiguous merges and unknown kinds are recorded as skipped. NULL never matches.
A command's source is its ``merge_rows``, whatever their arrival time, with
exact repeats counted once.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import changes as CH
from tessera.operators import commands as K
from tessera.session import fresh_path
from tessera.sources.tables import read_table
from tessera.sources.versioned import DEFAULT_CREATED_AT, TableExistsError, VersionedTable, observation

KINDS = ("update", "delete", "merge", "overwrite")
SOURCE_KINDS = ("merge", "overwrite")
OPERATIONS = {"update": "UPDATE", "delete": "DELETE", "merge": "MERGE", "overwrite": "WRITE"}
DEFAULT_AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)

def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_ids", ["id"])


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_requests")


def _merge_rows(spark: SparkSession, data_dir: str, source_table: str = "merge_rows") -> DataFrame:
    return read_table(spark, data_dir, source_table)


def command_source(merge_rows: DataFrame, request_id: int) -> DataFrame:
    """Source rows of one command, exact repeats counted once."""
    return merge_rows.where(F.col("request_id") == F.lit(request_id)).dropDuplicates()


def default_merge_request(spark: SparkSession, data_dir: str, source_table: str = "upsert_rows") -> int:
    """The merge command with the most source rows, ties by the smallest request_id."""
    merges = _commands(spark, data_dir).where(F.col("kind") == "merge").select("request_id")
    counts = _merge_rows(spark, data_dir, source_table).groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    best = merges.join(counts, "request_id", "left").select(
        "request_id", F.coalesce("n", F.lit(0)).alias("n")
    ).orderBy(F.col("n").desc(), F.col("request_id").asc()).limit(1).collect()
    if not best:
        raise LookupError("no merge command in change_requests")
    return int(best[0]["request_id"])


def check_unambiguous(target: DataFrame, source: DataFrame) -> None:
    """Raise AmbiguousMergeError if a target row matches two or more different source rows."""
    by_key = CH.source_by_key(source, "id", "number")
    if not CH.ambiguous_matches(target, by_key, "id").isEmpty():
        raise CH.AmbiguousMergeError("a target row matches two or more different source rows")


# Single-command jobs


def update_where(spark: SparkSession, data_dir: str, k: int | None = None, amount: int = 100,
                 root: str | None = None) -> DataFrame:
    """Add ``amount`` to every id equal to ``k`` (default: the smallest id); version it only if a row matched."""
    base = _base(spark, data_dir)
    if k is None:
        k = base.agg(F.min("id")).collect()[0][0]
    table = VersionedTable(spark, root or fresh_path(spark, "update-where"))
    chosen = F.col("id") == F.lit(k).cast("long")
    table.create(base, check_exists=root is not None, matching=chosen)
    table.update(chosen, {"id": F.col("id") + F.lit(amount).cast("long")},
                 DEFAULT_CREATED_AT)
    return table.read()


UPDATE_WHERE_SQL = """
SELECT CASE WHEN id = (SELECT min(id) FROM base_ids) THEN id + 100 ELSE id END AS id FROM base_ids
"""


def delete_where(spark: SparkSession, data_dir: str, m: int = 9, root: str | None = None) -> DataFrame:
    """Remove rows whose id is a multiple of ``m``; version it only if a row was removed."""
    table = VersionedTable(spark, root or fresh_path(spark, "delete-where"))
    multiple = CH.id_remainder_is_zero(F.col("id"), F.lit(m).cast("long"))
    table.create(_base(spark, data_dir), check_exists=root is not None, matching=multiple)
    table.delete(multiple, DEFAULT_CREATED_AT)
    return table.read()


DELETE_WHERE_SQL = "SELECT id FROM base_ids WHERE (id % 9 = 0) IS NOT TRUE"

# DuckDB: the default merge command and its de-duplicated source.
MERGE_SOURCE_CTE = """
merge_counts AS (
  SELECT c.request_id, count(m.request_id) AS n
  FROM change_requests c LEFT JOIN upsert_rows m ON m.request_id = c.request_id
  WHERE c.kind = 'merge' GROUP BY c.request_id
),
chosen AS (SELECT request_id FROM merge_counts ORDER BY n DESC, request_id LIMIT 1),
src AS (SELECT DISTINCT * FROM upsert_rows WHERE request_id = (SELECT request_id FROM chosen)),
by_key AS (SELECT id, count(*) AS n, any_value(number) AS number FROM src WHERE id IS NOT NULL GROUP BY id)"""
INSERT_SOURCE_CTE = MERGE_SOURCE_CTE.replace("upsert_rows", "merge_rows")


def _merge_inputs(spark: SparkSession, data_dir: str, r: int | None, source_table: str) -> tuple[int, DataFrame, DataFrame]:
    r = default_merge_request(spark, data_dir, source_table) if r is None else r
    return r, _base(spark, data_dir), command_source(_merge_rows(spark, data_dir, source_table), r)


def merge_one_request(spark: SparkSession, data_dir: str, r: int | None = None, root: str | None = None,
                      source_table: str = "upsert_rows") -> DataFrame:
    """Upsert one command's source rows into version 0 and write the result as version 1.

    The source is checked for ambiguous matches before anything is written.
    """
    r, base, source = _merge_inputs(spark, data_dir, r, source_table)
    check_unambiguous(base, source)
    table = VersionedTable(spark, root or fresh_path(spark, "merge-one"))
    table.create(base, check_exists=root is not None)
    merged = CH.merge_flagged(table.read(0, verify=False), source, "id", "number")
    obs = observation("merge")
    rows = merged.observe(
        obs, F.count_if(CH.UPDATED).alias("updated"), F.count_if(CH.INSERTED).alias("inserted"),
        F.count(F.lit(1)).alias("live"),
    ).select("id")
    table.commit(rows, "MERGE", DEFAULT_CREATED_AT, request_id=r, observation=obs)
    return table.read()


MERGE_ONE_REQUEST_SQL = f"""
WITH {MERGE_SOURCE_CTE}
SELECT CASE WHEN b.id IS NOT NULL THEN b.number ELSE t.id END AS id
FROM base_ids t LEFT JOIN by_key b ON t.id = b.id
UNION ALL
SELECT s.id FROM src s WHERE NOT EXISTS (SELECT 1 FROM base_ids t WHERE t.id = s.id)
"""


def merge_update_only(spark: SparkSession, data_dir: str, r: int | None = None, source_table: str = "upsert_rows") -> DataFrame:
    """Matched target ids become the source number; nothing is inserted. Ambiguous matches fail."""
    _, base, source = _merge_inputs(spark, data_dir, r, source_table)
    check_unambiguous(base, source)
    return CH.merge_flagged(base, source, "id", "number", insert=False).select("id")


MERGE_UPDATE_ONLY_SQL = f"""
WITH {MERGE_SOURCE_CTE}
SELECT CASE WHEN b.id IS NOT NULL THEN b.number ELSE t.id END AS id
FROM base_ids t LEFT JOIN by_key b ON t.id = b.id
"""


def merge_insert_only(spark: SparkSession, data_dir: str, r: int | None = None, source_table: str = "merge_rows") -> DataFrame:
    """Every target row unchanged, plus each source row whose id matches no target id."""
    _, base, source = _merge_inputs(spark, data_dir, r, source_table)
    return CH.merge_flagged(base, source, "id", "number", update=False).select("id")


MERGE_INSERT_ONLY_SQL = f"""
WITH {INSERT_SOURCE_CTE}
SELECT id FROM base_ids
UNION ALL
SELECT s.id FROM src s WHERE NOT EXISTS (SELECT 1 FROM base_ids t WHERE t.id = s.id)
"""


def merge_change_metrics(spark: SparkSession, data_dir: str, r: int | None = None, source_table: str = "upsert_rows") -> DataFrame:
    """Source rows, rows updated, inserted and copied unchanged by one merge, without writing it."""
    r, base, source = _merge_inputs(spark, data_dir, r, source_table)
    check_unambiguous(base, source)
    merged = CH.merge_flagged(base, source, "id", "number")
    flags = merged.agg(
        F.count_if(CH.UPDATED).alias("rows_updated"), F.count_if(CH.INSERTED).alias("rows_inserted"),
        F.count(F.lit(1)).alias("rows_after"),
    )
    return flags.select(
        F.lit(r).cast("long").alias("request_id"),
        source.select(F.count(F.lit(1))).scalar().alias("source_rows"),
        "rows_updated", "rows_inserted",
        (F.col("rows_after") - F.col("rows_updated") - F.col("rows_inserted")).alias("rows_copied"),
        "rows_after",
    )


MERGE_CHANGE_METRICS_SQL = f"""
WITH {MERGE_SOURCE_CTE},
upd AS (SELECT count(*) AS n FROM base_ids t WHERE t.id IN (SELECT id FROM by_key)),
ins AS (SELECT count(*) AS n FROM src s WHERE NOT EXISTS (SELECT 1 FROM base_ids t WHERE t.id = s.id)),
tot AS (SELECT count(*) AS n FROM base_ids)
SELECT (SELECT request_id FROM chosen) AS request_id, (SELECT count(*) FROM src) AS source_rows,
       upd.n AS rows_updated, ins.n AS rows_inserted, tot.n - upd.n AS rows_copied, tot.n + ins.n AS rows_after
FROM upd, ins, tot
"""


def merge_ambiguity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merge command: non-NULL ids carried by two or more different source rows, with their numbers.

    Rows are counted per (request, id, number) before grouping, so a heavily
    repeated key sends one pair per number through the shuffle; the number list
    is expanded only in the output row.
    """
    merges = _commands(spark, data_dir).where(F.col("kind") == "merge").select("request_id")
    rows = _merge_rows(spark, data_dir).join(merges, "request_id", "left_semi").dropDuplicates() \
        .where(F.col("id").isNotNull())
    per_number = rows.groupBy("request_id", "id", "number").agg(F.count(F.lit(1)).cast("int").alias("n"))
    grouped = per_number.groupBy("request_id", "id").agg(
        F.sum("n").alias("source_rows"),
        F.sort_array(F.collect_list(F.struct("number", "n"))).alias("pairs"),
    ).where(F.col("source_rows") >= 2)
    return grouped.select(
        "request_id", "id", F.col("source_rows").cast("long").alias("source_rows"),
        F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["number"], p["n"]))).alias("numbers"),
    )


MERGE_AMBIGUITY_CHECK_SQL = """
WITH rows AS (
  SELECT DISTINCT m.request_id, m.id, m.number, m.arrived_at FROM merge_rows m
  WHERE m.id IS NOT NULL AND m.request_id IN (SELECT request_id FROM change_requests WHERE kind = 'merge')
)
SELECT request_id, id, count(*) AS source_rows, list(number ORDER BY number NULLS FIRST) AS numbers
FROM rows GROUP BY request_id, id HAVING count(*) >= 2
"""


def late_merge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that arrived after their command was requested, with the delay in whole seconds."""
    commands = _commands(spark, data_dir).select("request_id", "requested_at")
    rows = _merge_rows(spark, data_dir).dropDuplicates().join(commands, "request_id")
    late = rows.where(F.col("arrived_at") > F.col("requested_at"))
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("requested_at")
    return late.select(
        "request_id", "id", "number", "arrived_at", "requested_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("late_seconds"),
    )


LATE_MERGE_ROWS_SQL = """
WITH rows AS (SELECT DISTINCT request_id, id, number, arrived_at FROM merge_rows)
SELECT r.request_id, r.id, r.number, r.arrived_at, c.requested_at,
       CAST(floor(date_diff('microsecond', c.requested_at, r.arrived_at) / 1000000) AS BIGINT) AS late_seconds
FROM rows r JOIN change_requests c ON r.request_id = c.request_id
WHERE r.arrived_at > c.requested_at
"""


# The change-command job


def _resume_position(table: VersionedTable) -> tuple | None:
    """(requested_at, request_id) of the last command already applied or skipped, if any."""
    done = table.history().where(F.col("request_id").isNotNull()).select(
        F.col("committed_at").alias("at"), "request_id"
    ).unionByName(table.skipped().select(F.col("requested_at").alias("at"), "request_id"))
    last = done.agg(F.max(F.struct("at", "request_id")).alias("last")).collect()[0]["last"]
    return None if last is None else (last["at"], last["request_id"])


LOOKAHEAD = 8192
LATE = "late"


def command_events(table_rows: DataFrame, window: list, sources: DataFrame) -> DataFrame:
    """What the commands of ``window``, placed from 1, do to each id they name; the table's rows arrive at place 0."""
    spark, none = table_rows.sparkSession, F.lit(None).cast("long")
    placed = [(place, c["request_id"], K.ARRIVED if c["kind"] == "overwrite" else K.MERGED)
              for place, c in enumerate(window, 1) if c["kind"] in SOURCE_KINDS]
    updates = [(c["match_id"], place, c["addend"]) for place, c in enumerate(window, 1)
               if c["kind"] == "update" and c["match_id"] is not None]
    # As Arrow tables, which need no Python worker.
    table = lambda rows, names: spark.createDataFrame(pa.table([pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))], names=names))
    owners = F.broadcast(table(placed, ["place", "request_id", "event"]).withColumn("event", F.col("event").cast("int")))
    # Placed once for both steps: exact repeats go, then rows of an id are counted.
    mine = sources.join(owners, "request_id").repartition("id", "place").distinct()
    counted = [
        table_rows.groupBy("id").agg(F.count("*").alias("copies")).select("id", F.lit(0).cast("long").alias("place"), F.lit(K.ARRIVED).alias("event"), "copies", none.alias("value")),
        mine.groupBy("id", "place", "event").agg(F.count("*").alias("copies"), F.first("number").alias("value")),
        table(updates, ["id", "place", "value"]).select("id", "place", F.lit(K.UPDATED).alias("event"), none.alias("copies"), "value"),
    ]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])


def window_outcome(window: list, spans: DataFrame, refused: set, state: dict) -> tuple[list[dict], list[tuple]]:
    """History rows of the versions that ``window`` makes after ``state``, and the commands that make none, with the reason.

    Rows that a command changes or removes end at its place, and those it brings begin there, so their counts tell all.
    """
    ends = F.explode(F.array(F.struct(F.col("first").alias("place"), F.col("copies").alias("begun"), F.lit(0).alias("ended")),
                             F.struct(F.col("ended").alias("place"), F.lit(0).alias("begun"), F.col("copies").alias("ended"))))
    counts = spans.select(ends.alias("e")).select("e.*").where("place > 0").groupBy("place").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    found = {r.place: (r.begun, r.ended) for r in counts.collect()}
    versions, skips, version, live = [], [], state["version"], state["live_rows"]
    for place, c in enumerate(window, 1):
        kind, (begun, ended) = c["kind"], found.get(place, (0, 0))
        reason = "unknown_kind" if kind not in KINDS else "ambiguous_match" if place in refused else \
            "no_change" if kind != "overwrite" and not begun + ended else None
        if reason is not None:
            skips.append((c["request_id"], kind, c["requested_at"], reason))
            continue
        live += begun - ended
        removed = ended if kind in ("delete", "overwrite") else 0
        versions.append({
            "version": version + 1, "request_id": c["request_id"], "operation": OPERATIONS[kind], "committed_at": c["requested_at"],
            "read_version": version, "rows_updated": ended - removed, "rows_deleted": removed,
            "rows_inserted": begun - ended + removed, "live_rows": live, "source_batch": None, "place": place,
        })
        version += 1
    return versions, skips


def apply_commands(table: VersionedTable, state: dict, commands, sources: DataFrame, lookahead: int = LOOKAHEAD) -> dict:
    """Apply ``commands`` (an iterator in application order), ``lookahead`` of them at a time.

    Each window of commands is worked out for all of the table's ids at once (see ``tessera.operators.commands``). Its versions
    are written together, each row once, and then logged with its skipped commands in one write. A run that stops before
    that write leaves the table as it was before the window. Exact repeats in ``sources`` count once.
    """
    spark = table.spark
    while window := list(islice(commands, lookahead)):
        work = f"{table.root}/work/{uuid.uuid4().hex}"
        removing = K.Commands()
        for place, c in enumerate(window, 1):
            if c["kind"] == "overwrite":
                removing.overwrites.append(place)
            elif c["kind"] == "delete" and c["modulus"]:
                removing.deletes.setdefault(c["modulus"], []).append(place)
        events = command_events(table.rows_of(state), window, sources).persist()
        try:
            spans, refused = K.spans_of_ids(spark, events, removing, work)
            state = table.commit_spans(spans, lambda written: window_outcome(window, written, refused, state), state)
        finally:
            events.unpersist()
    return state


def run_change_job(spark: SparkSession, data_dir: str, root: str | None = None, resume: bool = False,
                   created_at: datetime = DEFAULT_CREATED_AT, lookahead: int = LOOKAHEAD,
                   source_table: str = "merge_rows") -> VersionedTable:
    """Create the table from the base rows and apply every change command in order.

    With ``resume``, an existing table at ``root`` continues after the last
    command recorded in its history or skip list; nothing is applied twice.
    Commands that were added since but belong before that one cannot change past
    versions; they are recorded as skipped with the reason ``late``.
    Without it, an existing table is an error.
    """
    table = VersionedTable(spark, root or fresh_path(spark, "versioned-table"))
    commands = _commands(spark, data_dir)
    pending = commands.select("request_id", "kind", "match_id", "addend", "modulus", "requested_at")
    if root is not None and table.exists():
        if not resume:
            raise TableExistsError(f"versioned table already exists at {table.root}")
        position = _resume_position(table)
        if position is not None:
            at, rid = position
            done = table.log().where(F.col("request_id").isNotNull()).select("request_id")
            pending = pending.join(done, "request_id", "left_anti")
            next_up = (F.col("requested_at") > F.lit(at)) | ((F.col("requested_at") == F.lit(at)) & (F.col("request_id") > F.lit(rid)))
            late = pending.where(~next_up).select("request_id", "kind", "requested_at").toLocalIterator()
            while some := list(islice(late, lookahead)):
                table.record_skips([(*row, LATE) for row in some])
            pending = pending.where(next_up)
        state = table.latest()
    else:
        state = table.create(_base(spark, data_dir), created_at, check_exists=root is not None)
    ordered = pending.orderBy("requested_at", "request_id").toLocalIterator()
    apply_commands(table, state, ordered, _merge_rows(spark, data_dir, source_table), lookahead)
    return table


def finished_table(spark: SparkSession, data_dir: str, root: str | None = None) -> VersionedTable:
    """The table that lies at ``root``, as it is; without one, a new table after the change job."""
    if root is not None:
        table = VersionedTable(spark, root)
        if table.exists():
            return table
    return run_change_job(spark, data_dir, root)


def apply_change_requests(spark: SparkSession, data_dir: str, root: str | None = None,
                          source_table: str = "upsert_rows") -> DataFrame:
    """Rows of the latest version after every change command."""
    return run_change_job(spark, data_dir, root, source_table=source_table).read()


def change_request_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per version after the change job: command, time and row counts. Opens the table at ``root`` if there is one."""
    return finished_table(spark, data_dir, root).history().select(
        "version", "request_id", "operation", "committed_at", "read_version", "rows_updated", "rows_deleted",
        "rows_inserted", "live_rows",
    )


def skipped_change_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Commands that made no version, with the reason: unknown_kind, ambiguous_match or no_change."""
    return finished_table(spark, data_dir, root).skipped().select("request_id", "kind", "requested_at", "reason")


def change_request_outcomes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per command kind and outcome, how many commands there were and how many rows they changed.

    The outcome is 'version' for a command that made a version, else its skip
    reason; rows_changed sums rows updated, deleted and inserted by versions.
    """
    table = finished_table(spark, data_dir, root)
    kinds = _commands(spark, data_dir).select("request_id", "kind")
    versions = table.history().where(F.col("request_id").isNotNull()).join(kinds, "request_id", "left").select(
        "kind", F.lit("version").alias("outcome"),
        (F.col("rows_updated") + F.col("rows_deleted") + F.col("rows_inserted")).alias("changed"),
    )
    skips = table.skipped().select("kind", F.col("reason").alias("outcome"), F.lit(0).cast("long").alias("changed"))
    return versions.unionByName(skips).groupBy("kind", "outcome").agg(
        F.count(F.lit(1)).alias("commands"), F.sum("changed").cast("long").alias("rows_changed")
    )


def version_storage_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per version after the change job: data files holding its rows, their bytes (files can be shared) and its rows."""
    return finished_table(spark, data_dir, root).storage()


def read_version_as_of(spark: SparkSession, data_dir: str, v: int = 0, root: str | None = None) -> DataFrame:
    """Rows of version ``v`` after the change job; a version not in the history is an error."""
    return finished_table(spark, data_dir, root).read(v)


def read_timestamp_as_of(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_AS_OF,
                         root: str | None = None) -> DataFrame:
    """Rows of the newest version committed at or before ``t``; an instant before version 0 is an error."""
    return finished_table(spark, data_dir, root).read_at(t)


def version_row_diff(spark: SparkSession, data_dir: str, a: int = 0, b: int | None = None,
                     root: str | None = None) -> DataFrame:
    """Ids whose row counts differ between versions ``a`` and ``b`` (default: 0 and the latest).

    Both versions are counted in one aggregation, with NULL ids as one key. Rows that are stored with their number are not
    written out for it.
    """
    table = finished_table(spark, data_dir, root)
    none = F.lit(0).cast("long")
    left = table.read_counted(a).select("id", F.col("copies").alias("in_a"), none.alias("in_b"))
    right = table.read_counted(b).select("id", none.alias("in_a"), F.col("copies").alias("in_b"))
    counts = left.unionByName(right).groupBy("id").agg(F.sum("in_a").alias("rows_in_a"), F.sum("in_b").alias("rows_in_b"))
    return counts.where(F.col("rows_in_a") != F.col("rows_in_b"))


READ_VERSION_AS_OF_SQL = "SELECT id FROM base_ids"
