import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import changes as CH
from tessera.plans import versioned as V
from tests.compare import assert_same_bag, duck

KINDS = ("update", "delete", "merge", "overwrite")


def model_change_job(base, commands, merge_rows):
    """Plain-Python statement of the change job: (versions, history, skipped)."""
    rows = list(base)
    versions = [list(rows)]
    history = [(0, None, "WRITE", 0, 0, len(rows), len(rows))]
    skipped = {}
    for c in sorted(commands, key=lambda c: (c["requested_at"], c["request_id"])):
        r, kind = c["request_id"], c["kind"]
        if kind not in KINDS:
            skipped[r] = "unknown_kind"
            continue
        source = sorted({(m["id"], m["number"], m["arrived_at"]) for m in merge_rows if m["request_id"] == r},
                        key=repr)
        if kind == "update":
            k, a = c["match_id"], c["addend"]
            hit = [i is not None and k is not None and i == k for i in rows]
            if not any(hit):
                skipped[r] = "no_change"
                continue
            rows = [(i + a if a is not None else None) if h else i for i, h in zip(rows, hit)]
            history.append((len(versions), r, "UPDATE", sum(hit), 0, 0, len(rows)))
        elif kind == "delete":
            m = c["modulus"]
            hit = [i is not None and m not in (None, 0) and math.fmod(i, m) == 0 for i in rows]
            if not any(hit):
                skipped[r] = "no_change"
                continue
            rows = [i for i, h in zip(rows, hit) if not h]
            history.append((len(versions), r, "DELETE", 0, sum(hit), 0, len(rows)))
        elif kind == "merge":
            if not source:
                skipped[r] = "no_change"
                continue
            per_key = Counter(s[0] for s in source if s[0] is not None)
            number = {s[0]: s[1] for s in source if s[0] is not None}
            if any(i is not None and per_key.get(i, 0) > 1 for i in rows):
                skipped[r] = "ambiguous_match"
                continue
            present = {i for i in rows if i is not None}
            updated = sum(1 for i in rows if i in per_key)
            inserted = [s[0] for s in source if s[0] is None or s[0] not in present]
            rows = [number[i] if i in per_key else i for i in rows] + inserted
            history.append((len(versions), r, "MERGE", updated, 0, len(inserted), len(rows)))
        else:
            deleted = len(rows)
            rows = [s[0] for s in source]
            history.append((len(versions), r, "WRITE", 0, deleted, len(rows), len(rows)))
        versions.append(list(rows))
    return versions, history, skipped


def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def check_against_model(spark, data_dir, lookahead=V.LOOKAHEAD):
    versions, history, skipped = model_change_job(
        [r["id"] for r in table_rows(data_dir, "base_ids")],
        table_rows(data_dir, "change_requests"),
        table_rows(data_dir, "merge_rows"),
    )
    table = V.run_change_job(spark, data_dir, lookahead=lookahead)
    got_history = [
        (r.version, r.request_id, r.operation, r.rows_updated, r.rows_deleted, r.rows_inserted, r.live_rows)
        for r in table.history().orderBy("version").collect()
    ]
    assert got_history == history
    assert {r.request_id: r.reason for r in table.skipped().collect()} == skipped
    for v, expected in enumerate(versions):
        assert Counter(r.id for r in table.read(v).collect()) == Counter(expected)
    return table


def write_tables(folder, base, commands, merge_rows):
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    pq.write_table(pa.table({"id": pa.array(base, pa.int64())}), f"{folder}/base_ids.parquet")
    cmd_cols = {k: [c.get(k) for c in commands] for k in ("request_id", "kind", "match_id", "addend", "modulus")}
    cmd_cols["requested_at"] = [t0 + timedelta(days=c["day"]) for c in commands]
    pq.write_table(pa.table({
        "request_id": pa.array(cmd_cols["request_id"], pa.int64()),
        "kind": pa.array(cmd_cols["kind"], pa.string()),
        "match_id": pa.array(cmd_cols["match_id"], pa.int64()),
        "addend": pa.array(cmd_cols["addend"], pa.int64()),
        "modulus": pa.array(cmd_cols["modulus"], pa.int64()),
        "requested_at": pa.array(cmd_cols["requested_at"], pa.timestamp("us", tz="UTC")),
    }), f"{folder}/change_requests.parquet")
    sources = pa.table({
        "request_id": pa.array([m[0] for m in merge_rows], pa.int64()),
        "id": pa.array([m[1] for m in merge_rows], pa.int64()),
        "number": pa.array([m[2] for m in merge_rows], pa.int64()),
        "arrived_at": pa.array([t0 + timedelta(days=m[3]) for m in merge_rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(sources, f"{folder}/merge_rows.parquet")
    pq.write_table(sources.append_column("row_id", pa.array(range(len(sources)), pa.int64())), f"{folder}/upsert_rows.parquet")


# Repeated, matched, unmatched and missing ids, with a command that changes nothing at the end.
BASE = [12, 40, 40, 77, None, 300]
COMMANDS = [
    {"request_id": 1, "kind": "update", "match_id": 40, "addend": 3, "day": 1},
    {"request_id": 2, "kind": "delete", "modulus": 50, "day": 2},
    {"request_id": 3, "kind": "merge", "day": 3},
    {"request_id": 4, "kind": "merge", "day": 4},
    {"request_id": 5, "kind": "delete", "modulus": 50, "day": 5},
    {"request_id": 6, "kind": "overwrite", "day": 6},
    {"request_id": 7, "kind": "update", "match_id": 5, "addend": 1, "day": 7},
]
SOURCES = [(3, 12, 500, 3), (3, 43, 7, 3), (3, None, 1, 3), (3, 88, 9, 3), (4, 500, 12, 4), (4, 88, 600, 4), (4, 901, 2, 4),
           (6, 4, None, 6), (6, None, 8, 6), (6, 31, None, 6)]


def ids(df):
    return Counter(r.id for r in df.collect())


def test_each_command_changes_what_the_last_one_left(spark, tmp_path):
    write_tables(tmp_path, BASE, COMMANDS, SOURCES)
    table = check_against_model(spark, str(tmp_path))
    states = [BASE, [12, 43, 43, 77, None, 300], [12, 43, 43, 77, None], [500, 7, 7, 77, None, None, 88],
              [12, 7, 7, 77, None, None, 600, 901], [12, 7, 7, 77, None, None, 901], [4, None, 31]]
    assert [ids(table.read(v)) for v in range(7)] == list(map(Counter, states))
    assert {r.request_id: r.reason for r in table.skipped().collect()} == {7: "no_change"}


ODD_COMMANDS = [
    {"request_id": 10, "kind": "Update", "match_id": 1, "addend": 1, "day": 1},
    {"request_id": 11, "kind": None, "day": 1},
    {"request_id": 12, "kind": "update", "match_id": None, "addend": 1, "day": 2},
    {"request_id": 13, "kind": "delete", "modulus": None, "day": 2},
    {"request_id": 14, "kind": "merge", "day": 3},
    {"request_id": 9, "kind": "merge", "day": 3},
    {"request_id": 15, "kind": "delete", "modulus": 2, "day": 4},
    {"request_id": 16, "kind": "merge", "day": 5},
    {"request_id": 17, "kind": "update", "match_id": 3, "addend": None, "day": 6},
    {"request_id": 18, "kind": "delete", "modulus": 0, "day": 7},
    {"request_id": 19, "kind": "overwrite", "day": 8},
]
ODD_SOURCES = [
    (9, 1, 100, 1), (9, 1, 100, 1), (9, None, 7, 1), (9, None, 7, 1), (9, 50, 5, 1), (9, 50, 6, 1),
    (14, 3, 30, 1), (14, 3, 31, 2),
    (16, 100, -3, 1), (16, 77, 1, 1),
    (19, None, None, 1), (19, 4, None, 1), (19, 4, None, 2),
]


def test_odd_sequence(spark, tmp_path):
    write_tables(tmp_path, [1, 1, 2, 3, None, -4, 3], ODD_COMMANDS, ODD_SOURCES)
    table = check_against_model(spark, str(tmp_path))
    skipped = {r.request_id: r.reason for r in table.skipped().collect()}
    assert skipped[10] == "unknown_kind" and skipped[11] == "unknown_kind"
    assert skipped[12] == "no_change" and skipped[13] == "no_change" and skipped[18] == "no_change"
    assert skipped[14] == "ambiguous_match"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_model_on_tables(spark, data_root, folder):
    check_against_model(spark, f"{data_root}/{folder}")


@pytest.mark.parametrize("lookahead", [1, 2, 3])
def test_small_lookahead_windows(spark, tmp_path, lookahead):
    write_tables(tmp_path, [1, 1, 2, 3, None, -4, 3], ODD_COMMANDS, ODD_SOURCES)
    check_against_model(spark, str(tmp_path), lookahead)


SQL_CHECKED = ["update_where", "delete_where", "merge_insert_only", "merge_ambiguity_check", "late_merge_rows",
               "read_version_as_of"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same_bag(getattr(V, name)(spark, sf001), getattr(V, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["merge_one_request", "merge_update_only", "merge_change_metrics"])
def test_merge_queries_match_sql_for_unambiguous_request(spark, tmp_path, name):
    write_tables(tmp_path, BASE, COMMANDS, SOURCES + [(3, None, 2, 3)])
    assert_same_bag(getattr(V, name)(spark, str(tmp_path)), getattr(V, name.upper() + "_SQL"), str(tmp_path))


def test_ambiguous_merge_fails_and_writes_nothing(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    write_tables(data, [1, 2, 3], [{"request_id": 1, "kind": "merge", "day": 1}], [(1, 2, 20, 1), (1, 2, 21, 1)])
    root = str(tmp_path / "table")
    with pytest.raises(CH.AmbiguousMergeError):
        V.merge_one_request(spark, str(data), root=root)
    assert not (tmp_path / "table").exists()


def test_update_semantics(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (None, 5)], "a long, b long")
    out = CH.update_where(df, F.col("a") < F.col("b"), {"a": F.col("b"), "b": F.col("a")}).collect()
    assert [tuple(r) for r in out] == [(2, 1), (2, 1), (None, 5)]
    kept = CH.delete_where(df, F.col("a") % 2 == 0).collect()
    assert [tuple(r) for r in kept] == [(1, 2), (None, 5)]
    as_text = CH.update_where(df, "a = 2", {"a": "a + 100"}).collect()
    assert [tuple(r) for r in as_text] == [(1, 2), (102, 1), (None, 5)]
    assert [tuple(r) for r in CH.delete_where(df, "a % 9 = 0").collect()] == [(1, 2), (2, 1), (None, 5)]


def test_late_rows_are_strictly_late(spark, sf001):
    rows = V.late_merge_rows(spark, sf001).collect()
    assert all(r.arrived_at > r.requested_at and r.late_seconds >= 0 for r in rows)
    con = duck(sf001)
    assert con.execute("SELECT count(*) FROM merge_rows").fetchall()[0][0] > len(rows)


def test_change_request_outcomes_account_for_every_command(spark, tmp_path):
    write_tables(tmp_path, [1, 1, 2, 3, None, -4, 3], ODD_COMMANDS, ODD_SOURCES)
    rows = V.change_request_outcomes(spark, str(tmp_path)).collect()
    assert sum(r.commands for r in rows) == len(ODD_COMMANDS)
    got = {(r.kind, r.outcome): r.commands for r in rows}
    assert got[("merge", "ambiguous_match")] == 1 and got[(None, "unknown_kind")] == 1


def test_version_storage_report_matches_history(spark, tmp_path):
    write_tables(tmp_path, BASE, COMMANDS, SOURCES)
    root = str(tmp_path / "table")
    table = V.run_change_job(spark, str(tmp_path), root)
    report = {r.version: (r.rows, r.bytes, r.data_files) for r in table.storage().collect()}
    live = {r.version: r.live_rows for r in table.history().collect()}
    assert set(report) == set(live)
    assert all(report[v][0] == live[v] for v in live)
    assert all(report[v][1] > 0 and report[v][2] >= 1 for v in live if live[v] > 0)
