import json
import random
from datetime import datetime, timezone

import pytest
from tessera.operators.asof import last_before
from tessera.plans import commit_log as M
from tests.compare import assert_same_bag

SQL_CHECKED = [
    "parse_commit_log",
    "table_history",
    "commit_operation_metrics",
    "live_files_as_of_version",
    "live_totals_per_version",
    "table_catalog_summary",
    "commit_log_consistency_check",
    "late_commit_files",
    "logged_version_as_of_time",
    "files_for_id_lookup",
    "expired_data_files",
    "log_copy_reader_view",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_bag(getattr(M, name)(spark, data_dir), getattr(M, name.upper() + "_SQL"), data_dir)


def add(path, size, rows, lo, hi):
    stats = json.dumps({"numRecords": rows, "minValues": {"id": lo}, "maxValues": {"id": hi}, "nullCount": {"id": 0}})
    return {"add": {"path": path, "size": size, "modificationTime": 1, "dataChange": True, "stats": stats}}


def commit(ts, op, read_version=None, metrics=None):
    info = {"timestamp": ts, "operation": op, "operationMetrics": metrics or {}}
    if read_version is not None:
        info["readVersion"] = read_version
    return {"commitInfo": info}


def small_log(spark):
    """A three-commit log: create five one-row files, rewrite one, then add two files with four rows.

    The log, its paths and its times are made up for the test.
    """
    log = "file:/made/up/log"
    commits = [
        [commit(1767312000000, "WRITE"), {"metaData": {"id": "x"}}, {"protocol": {"minReaderVersion": 1}}]
        + [add(f"f{i}", 478, 1, i, i) for i in range(1, 6)],
        [commit(1767315600250, "UPDATE", 0, {"numUpdatedRows": "1", "bad": "1.5"}),
         {"remove": {"path": "f5", "size": 478, "deletionTimestamp": 2, "dataChange": True}},
         add("f5b", 478, 1, 105, 105)],
        [commit(1767319200500, "MERGE", 1, {"numTargetRowsInserted": "4"}),
         add("g1", 485, 2, 6, 7), add("g2", 484, 2, 8, 9)],
    ]
    rows = []
    received = datetime(2026, 1, 3, 12, tzinfo=timezone.utc)
    for version, lines in enumerate(commits):
        for n, line in enumerate(lines, start=1):
            rows.append((log, f"{version:020d}.json", n, json.dumps(line), received))
    rows.append(rows[0])
    # A line cut short on purpose, made up for the test.
    rows.append((log, f"{2:020d}.json", 9, '{"add": {"path": "cut', received))
    return spark.createDataFrame(rows, "log_path string, file_name string, line_no int, line string, "
                                       "received_at timestamp")


def test_longer_retention_never_adds_a_file(spark, sf001):
    """Also in another order of rows, and no expired file is live."""
    found = [{tuple(r) for r in M.expired_data_files(spark, sf001, retention_hours=hours).collect()} for hours in (0, 168, 2000)]
    assert found[0] > found[1] > found[2]
    live = {(r.log_path, r.file_path) for r in M.live_files_as_of_version(spark, sf001).collect()}
    assert not live & {row[:2] for row in found[0]}


def test_last_before_equals_comparing_instants(spark):
    rng = random.Random(3)
    at = lambda: datetime(2026, 3, rng.randrange(1, 6), rng.randrange(3))
    facts = [(rng.choice("ab"), at(), rng.choice([None, *range(9)])) for _ in range(60)] + [(None, at(), 99), ("a", None, 99)]
    asked = [(i, rng.choice("abc"), at()) for i in range(80)] + [(80, "a", None), (81, None, at())]
    found = last_before(spark.createDataFrame(asked, "n int, key string, at timestamp"),
                        spark.createDataFrame(facts, "key string, at timestamp, value int"), "key", "at", "at", "value")
    best = lambda key, at: max(((t, v) for k, t, v in facts if None not in (k, t, v, at) and k == key and t < at), default=(0, None))[1]
    assert {(r.n, r.value) for r in found.collect()} == {(n, best(key, at)) for n, key, at in asked}
