"""Long runs of change commands: every version is readable, but none costs a snapshot or a Spark job of its own."""

import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import commands as K
from tessera.plans import versioned as V
from tests.test_versioned import ids, model_change_job, table_rows, write_tables

BASE = [*range(40), None, 7, 7]
# Ids that move on and on, merges that only an earlier merge makes ambiguous, removals in between and one new start.
COMMANDS = [{"request_id": i, "day": i, **(
    {"kind": "overwrite"} if i == 90 else {"kind": "delete", "modulus": i % 13 + 2} if i % 17 == 0 else {"kind": "merge"} if i % 3 == 0
    else {"kind": "update", "match_id": i * 7 % 60, "addend": 7})} for i in range(1, 151)]
SOURCES = [(i, (i * k * 5) % 83, (i + k * 11) % 90, k) for i in range(3, 151, 3) for k in range(1, 5)] + [(90, None, 1, 1), (9, None, 2, 1)]
SOURCES += [(i, i % 50, number, 9) for i in range(12, 151, 12) for number in (1, 2)]


@pytest.fixture(scope="module")
def done(spark, tmp_path_factory):
    data = tmp_path_factory.mktemp("many")
    write_tables(data, BASE, COMMANDS, SOURCES)
    root = str(data / "table")
    table = V.run_change_job(spark, str(data), root)
    return data, root, table, model_change_job(BASE, table_rows(data, "change_requests"), table_rows(data, "merge_rows"))


def test_latest_rows(spark, done):
    data, _, table, (versions, _, _) = done
    assert len(versions) > 60
    assert ids(table.read()) == Counter(versions[-1])
    assert len(list(data.glob("table/**/part-*.parquet"))) < len(versions)


def test_source_rows_come_from_the_table_named(spark, tmp_path):
    write_tables(tmp_path, [1, 2], [{"request_id": 1, "kind": "merge", "day": 1}], [(1, 2, 20, 1)])
    (tmp_path / "merge_rows.parquet").unlink()
    assert ids(V.apply_change_requests(spark, str(tmp_path))) == Counter([1, 20])


def test_history(spark, done):
    data, root, _, (_, history, _) = done
    rows = V.change_request_history(spark, str(data), root).orderBy("version").collect()
    assert [(r.version, r.request_id, r.operation, r.rows_updated, r.rows_deleted, r.rows_inserted, r.live_rows) for r in rows] == history


def test_outcomes(spark, done):
    data, root, _, (versions, history, skipped) = done
    rows = V.change_request_outcomes(spark, str(data), root).collect()
    assert sum(r.commands for r in rows if r.outcome == "version") == len(versions) - 1
    assert sum(r.commands for r in rows if r.outcome != "version") == len(skipped)
    assert sum(r.rows_changed for r in rows) == sum(sum(h[3:6]) for h in history[1:])


def test_rows_at_a_time(spark, done):
    data, root, table, (versions, history, _) = done
    at = datetime(2026, 1, 1, 5, tzinfo=timezone.utc) + timedelta(days=70)
    newest = max(h[0] for h in history if (h[1] or 0) <= 70)
    assert ids(V.read_timestamp_as_of(spark, str(data), at, root)) == Counter(versions[newest])


@pytest.mark.parametrize("share", [0, 0.3, 0.6, 0.9])
def test_rows_of_a_version(spark, done, share):
    data, root, _, (versions, _, _) = done
    version = int(share * len(versions))
    assert ids(V.read_version_as_of(spark, str(data), version, root)) == Counter(versions[version])


def test_skipped(spark, done):
    data, root, _, (_, _, skipped) = done
    assert set(skipped.values()) == {"ambiguous_match", "no_change"}
    assert {r.request_id: r.reason for r in V.skipped_change_requests(spark, str(data), root).collect()} == skipped


def test_difference_of_versions(spark, done):
    data, root, _, (versions, _, _) = done
    a, b = Counter(versions[20]), Counter(versions[-1])
    rows = V.version_row_diff(spark, str(data), 20, root=root).collect()
    assert {r.id: (r.rows_in_a, r.rows_in_b) for r in rows} == {i: (a[i], b[i]) for i in a | b if a[i] != b[i]}


def test_storage_of_versions_that_share_files(spark, done):
    data, root, _, (versions, _, _) = done
    report = {r.version: r for r in V.version_storage_report(spark, str(data), root).collect()}
    assert {v: r.rows for v, r in report.items()} == {v: len(rows) for v, rows in enumerate(versions)}
    assert all(r.bytes > 0 and r.data_files > 0 for r in report.values() if r.rows)


def test_many_events_are_followed_together():
    """A million rows that a merge moves and half of which a delete then removes, also where an id's events lie in two batches."""
    ids = np.repeat(np.arange(1_000_000), 2)
    merge = np.arange(len(ids)) % 2 == 1
    events = pa.record_batch([
        pa.array(ids), pa.array(np.where(merge, 1, 0)), pa.array(np.where(merge, K.MERGED, K.ARRIVED)), pa.array(np.ones(len(ids), np.int64)),
        pa.array(ids + 5, mask=~merge)], names=K.EVENTS)
    batches = [events.slice(start, 9_999) for start in range(0, len(ids), 9_999)]
    before = time.process_time()
    effects = pa.Table.from_batches(K._follow(K.Commands({2: [2]}), frozenset(), False)(iter(batches)))
    kept = pa.Table.from_batches(K._follow(K.Commands({2: [2]}), frozenset({1}), True)(iter(batches)))
    assert time.process_time() - before < 4
    assert effects.num_rows == kept.num_rows == 1_000_000
    assert effects["new_id"].to_numpy().tolist() == list(range(5, 1_000_005))
    assert kept["ended"].to_pylist() == [2, None] * 500_000


def test_kept_events_are_not_shuffled_again(spark):
    rows = [(1, 0, K.ARRIVED, 1, None), (1, 1, K.MERGED, 1, 5), (2, 1, K.MERGED, 1, 6)]
    kept = K.in_order(spark.createDataFrame(rows, "id long, place long, event int, copies long, value long")).persist()
    effects = K._followed(kept, K.Commands(), set(), False)
    plan = effects._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    assert [tuple(r) for r in effects.collect()] == [(1, 1, 1, 5, False)]
    kept.unpersist()


def test_difference_counts_rows_as_stored(spark, done):
    data, root, *_ = done
    plan = V.version_row_diff(spark, str(data), 20, root=root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan


def test_rows_of_refused_merges_are_not_followed(spark, tmp_path, monkeypatch):
    """Only ids that can tell whether a merge is refused, and ids that it does change, are worth following."""
    followed, follow = [], K._followed
    monkeypatch.setattr(K, "_followed", lambda events, *how: followed.append(events.count()) or follow(events, *how))
    rows = [(1, 0, K.ARRIVED, 1, None), (1, 1, K.MERGED, 2, 5), (2, 2, K.MERGED, 1, 6)] + [(i, 1, K.MERGED, 1, i) for i in range(10, 1010)]
    events = spark.createDataFrame(rows, "id long, place long, event int, copies long, value long")
    spans, refused = K.spans_of_ids(spark, events, K.Commands(), str(tmp_path / "rounds"))
    assert refused == {1}
    assert sorted(tuple(r) for r in spans.collect()) == [(1, 1, 0, None), (2, 1, 2, None)]
    assert max(followed) <= 3
