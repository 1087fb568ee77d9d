import contextlib
import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import generate as G
from tessera.plans import generate as GP
from tessera.plans import storage as S
from tests.compare import assert_same_bag, duck

GEN_SQL = ["payload_fanout", "partition_row_counts", "distinct_generated_rows", "range_partition_tags"]


@pytest.mark.parametrize("name", GEN_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_generation_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_bag(getattr(GP, name)(spark, data_dir), getattr(GP, name.upper() + "_SQL"), data_dir)


@pytest.mark.parametrize("name", ["bucketed_id_table", "bucketed_order_lines", "object_store_copy"])
def test_storage_matches_sql(spark, sf001, name):
    assert_same_bag(getattr(S, name)(spark, sf001), getattr(S, name.upper() + "_SQL"), sf001)


def write_requests(folder, rows):
    cols = list(zip(*rows))
    pq.write_table(pa.table({
        "request_id": pa.array(cols[0], pa.int64()), "partitions": pa.array(cols[1], pa.int32()),
        "row_limit": pa.array(cols[2], pa.int32()), "payload_chars": pa.array(cols[3], pa.int32()),
        "fill": pa.array(cols[4], pa.string()), "prefix": pa.array(cols[5], pa.string()),
        "requested_at": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")),
    }), f"{folder}/generate_requests.parquet")


ODD_REQUESTS = [
    (1, 1, 1000, 4, "x", "large_data_"),
    (2, 6, 5, 0, "ab", ""),
    (3, 0, 1000, 3, "x", "p"),
    (4, 2, None, 3, "x", None),
    (5, 3, 19, 2, "ü🌟", "ü"),
    (6, 2, -7, 1, "", "q"),
]


def test_payload_rules_on_odd_requests(spark, tmp_path):
    write_requests(tmp_path, ODD_REQUESTS)
    got = {r.request_id: (r.rows, r.total_chars, r.distinct_payloads)
           for r in GP.payload_fanout(spark, str(tmp_path)).collect()}
    assert got == {1: (1010, 4040, 1), 2: (60, 0, 1), 3: (0, 0, 0), 4: (0, 0, 0), 5: (60, 240, 1), 6: (20, 0, 1)}
    counts = Counter((r.request_id, r.partition_id, r.row_count)
                     for r in GP.partition_row_counts(spark, str(tmp_path)).collect())
    assert counts[(2, 5, 10)] == 1 and counts[(1, 0, 1010)] == 1 and sum(counts.values()) == 1 + 6 + 3 + 2
    tags = GP.range_partition_tags(spark, str(tmp_path)).where("request_id = 5").collect()
    assert sorted(r.id for r in tags) == list(range(60))
    assert all(r.partition_id == r.id // 20 for r in tags)


def test_synthetic_strings_reproducible_and_uniform(spark, tmp_path):
    write_requests(tmp_path, ODD_REQUESTS)
    a = {(r.request_id, r.id): r.large_string for r in GP.synthetic_strings(spark, str(tmp_path), seed=7).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {(r.request_id, r.id): r.large_string
             for r in GP.synthetic_strings(spark, str(tmp_path), seed=7).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert len(a) == 1000 + 5 + 1000 + 19
    prefixes = {r[0]: r[5] for r in ODD_REQUESTS}
    per_request = {}
    for (rid, _), text in a.items():
        if prefixes[rid] is None:
            assert text is None
            continue
        value = float(text[len(prefixes[rid]):])
        assert 0.0 <= value < 1.0
        per_request.setdefault(rid, set()).add(value)
    assert all(len(v) > 1 for v in per_request.values())


def test_expand_range_chunks(spark):
    df = spark.createDataFrame([(1, 0, 10000), (2, 5, 5), (3, 7, 9)], "k int, lo long, hi long")
    rows = G.expand_range(df, "lo", "hi", chunk=999, partitions=4).collect()
    assert Counter(r.k for r in rows) == {1: 10000, 3: 2}
    assert sorted(r.id for r in rows if r.k == 1) == list(range(10000))


def test_data_file_profile_one_file_per_bucket(spark, sf001, tmp_path):
    target = str(tmp_path / "files")
    rows = S.data_file_profile(spark, sf001, target).collect()
    files = list((tmp_path / "files").glob("bucket=*/*.parquet"))
    assert len(files) == len(rows)
    con = duck(sf001)
    expected = {
        b: (n, lo, hi, nulls) for b, n, lo, hi, nulls in con.execute(
            "SELECT CASE WHEN id IS NULL THEN -1 ELSE id % 8 END, count(*), min(id), max(id), "
            "count(*) FILTER (WHERE id IS NULL) FROM base_ids GROUP BY 1").fetchall()
    }
    assert {r.bucket: (r.row_count, r.min_id, r.max_id, r.null_count) for r in rows} == expected
    assert all(r.file_bytes > 0 for r in rows)


def test_bucketed_count_needs_no_shuffle(spark, sf0001):
    df = S.bucketed_id_table(spark, sf0001)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    assert "Exchange" not in buffer.getvalue()
    assert df.agg(F.sum("row_count")).first()[0] == spark.read.parquet(f"{sf0001}/base_ids.parquet").count()


def test_bucketed_orders_join_without_a_shuffle(spark, sf0001, tmp_path):
    tables = ("orders_for_plan_test", "order_lines_for_plan_test")
    joined = S.bucketed_order_lines(spark, sf0001, buckets=3, names=tables, location=str(tmp_path / "stored"))
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        joined.explain()
    assert "SortMergeJoin" in text.getvalue() and "Exchange" not in text.getvalue()
    for table, source in zip(tables, ("orders", "lineitem"), strict=True):
        given = spark.read.parquet(f"{sf0001}/{source}.parquet")
        assert spark.table(table).exceptAll(given).isEmpty() and spark.table(table).count() == given.count()
    # Two files for each of three buckets at most.
    assert all(len(list((tmp_path / "stored" / folder).glob("*.parquet"))) <= 6 for folder in ("orders", "lines"))
