from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import keyed as K
from tessera.operators import partitions as P
from tessera.operators.sketches import frequent_items
from tessera.plans import names as N
from tessera.sources.tables import read_table
from tests.compare import assert_same_bag, duck

SQL_CHECKED = [
    "distinct_names_per_initial",
    "distinct_names_per_initial_by_file",
    "distinct_names_per_initial_normalized",
    "keyed_name_lines",
    "names_grouped_by_initial",
    "initial_group_dump",
    "distinct_name_lines",
    "total_line_count",
    "name_text_roundtrip",
    "most_repeated_names",
    "initial_skew_report",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same_bag(getattr(N, name)(spark, sf001), getattr(N, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["distinct_names_per_initial", "initial_skew_report"])
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_bag(getattr(N, name)(spark, odd), getattr(N, name.upper() + "_SQL"), odd)


def names_frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


DEMO_NAMES = ["Orin", "Oda", "Orin", "Pell", "Tavi", "Tamsin", "Tavi", "Tavi", "Runa"]


def test_demo_names_distinct_counts(spark):
    keyed = K.keyed_names(names_frame(spark, DEMO_NAMES))
    got = {r.letter: (r.distinct_names, r.line_count) for r in K.distinct_per_key(keyed).collect()}
    assert got == {"O": (2, 3), "P": (1, 1), "T": (2, 4), "R": (1, 1)}


def test_odd_names_keep_case_space_and_whole_code_points(spark):
    values = ["Bob", "Bob\r", "bob", " Bob", "", None, "\U0001F31Fstar", "Amélie", "Émile", "Bob\r\r",
              "\tTab"]
    keyed = K.keyed_names(names_frame(spark, values))
    got = {r.letter: (r.distinct_names, r.line_count) for r in K.distinct_per_key(keyed).collect()}
    assert got == {
        "B": (2, 3),  # 'Bob' twice (CR removed once) and 'Bob\r'
        "b": (1, 1),
        " ": (1, 1),
        "\U0001F31F": (1, 1),
        "A": (1, 1),
        "É": (1, 1),
        "\t": (1, 1),
    }


def test_grouped_names_keep_repeats_sorted(spark):
    keyed = K.keyed_names(names_frame(spark, ["Cox", "Cole", "Cox", "Ann"]))
    got = {r.letter: r.names for r in K.grouped_names(keyed).collect()}
    assert got == {"C": ["Cole", "Cox", "Cox"], "A": ["Ann"]}


def test_group_dump_format(spark):
    keyed = K.keyed_names(names_frame(spark, ["Alice", "Alex", "Alex"]))
    line = K.distinct_name_lists(keyed).select(K.group_dump_line(F.col("letter"), F.col("names"))).first()[0]
    assert line == "A --> [Alex, Alice]"


def test_partition_row_dump_round_trip(spark, sf0001):
    got = N.partition_row_dump(spark, sf0001).collect()
    keyed = N.keyed_name_lines(spark, sf0001).select(F.to_json(F.struct("letter", "name"))).collect()
    assert Counter(r.row_json for r in got) == Counter(r[0] for r in keyed)
    assert all(r.partition_id >= 0 for r in got)


def test_hash_partitioned_letters_in_one_partition(spark, sf001):
    rows = N.names_hash_partitioned(spark, sf001).collect()
    letters = [r.letter for r in rows]
    assert len(letters) == len(set(letters))
    assert all(0 <= r.partition_id < 6 for r in rows)
    con = duck(sf001)
    kept = con.execute(f"WITH {N.KEPT_NAMES_CTE} SELECT count(*) FROM kept").fetchall()[0][0]
    assert sum(r.line_count for r in rows) == kept


@pytest.mark.parametrize("n", [1, 5, 7])
def test_spread_evenly_exact_sizes(spark, n):
    df = spark.range(0, 1003, 1, 4).union(spark.range(0, 17, 1, 3))
    rows = P.partition_sizes(P.spread_evenly(df, n), n).collect()
    sizes = sorted(r.row_count for r in rows)
    assert len(rows) == n and sum(sizes) == 1020
    assert sizes[-1] - sizes[0] <= 1


def test_repartition_even_reports_every_partition(spark, sf001):
    rows = N.repartition_even(spark, sf001, 7).collect()
    assert sorted(r.partition_id for r in rows) == list(range(7))
    total = N.total_line_count(spark, sf001).first()[0]
    assert sum(r.row_count for r in rows) == total
    assert {r.row_count for r in rows} <= {total // 7, total // 7 + 1}


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r.letter: r for r in N.distinct_names_per_initial(spark, sf001).collect()}
    for r in N.approx_distinct_names_per_initial(spark, sf001).collect():
        e = exact[r.letter]
        assert r.line_count == e.line_count
        assert 1 <= r.distinct_names_estimate <= r.line_count
        allowed = 2 if e.distinct_names < 40 else 0.05 * e.distinct_names
        assert abs(r.distinct_names_estimate - e.distinct_names) <= allowed


def test_frequent_items_of_no_rows_and_of_one_hot_item(spark):
    rows = spark.createDataFrame([("a",)] * 50 + [(str(i),) for i in range(50)], "item string")
    assert [tuple(r) for r in frequent_items(rows, "item", 0.1).collect()] == [("a", 50)]
    assert frequent_items(rows.limit(0), "item", 0.1).count() == 0


def test_frequent_names_against_exact_counts(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(f"WITH {N.KEPT_NAMES_CTE} SELECT name, count(*) FROM kept GROUP BY name").fetchall())
    total = sum(exact.values())
    got = {r.name: r.line_count_estimate for r in N.approx_frequent_names(spark, sf001).collect()}
    for name, count in exact.items():
        if count >= 0.01 * total:
            assert name in got
        if count < 0.009 * total:
            assert name not in got
    for name, estimate in got.items():
        assert abs(estimate - exact[name]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_names_one_edit_apart(spark, data_root, folder):
    assert_same_bag(N.names_one_edit_apart(spark, f"{data_root}/{folder}"), N.NAMES_ONE_EDIT_APART_SQL, f"{data_root}/{folder}")


def test_similar_names_of_any_length_and_script(spark, tmp_path):
    long = "xy" * 6000
    names = ["a", "aa", "aaa", "ab", "ba", "b", "Ana", "Ana ", "ana", "\U0001f600b", "\U0001f600c", "\U0001f600", long, long + "!", long[:5000] + "?" + long[5001:],
             long[:5000] + long[5001:], "a\u0301b", "ab", "acb", "a\x00b"]
    spark.createDataFrame([(i, "f", i, name) for i, name in enumerate(names)], "line_id long, file_name string, line_no int, value string") \
        .write.parquet(f"{tmp_path}/name_lines.parquet")

    def close(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    found = [frozenset((r.name, r.similar_name)) for r in N.names_one_edit_apart(spark, str(tmp_path)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {frozenset((a, b)) for a in names for b in names if a[0] == b[0] and a != b and close(a, b)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_names_file_by_file_stay_within_their_bounds(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r[0]: r[1:] for r in duck(data_dir).execute(N.DISTINCT_NAMES_FILE_BY_FILE_SQL).fetchall()}
    lines = read_table(spark, data_dir, "name_lines", ["file_name", "value"])
    store = str(tmp_path / "store")
    middle = sorted(exact)[len(exact) // 2]
    N.take_in_names(lines.where(F.col("file_name") >= middle), store)
    for found in (N.distinct_names_file_by_file(spark, data_dir), N.distinct_names_file_by_file(spark, data_dir, store)):
        rows = {r.file_name: r for r in found.collect()}
        assert rows.keys() == exact.keys()
        for name, (line_count, *counts) in exact.items():
            assert rows[name].line_count == line_count
            for estimate, count in zip(rows[name][2:], counts, strict=True):
                assert abs(estimate - count) <= (2 if count < 40 else 0.05 * count) and (estimate == 0) == (count == 0)


def test_keyed_rows_are_kept_for_later_steps(spark, sf0001, tmp_path):
    rows = str(tmp_path / "rows")
    dumped = N.partition_row_dump(spark, sf0001, rows_uri=rows).count()
    assert spark.read.parquet(rows).columns == ["letter", "name"] and spark.read.parquet(rows).count() == dumped
