import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.casts import lenient_cast
from tessera.operators import casts as C
from tessera.plans import numbers as N
from tests.compare import assert_same_bag

SQL_CHECKED = [
    "lenient_numeric_casts",
    "cast_loss_audit",
    "cast_loss_by_file",
    "cast_lost_values",
    "number_file_profile",
    "load_numbers_with_quarantine",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same_bag(getattr(N, name)(spark, sf001), getattr(N, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["lenient_numeric_casts", "load_numbers_with_quarantine"])
def test_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_bag(getattr(N, name)(spark, odd), getattr(N, name.upper() + "_SQL"), odd)


def values_frame(spark, values):
    return spark.createDataFrame([(i, f"f{i % 2}", v) for i, v in enumerate(values)],
                                 "line_id long, file_name string, value string")


def test_demo_sample_losses(spark):
    values = ["1" * 51, "1", "2", "9223372036854775807", "9223372036854775808"]
    got = {r.target: r.lost for r in C.cast_loss_counts(values_frame(spark, values)).collect()}
    assert got == {"string": 0, "int": 3, "long": 2}


CASES = [
    ("2147483647", 2147483647, 2147483647),
    ("2147483648", None, 2147483648),
    ("-2147483648", -2147483648, -2147483648),
    ("-2147483649", None, -2147483649),
    ("-9223372036854775808", None, -9223372036854775808),
    ("-9223372036854775809", None, None),
    ("", None, None),
    (" 7 ", 7, 7),
    ("+7", 7, 7),
    ("\t7\r\n", 7, 7),
    ("\x0b7", 7, 7),
    ("1.9", 1, 1),
    ("-1.9", -1, -1),
    (".5", 0, 0),
    ("5.", 5, 5),
    (".", 0, 0),
    ("+.5", 0, 0),
    ("+", None, None),
    ("-", None, None),
    ("1e3", None, None),
    ("0x10", None, None),
    ("1_000", None, None),
    ("1,000", None, None),
    ("NaN", None, None),
    ("​7", None, None),
    ("７", None, None),
    ("٧", None, None),
    ("1 2", None, None),
    ("000000000000000000000000042", 42, 42),
    ("9" * 4300, None, None),
    (None, None, None),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i int, value string")
    rows = df.select("i", lenient_cast(F.col("value"), "int").alias("a"),
                     lenient_cast(F.col("value"), "long").alias("b")).orderBy("i").collect()
    for (value, want_int, want_long), row in zip(CASES, rows):
        assert (row.a, row.b) == (want_int, want_long), repr(value)


def test_quarantine_reasons(spark):
    df = values_frame(spark, ["12", None, "abc", "9" * 30, " ", "-3.7"])
    got = [(r.value, r.number, r.status, r.reason) for r in N.classify_numbers(df).orderBy("line_id").collect()]
    assert got == [
        ("12", 12, "loaded", None),
        (None, None, "quarantined", "null_input"),
        ("abc", None, "quarantined", "malformed"),
        ("9" * 30, None, "quarantined", "out_of_range"),
        (" ", None, "quarantined", "malformed"),
        ("-3.7", -3, "loaded", None),
    ]


def test_quarantine_writes_two_tables(spark, sf0001, scratch):
    out = N.load_numbers_with_quarantine(spark, sf0001, f"{scratch}/load")
    rows = out.collect()
    loaded = spark.read.parquet(f"{scratch}/load/loaded")
    quarantined = spark.read.parquet(f"{scratch}/load/quarantine")
    assert loaded.columns == ["line_id", "file_name", "number"]
    assert dict(loaded.dtypes)["number"] == "bigint"
    assert loaded.count() == sum(r.status == "loaded" for r in rows)
    assert quarantined.count() == sum(r.status == "quarantined" for r in rows)


ALPHABET = st.sampled_from(list("0123456789+-. \t\r\n\x00\x7fe") + [" ", "​", "１"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
def test_agrees_with_non_ansi_cast(spark, values):
    legacy = spark.newSession()
    legacy.conf.set("spark.sql.ansi.enabled", "false")
    df = legacy.createDataFrame([(v,) for v in values], "value string")
    rows = df.select(
        lenient_cast(F.col("value"), "int").alias("a"), F.col("value").cast("int").alias("x"),
        lenient_cast(F.col("value"), "long").alias("b"), F.col("value").cast("long").alias("y"),
    ).collect()
    for v, r in zip(values, rows):
        assert (r.a, r.b) == (r.x, r.y), repr(v)
