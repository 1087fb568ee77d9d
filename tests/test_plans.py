import contextlib
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import changes as CH
from tessera.plans import commit_log, names, numbers
from tessera.plans import versioned as V
from tests.compare import bag
from tests.test_versioned import check_against_model, write_tables


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    names.distinct_names_per_initial, names.names_grouped_by_initial, names.initial_skew_report,
    numbers.lenient_numeric_casts, numbers.cast_loss_audit, commit_log.table_history,
    commit_log.live_totals_per_version,
])
def test_jvm_only_jobs_run_no_python(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(names.distinct_names_per_initial(spark, sf0001))
    assert "ReadSchema: struct<value:string>" in text


def test_merge_has_no_cartesian_product(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, base, source = V._merge_inputs(spark, sf0001, None, "upsert_rows")
        text = plan_text(CH.merge_flagged(base, source, "id", "number"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "SortMergeJoin" in text


@pytest.mark.parametrize("job", [names.distinct_names_per_initial, numbers.number_file_profile,
                                 commit_log.live_totals_per_version])
def test_results_do_not_depend_on_partition_counts(spark, sf001, job):
    first = bag(tuple(r) for r in job(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        second = bag(tuple(r) for r in job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == second


IDS = st.one_of(st.none(), st.integers(min_value=-6, max_value=12))
COMMAND = st.one_of(
    st.fixed_dictionaries({"kind": st.just("update"), "match_id": IDS, "addend": st.one_of(st.none(), st.integers(-3, 9))}),
    st.fixed_dictionaries({"kind": st.just("delete"), "modulus": st.one_of(st.none(), st.integers(-3, 4))}),
    st.fixed_dictionaries({"kind": st.sampled_from(["merge", "overwrite", "Merge", "noop"])}),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    base=st.lists(IDS, min_size=0, max_size=8),
    commands=st.lists(COMMAND, min_size=1, max_size=6),
    sources=st.lists(st.tuples(st.integers(0, 5), IDS, IDS, st.integers(0, 2)), max_size=10),
)
def test_random_command_sequences_match_model(spark, tmp_path_factory, base, commands, sources):
    folder = tmp_path_factory.mktemp("seq")
    numbered = [{**c, "request_id": i, "day": i // 2} for i, c in enumerate(commands)]
    write_tables(folder, base, numbered, sources)
    check_against_model(spark, str(folder), lookahead=2)
