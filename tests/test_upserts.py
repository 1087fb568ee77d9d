"""Merges into tables of several columns."""

import random

import pytest
from tessera.operators.upserts import ambiguous_commands, fold_upserts
from tessera.plans.upserts import DATED_NUMBER_HISTORY_SQL, dated_number_history, merge_into_wide_table
from tessera.sources.tables import read_table
from tests.compare import assert_same_bag

SET = {"name": "concat(target.name, source.name)"}
FILL = {"id": "source.id", "name": "source.name"}


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_folded_upserts_equal_one_after_another(spark):
    """Few ids and many commands, so that ids are repeated, brought by skipped commands, and changed often."""
    rng = random.Random(4)
    base = [(rng.choice([None, *range(8)]), f"b{i}") for i in range(12)]
    commands = list(range(30))
    given = [(c, 99 - c, rng.choice([None, *range(40)]), f"{c}.{i}") for c in commands for i in range(rng.randrange(5))]
    target = spark.createDataFrame(base, "id long, name string")
    sources = spark.createDataFrame(given, "turn int, request long, id long, name string").repartition(5)
    rows, skipped = [list(r) for r in base], set()
    for c in commands:
        mine, present = [r for r in given if r[0] == c], {r[0] for r in rows} - {None}
        ids = [r[2] for r in mine]
        if any(ids.count(i) > 1 for i in present):
            skipped.add(99 - c)
            continue
        for row in rows:
            if row[0] in set(ids) & present:
                row[1] += "," + next(r[3] for r in mine if r[2] == row[0])
        rows += [[r[2], r[3]] for r in mine if r[2] not in present]
    assert skipped
    assert ambiguous_commands(target, sources, "id", ["turn", "request"], "request") == skipped
    applied = sources.where(~sources.request.isin(*skipped))
    found = fold_upserts(target, applied, "id", ["turn", "request"], {"name": "concat(target.name, ',', source.name)"}, FILL)
    assert rows_of(found.select("id", "name")) == sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dated_number_history(spark, data_root, folder):
    assert_same_bag(dated_number_history(spark, f"{data_root}/{folder}"), DATED_NUMBER_HISTORY_SQL, f"{data_root}/{folder}")
