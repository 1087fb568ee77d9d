import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import commit_log, names, numbers
from tessera.streaming import jobs as J
from tests.compare import bag


def split_table(src, folder, parts, repeat_first_into_last=False):
    """Write ``src`` into ``parts`` Parquet files under ``folder``; optionally re-deliver part 0 at the end."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        piece = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if repeat_first_into_last and i == parts - 1:
            piece = pa.concat_tables([piece, table.slice(0, bounds[1])])
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def rows(df):
    return bag(tuple(r) for r in df.collect())


CASES = [
    ("name_lines", J.run_distinct_names, J.current_distinct_names, names.distinct_names_per_initial),
    ("number_lines", J.run_cast_loss_audit, J.current_cast_loss_audit, numbers.cast_loss_audit),
    ("commit_lines", J.run_table_history, J.current_table_history, commit_log.table_history),
]


@pytest.mark.parametrize("table,run,current,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_survives_restart(spark, sf001, tmp_path, table, run, current, batch):
    staged = tmp_path / "staged"
    staged.mkdir()
    source = tmp_path / "source"
    source.mkdir()
    paths = split_table(f"{sf001}/{table}.parquet", staged, 4)
    root = str(tmp_path / "state")
    for p in paths[:2]:
        (source / p.split("/")[-1]).write_bytes(open(p, "rb").read())
    run(spark, str(source), root, pattern=None, max_files_per_trigger=1).awaitTermination()
    first = rows(current(spark, root))
    for p in paths[2:]:
        (source / p.split("/")[-1]).write_bytes(open(p, "rb").read())
    run(spark, str(source), root, pattern=None, max_files_per_trigger=1).awaitTermination()
    assert rows(current(spark, root)) == rows(batch(spark, sf001))
    assert first != rows(current(spark, root))


def test_history_stream_counts_redelivered_lines_once(spark, sf001, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    split_table(f"{sf001}/commit_lines.parquet", source, 3, repeat_first_into_last=True)
    root = str(tmp_path / "state")
    J.run_table_history(spark, str(source), root, pattern=None, max_files_per_trigger=1).awaitTermination()
    assert rows(J.current_table_history(spark, root)) == rows(commit_log.table_history(spark, sf001))


def test_initials_are_emitted_per_batch(spark, sf001, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    split_table(f"{sf001}/name_lines.parquet", source, 3)
    root = str(tmp_path / "state")
    J.run_distinct_names(spark, str(source), root, pattern=None, max_files_per_trigger=1).awaitTermination()
    emitted = spark.read.parquet(f"{root}/initials")
    assert sorted(r.batch_id for r in emitted.select("batch_id").distinct().collect()) == [0, 1, 2]
    last = emitted.where("batch_id = 2").drop("batch_id")
    assert rows(last) == rows(names.distinct_names_per_initial(spark, sf001))
