import pytest
from tessera.sources.tables import read_table
from tessera.streaming.outcomes import run_outcomes, streaming_merge_rows_by_command
from tests.test_streaming import split_table
from tests.test_versioned import ODD_COMMANDS, ODD_SOURCES, write_tables


def test_no_source_rows_at_all(spark, tmp_path):
    write_tables(tmp_path, [1, 2], ODD_COMMANDS, [])
    (tmp_path / "none").mkdir()
    log = run_outcomes(spark, str(tmp_path), str(tmp_path / "none"), str(tmp_path / "state"), pattern=None)
    assert {(r.request_id, r.source_rows, r.reason) for r in log.by_source_command().collect()} == {
        (14, 0, "no_change"), (9, 0, "no_change"), (16, 0, "no_change"), (19, 0, None)}


def test_source_rows_in_a_folder_of_files(spark, tmp_path):
    write_tables(tmp_path, [1, 1, 2, 3, None, -4, 3], ODD_COMMANDS, ODD_SOURCES)
    want = {tuple(r) for r in streaming_merge_rows_by_command(spark, str(tmp_path)).collect()}
    assert sum(r[2] for r in want) == len(ODD_SOURCES)
    whole = (tmp_path / "upsert_rows.parquet").rename(tmp_path / "whole")
    (tmp_path / "upsert_rows.parquet").mkdir()
    split_table(str(whole), tmp_path / "upsert_rows.parquet", 3)
    assert {tuple(r) for r in streaming_merge_rows_by_command(spark, str(tmp_path)).collect()} == want
