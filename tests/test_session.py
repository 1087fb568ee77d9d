from tessera.session import fresh_path, shared_root


def test_fresh_paths_live_under_the_session_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")
