"""Working folders come from the session's shared checkpoint directory."""

from promolake.settings import new_run_folder, work_root


def test_run_folders_are_fresh_and_under_the_checkpoint_dir(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/") == root
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(f"{root}/promolake/x/")
