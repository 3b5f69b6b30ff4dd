"""The command line lists and runs jobs."""

from promolake.__main__ import ON_ZONES, available_jobs, main
from tests.compare import normalized
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    main(["--list"])
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(available_jobs()) | set(ON_ZONES)
    assert "weekday_weekend_sales" in listed


def test_runs_a_job_into_a_folder(spark, scratch_dir):
    main(["best_promotion_overall", data_dir("sf0.001"), "--output", f"{scratch_dir}/out"])
    expected = available_jobs()["best_promotion_overall"](spark, data_dir("sf0.001"))
    assert normalized(spark.read.parquet(f"{scratch_dir}/out").collect()) == normalized(expected.collect())


def test_refreshes_from_the_command_line(spark, scratch_dir):
    folder = data_dir("sf0.001")
    main(["full-refresh", folder, "--zones", f"{scratch_dir}/zones", "--database", "cli_full",
          "--output", f"{scratch_dir}/full"])
    main(["incremental-refresh", folder, "--zones", f"{scratch_dir}/zones", "--database", "cli_full",
          "--saved-marks", f"{folder}/load_marks.parquet", "--deltas", "--output", f"{scratch_dir}/inc"])
    full = spark.read.parquet(f"{scratch_dir}/full").collect()
    assert normalized(full) == normalized(spark.read.parquet(f"{scratch_dir}/inc").collect())
    assert len(full) > 0
    for command in ("repair-raw-zone", "expire-superseded"):
        main([command, folder, "--zones", f"{scratch_dir}/zones", "--output", f"{scratch_dir}/{command}"])
    repaired = spark.read.parquet(f"{scratch_dir}/repair-raw-zone").collect()
    assert [r.rows_added + r.rows_removed for r in repaired] == [0, 0, 0]
