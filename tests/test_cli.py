"""Tests for the command-line interface."""

from stressledger import cli
from tests.comparison import assert_same_rows, run_reference_query


def test_jobs_command_lists_every_job_with_description(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_command_writes_job_outputs_and_result(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert cli.main(["run", "build_runs", odd_dir, "--out", str(tmp_path)]) == 0
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "result",
        "runs",
        "undated_tickets",
    ]
    assert "remarks" in spark.read.parquet(str(tmp_path / "runs")).columns
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result_df, run_reference_query("build_runs", odd_dir))
