"""Tests for the text jobs' command-line interface."""

from freshet.llm import __main__ as command_line


def test_save_option_writes_job_result(spark, small_archive, tmp_path):
    assert len(command_line.JOBS) == 11
    command_line.main(
        ["quality_ablation", small_archive, "--save", str(tmp_path / "rules")]
    )
    assert (
        spark.read.parquet(str(tmp_path / "rules")).filter("policy = 'v1'").count() == 2
    )
