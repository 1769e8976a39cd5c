"""Tests for the command-line interface."""

import pytest

from freshet import cli


def test_save_option_writes_job_result_to_parquet(spark, archive, tmp_path):
    cli.main(
        [
            "top_impossible_inflows",
            archive,
            "--count",
            "2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2
