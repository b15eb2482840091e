"""Tests for CLI commands and their exit codes."""

import pytest

from roadtoll import cli
from roadtoll.plans.load import FILE_KINDS
from roadtoll.warehouse.star import derive_star
from roadtoll.warehouse.store import Warehouse


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_sql_command_queries_warehouse_tables(spark, small_dir, tmp_path, capsys):
    Warehouse(spark, tmp_path).write(
        "dim_season", derive_star(spark, small_dir).table("dim_season")
    )
    assert (
        cli.main(
            ["sql", "SELECT max(season) FROM dim_season", "--warehouse", str(tmp_path)]
        )
        == 0
    )
    assert "Winter" in capsys.readouterr().out


def test_profile_command_accepts_arbitrary_csv(tmp_path, capsys):
    (tmp_path / "ages.csv").write_text(
        "Crash ID,Age (approx.),value\n1,20,a\n1,25,a\n2,,b\n"
    )
    assert (
        cli.main(
            [
                "profile",
                str(tmp_path / "ages.csv"),
                "--format",
                "csv",
                "--key",
                "Crash ID",
            ]
        )
        == 0
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|NULL|duplicate_keys|1.0|" in output
    assert "|Age(approx.)|median_value|22.5|" in output
    assert "|value|top_value|2.0|a|" in output


def test_failed_job_returns_nonzero_exit_code(tmp_path, caplog):
    assert (
        cli.main(
            [
                "refresh",
                "--data",
                str(tmp_path),
                "--warehouse",
                str(tmp_path),
                "--run-id",
                "1",
            ]
        )
        == 1
    )
    assert "is not at" in caplog.text
