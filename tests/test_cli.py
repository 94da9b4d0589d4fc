"""Tests for the command-line interface."""

from dataclasses import replace

import pytest

from ledgerhawk import cli
from ledgerhawk.catalog import get_all_jobs
from tests.support import BASE_TIME


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main(list(map(str, args)))


def parse_job_kwargs(command_line: str) -> dict:
    return cli.get_job_kwargs(cli.build_parser().parse_args(command_line.split()))


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in get_all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in parser.format_help()


def test_parses_list_and_timestamp_arguments():
    assert parse_job_kwargs("model_stability data --seeds 1 2")["seeds"] == [1, 2]
    job_kwargs = parse_job_kwargs(
        f"alert_records data --detection-time {BASE_TIME.isoformat()}"
    )
    assert job_kwargs["detection_time"] == BASE_TIME


def test_result_is_printed_or_saved(spark, run, small_tables, out, capsys):
    assert run("amount_histogram", small_tables, "--bins", 3) == 0
    assert "lower_edge" in capsys.readouterr().out
    assert run("amount_histogram", small_tables, "--bins", 3, "--save-result", out) == 0
    assert spark.read.parquet(str(out)).count() == 3


def test_missing_input_or_invalid_config_exits_with_error_message(
    run, tmp_path, capsys
):
    assert run("train_anomaly_model", tmp_path, "--n-trees", 0) == 1
    assert "n_trees must be positive" in capsys.readouterr().err
    assert run("fraud_by_type", tmp_path) == 1
    assert "table txn_history not found" in capsys.readouterr().err
