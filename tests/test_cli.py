import pytest

from tests.support import assert_tables_equal, run_sql_spec
from tickloom.cli import parse_job_arguments, main
from tickloom.operators.strategy import Strategy
from tickloom.plans.backtests import slippage_sensitivity
from tickloom.sources.results import load_result


def test_runs_job_from_command_line(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tickloom.cli.build_session", lambda master: spark)
    main(
        [
            "validate_ohlcv",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert_tables_equal(
        load_result(spark, str(tmp_path), "validate_ohlcv.csv"),
        run_sql_spec(sample_dir, "validate_ohlcv"),
    )
    assert (tmp_path / "violations").is_dir()


def test_parses_top_level_and_nested_job_arguments():
    assignments = ["levels_bps=[1, 2]", "rules.commission=0.002", "rules.sizing=kelly"]
    expected = {
        "levels_bps": [1, 2],
        "rules": Strategy(commission=0.002, sizing="kelly"),
    }
    assert parse_job_arguments(slippage_sensitivity, assignments) == expected
    for invalid_assignment in ("colour=red", "rules.colour=red", "rules.commission=-1"):
        with pytest.raises(ValueError):
            parse_job_arguments(slippage_sensitivity, [invalid_assignment])
