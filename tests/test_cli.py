"""Command-line interface tests, run inside the test Spark session."""

import inspect
from pathlib import Path

import pytest

from meritflow import jobs
from meritflow.cli import build_parser, main


@pytest.mark.parametrize("name", jobs.__all__)
def test_every_job_has_a_command_with_help(name, capsys):
    assert list(inspect.signature(getattr(jobs, name)).parameters)[:2] == [
        "spark",
        "source",
    ]
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0 and "--input" in capsys.readouterr().out


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["scan_tables"]) == 2
    assert "give --input" in capsys.readouterr().err
    assert main(["dump_schema", "--dump-files", str(tmp_path / "none.sql")]) == 2
    assert "no dump files" in capsys.readouterr().err
