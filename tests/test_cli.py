"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tillwise.cli import get_jobs, main


@pytest.mark.usefixtures("spark")
def test_result_is_printed_without_an_output_folder(small_folder, capsys):
    main(["order_status_share", small_folder, "--show", "1"])
    assert "paid" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_jobs())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_jobs() if f"| `{name}` |" not in readme] == []
