"""Tests that the CLI exposes every job and forwards its options."""

import json
import re
from pathlib import Path

import pytest

from deskmart.cli import main
from deskmart.jobs import all_jobs
from deskmart.marts.staging import staging_incidents
from tests.support import append_input_tables, make_ticket


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


@pytest.mark.usefixtures("spark")
def test_run_forwards_options_and_saves_result(tmp_path):
    tickets = [
        make_ticket(category="Network", priority="2 - High"),
        make_ticket(category="Finance"),
    ]
    filter_args = ["--time-range", "2024-01-08..", "--priorities", "High", "Low"]
    output_args = ["--save-to", str(tmp_path / "result"), "--format", "json"]
    main(
        [
            "run",
            "chart_category_counts",
            "--data-dir",
            append_input_tables(tmp_path, raw_tickets=tickets),
            *filter_args,
            *output_args,
        ]
    )

    [file] = (tmp_path / "result").glob("*.json")
    assert json.loads(file.read_text()) == {"category": "Network", "incident_count": 1}


def test_invalid_option_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "open_ticket_aging",
                "--data-dir",
                "anywhere",
                "--as-of",
                "yesterday",
            ]
        )
