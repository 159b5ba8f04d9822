"""Tests for the command-line interface."""

import re
from contextlib import nullcontext
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casework import cli
from casework.catalog import JOBS
from casework.plans.reports.summary import request_summary
from casework.sources.endpoint import PagedEndpoint
from casework.sources.lookups import LiveLookups
from casework.streaming.runner import Pace
from tests.compare import assert_results_equal, run_reference_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: nullcontext(spark))


def parse_job_kwargs(command: str) -> dict:
    return cli.build_job_kwargs(cli.build_parser().parse_args(command.split()))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_parses_options_into_typed_arguments():
    assert parse_job_kwargs(
        "forecast_daily_requests in --first-day 2025-05-05 --weeks 2"
    ) == {
        "first_day": date(2025, 5, 5),
        "weeks": 2,
    }
    stream_kwargs = parse_job_kwargs(
        "stream_daily_volume in --output-dir out --files-per-batch 3"
    )
    assert stream_kwargs["pace"] == Pace(files_per_batch=3)
    run_kwargs = parse_job_kwargs(
        "run in --output-dir out --source-url a --calls-per-second .5 --lookup-url b"
    )
    assert run_kwargs["endpoint"] == PagedEndpoint("a", calls_per_second=0.5)
    assert run_kwargs["lookup"] == LiveLookups("b")
    lookup_kwargs = parse_job_kwargs(
        "lookup_addresses in --lookup-url b --lookups-per-save 300"
    )
    assert lookup_kwargs["lookup"] == LiveLookups("b", batch_size=300)
    assert (datetime.now(UTC) - run_kwargs["run_time"]).total_seconds() < 60


def test_rejects_service_option_without_url(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "in", "--output-dir", "out", "--max-calls", "5"])
    assert "need its URL" in capsys.readouterr().err


def test_end_to_end_run_logs_each_stage(awkward_dir, output_dir, caplog):
    cli.main(
        [
            "run",
            awkward_dir,
            "--output-dir",
            output_dir,
            "--clean",
            "--log-level",
            "info",
        ]
    )
    assert Path(output_dir, "report.txt").exists()
    for stage in (
        "requests: fetched",
        "violations: fetched",
        "addresses: processed",
        "counts:",
    ):
        assert stage in caplog.text


def test_result_is_printed_or_saved(awkward_dir, output_dir, capsys):
    cli.main(["request_summary", awkward_dir])
    assert "pct_with_violations" in capsys.readouterr().out
    cli.main(["request_summary", awkward_dir, "--save-as", output_dir])
    assert_results_equal(
        pq.read_table(output_dir), run_reference_sql(request_summary, awkward_dir)
    )


def test_documented_job_list_matches_catalog():
    jobs_markdown = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| \[`(\w+)`\]", jobs_markdown, re.MULTILINE) == [
        job.__name__ for job in JOBS
    ]
