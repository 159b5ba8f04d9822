"""Hand-computed test cases for the time-based request jobs and the download audit.

The addresses, accounts and page bodies are synthetic test data.
"""

import json
from datetime import date, datetime

import pytest

from casework.defaults import AGENCY
from casework.plans.matching.episodes import repeat_request_episodes
from casework.plans.matching.pairs import match_pairs_by_month
from casework.plans.quality.downloads import download_audit
from casework.plans.reports.delays import time_to_violation_curve
from casework.plans.reports.flow import daily_case_flow
from casework.plans.reports.history import report_history
from casework.schemas import REQUEST_ID, SERVICE_REQUESTS
from tests.compare import sorted_rows
from tests.made_up import at

NEW_YEAR = at("2025-01-01")
ELM = [("ELM", "007", NEW_YEAR, NEW_YEAR)]


@pytest.fixture
def one_property(tables):
    def build(requests: list[str], violations: list[str]) -> str:
        return tables(
            service_requests=[
                (str(i), "Open", "ELM", at(ts)) for i, ts in enumerate(requests)
            ],
            code_violations=[(i, "007", at(ts)) for i, ts in enumerate(violations)],
            address_cache=ELM,
        )

    return build


def test_history_validates_request_once_request_and_violation_are_ingested(
    spark, tables
):
    weeks = [at(f"2025-06-{day:02d}") for day in (1, 8, 15, 22)]
    data_dir = tables(
        request_feed=[
            (1, weeks[0], "early", "Open", "ELM", "2025-05-01", AGENCY),
            (2, weeks[2], "late", "Closed", "ELM", "2025-04-01", AGENCY),
            (3, weeks[3], "early", "Closed", "ELM", "2025-05-01", AGENCY),
        ],
        violation_feed=[(i, weeks[i], i, "007", f"2025-05-0{i + 1}") for i in range(2)],
        address_cache=ELM,
    )
    counts = [row[1:] for row in sorted_rows(report_history(spark, data_dir))]
    assert counts == [(1, 0, 1), (1, 1, 1), (2, 2, 1), (2, 2, 1)]


def test_violation_curve_censors_requests_with_short_follow_up(spark, one_property):
    requests = ["2025-03-01", "2025-03-09", "2025-12-29", "2025-12-12"]
    data_dir = one_property(requests, ["2025-03-11 12:00", "2026-01-01"])
    assert sorted_rows(time_to_violation_curve(spark, data_dir)) == [
        (2, 4, 1, 0, pytest.approx(25)),
        (3, 3, 0, 1, pytest.approx(25)),
        (10, 2, 1, 0, pytest.approx(62.5)),
        (20, 1, 0, 1, pytest.approx(62.5)),
    ]


def test_episode_ends_when_inactivity_gap_exceeds_thirty_days(spark, one_property):
    requests = ["2025-01-01", "2025-01-01", "2025-01-31", "2025-03-02 00:00:01"]
    violations = [
        "2025-01-01",
        "2025-01-02",
        "2025-03-02",
        "2025-03-02 00:00:01",
        "2025-03-03",
    ]
    second_episode_start = datetime(2025, 3, 2, 0, 0, 1)
    assert sorted_rows(
        repeat_request_episodes(spark, one_property(requests, violations))
    ) == [
        ("007", datetime(2025, 1, 1), datetime(2025, 1, 31), 3, 2),
        ("007", second_episode_start, second_episode_start, 1, 1),
    ]


def test_same_month_pairs_require_violation_strictly_after_request(spark, one_property):
    requests = ["2025-01-10", "2025-01-20", "2025-01-30", "2025-02-15"]
    violations = ["2025-01-05", "2025-01-20", "2025-01-25", "2025-02-10", "2025-02-10"]
    assert sorted_rows(
        match_pairs_by_month(spark, one_property(requests, violations))
    ) == [
        ("2025-01", "2025-01", 3, 2, 2),
        ("2025-01", "2025-02", 6, 3, 2),
    ]


def test_download_audit_reports_first_gap_as_resume_offset(spark, tables):
    def make_page(*ids: object) -> str:
        null_row = dict.fromkeys(SERVICE_REQUESTS.columns)
        return json.dumps({"rows": [null_row | {REQUEST_ID: value} for value in ids]})

    pages = [
        *((1, 0, make_page("1", "2")), (1, 2, make_page(2, None)), (1, 4, make_page())),
        *(
            (2, 0, make_page("1", "2")),
            (2, 2, '{"rows":['),
            (2, 4, make_page("5", "6")),
        ),
        (3, 0, None),
    ]
    rows = [
        (i, d, NEW_YEAR, offset, 2, 200, body)
        for i, (d, offset, body) in enumerate(pages)
    ]
    assert sorted_rows(download_audit(spark, tables(request_pages=rows))) == [
        (1, 3, 3, 3, 1, None),
        (2, 3, 2, 4, 0, 2),
        (3, 1, 0, 0, 0, 0),
    ]


def test_daily_case_flow_counts_only_state_transitions(spark, tables):
    events = [
        ("new", "Closed", "2025-01-02"),
        ("new", "OPEN", "2025-01-03"),
        ("new", "open", "2025-01-03"),
        ("new", "Open", "2025-01-04"),
        ("old", None, "2025-01-04"),
        ("old", "Closed", "2025-01-05"),
    ]
    data_dir = tables(
        service_requests=[
            ("old", "", "", at("2024-12-31")),
            ("new", "", "", at("2025-01-02 09")),
        ],
        status_changes=[
            (i, req_id, status, at(t)) for i, (req_id, status, t) in enumerate(events)
        ],
    )
    daily_rows = sorted_rows(daily_case_flow(spark, data_dir))
    assert [row[1:] for row in daily_rows[:4]] == [
        (0, 0, 0, 1, 1, 100),
        (1, 0, 0, 2, 2, 100),
        (0, 1, 1, 2, 2, 100),
        (0, 1, 0, 2, 1, 50),
    ]
    assert len(daily_rows) == 365 and daily_rows[-1] == (
        date(2025, 12, 31),
        0,
        0,
        0,
        2,
        1,
        50,
    )
