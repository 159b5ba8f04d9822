"""Tests for the closure, attribution, incident and key integrity jobs against hand-computed results.

The addresses, accounts and codes are synthetic.
"""

from datetime import date, datetime

import pytest

from casework.defaults import AGENCY
from casework.plans.quality.incidents import lookup_outages, request_surges
from casework.plans.quality.integrity import stored_table_checks
from casework.plans.reports.attribution import (
    validation_above_chance,
    violation_code_summary,
)
from casework.plans.reports.closures import closure_times, premature_closures
from casework.schemas import REQUEST_ID, VIOLATION_ID
from tests.compare import sorted_rows
from tests.made_up import at, make_lookup_body

NEW_YEAR = at("2025-01-01")
ELM = [("ELM", "007", NEW_YEAR, NEW_YEAR)]


def test_closure_time_uses_first_download_with_closed_status(spark, tables):
    status_updates = [
        ("too early", "Open", "2025-03-02"),
        ("too early", "Closed", "2025-03-08"),
        ("too early", "Closed", "2025-06-01"),
        ("long before", "closed", "2025-03-03"),
        ("afterwards", "Closed", "2025-04-07"),
        ("never", "Closed ", "2025-03-08"),
    ]
    data_dir = tables(
        request_feed=[
            (n, at(day), request_id, status, "ELM", "2025-03-01", AGENCY, "Litter")
            for n, (request_id, status, day) in enumerate(status_updates)
        ],
        address_cache=ELM,
        code_violations=[(2, "007", at("2025-04-07")), (1, "007", at("2025-04-20"))],
    )
    assert sorted_rows(closure_times(spark, data_dir)) == [
        ("Litter", 4, 3, 2, 2, 3, 46 / 3)
    ]
    premature = premature_closures(spark, data_dir).select(REQUEST_ID, VIOLATION_ID)
    assert sorted_rows(premature) == [("too early", 2)]


def test_property_cited_every_month_adds_no_lift_over_baseline(spark, tables):
    monthly_violations = [
        (month, "007", at(f"2025-{month:02d}-01")) for month in range(1, 13)
    ]
    requests = [("ELM", "01-15"), ("ELM", "05-15"), ("ELM", "06-15"), ("OAK", "06-15")]
    data_dir = tables(
        service_requests=[
            (address + day, "Open", address, at(f"2025-{day}"))
            for address, day in requests
        ],
        address_cache=[*ELM, ("OAK", "008", NEW_YEAR, NEW_YEAR)],
        code_violations=[*monthly_violations, (13, "008", at("2025-07-15"))],
    )
    assert sorted_rows(validation_above_chance(spark, data_dir)) == [
        ("2025-05", 1, 1, 1, 0.0),
        ("2025-06", 2, 1, 2, 50.0),
    ]


def test_violations_are_grouped_by_latest_code(spark, tables):
    days = ["2025-03-01", "2025-03-31", "2025-03-31", "2025-04-01", "2025-03-02"]
    codes = [(0, "A"), (1, "B"), (1, "A"), (2, "A"), (3, "A")]
    data_dir = tables(
        service_requests=[("1", "Open", "ELM", at("2025-03-01"))],
        address_cache=ELM,
        code_violations=[(n, "007", at(day)) for n, day in enumerate(days)],
        violation_feed=[
            (n, NEW_YEAR, key, "", "", code) for n, (key, code) in enumerate(codes)
        ],
    )
    assert sorted_rows(violation_code_summary(spark, data_dir)) == [
        ("", 1, 1, 100),
        ("A", 4, 2, 50),
    ]


def test_consecutive_high_error_hours_merge_into_one_outage(spark, tables):
    statuses_by_hour = {
        1: [500] * 3,
        2: [None, 503, 503, 200],
        3: [404] * 5,
        4: [500] * 3,
        5: [500] * 2,
    }
    calls = [
        (hour, status)
        for hour, statuses in statuses_by_hour.items()
        for status in statuses
    ]
    responses = [
        (n, at(f"2026-03-02 {hour:02d}:30"), "ELM", status, make_lookup_body("007"))
        for n, (hour, status) in enumerate(calls)
    ]
    assert sorted_rows(lookup_outages(spark, tables(lookup_responses=responses))) == [
        (datetime(2026, 3, 2, 1), datetime(2026, 3, 2, 3), 7, 6),
        (datetime(2026, 3, 2, 4), datetime(2026, 3, 2, 5), 3, 3),
    ]


def test_surge_detection_uses_same_weekday_baseline(spark, tables):
    monday_counts = {date(2025, 1, day): 30 for day in (6, 13, 20, 27)} | {
        date(2025, 2, 3): 30
    }
    tuesday_counts = {date(2025, 1, 7): 4, date(2025, 1, 28): 8, date(2025, 2, 4): 30}
    request_dates = [
        day
        for day, count in (monday_counts | tuesday_counts).items()
        for _ in range(count)
    ]
    feed = [
        (n, NEW_YEAR, str(n), "", "", str(day), AGENCY)
        for n, day in enumerate(request_dates)
    ]
    surges = sorted_rows(request_surges(spark, tables(request_feed=feed)))
    assert surges == [("", date(2025, 2, 4), 30, 3.0, pytest.approx(13.5))]


def test_only_null_and_duplicate_keys_are_errors(spark, tables):
    data_dir = tables(
        service_requests=[("1",)] * 3 + [(None,)] * 4, code_violations=[(1, "")]
    )
    assert sorted_rows(
        stored_table_checks(spark, data_dir).filter("is_error").drop("is_error")
    ) == [
        ("service_requests", "null_key", 4),
        ("service_requests", "repeated_key", 2),
    ]
