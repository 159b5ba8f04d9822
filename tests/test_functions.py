"""Tests for column expressions against hand-computed results and Python's standard library."""

from datetime import date
from urllib.parse import quote

from pyspark.sql.functions import lit, struct

from casework.functions.addresses import clean_address, lookup_url
from casework.functions.rules import has_account, is_open
from casework.functions.times import (
    in_year,
    parse_timestamp,
    utc_date,
    utc_month,
    whole_days_between,
)
from casework.plans.outcomes import with_summary_rates
from casework.plans.reports.summary import render_report
from tests.made_up import at


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression over a ``value`` column and return a dict of input to result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(*df.select("value", expression).toArrow().to_pydict().values(), strict=True)
    )


def test_parses_valid_timestamps(spark):
    expected = {
        "2025-01-01": at("2025-01-01"),
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        "2025-03-09T02:30:00": at("2025-03-09 02:30:00"),
        "2025-01-01T00:00:00.5Z": at("2025-01-01 00:00:00.500"),
        "2025-01-01 00:00:00.000001": at("2025-01-01 00:00:00.000001"),
        "2024-12-31T19:00:00-05:00": at("2025-01-01"),
        "2025-01-01T05:30:00.25+05:30": at("2025-01-01 00:00:00.250"),
        "2025-01-01T00:00:00-00:30": at("2025-01-01 00:30"),
        "2025-01-01T23:00:00+23:00": at("2025-01-01"),
        "1500-06-01": at("1500-06-01"),
    }
    assert evaluate(spark, parse_timestamp("value"), expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    invalid_values = [
        *(
            None,
            "",
            "N/A",
            "2025",
            "2025-01",
            "2025-1-5",
            "17-Mar-2025",
            "\uff12025-01-01",
        ),
        *(
            "2025-02-29",
            "2025-13-01",
            "0000-01-01",
            "2025-01-01Z",
            " 2025-01-01",
            "2025-01-01\n",
        ),
        *(
            "2025-01-01T24:00:00",
            "2025-01-01T23:59:60Z",
            "2025-01-01T10:00",
            "2025-01-01t10:00:00",
        ),
        *(
            "2025-01-01T10:00:00.",
            "2025-01-01T10:00:00.1234567",
            "2025-01-01T10:00:00 UTC",
        ),
        *(
            "2025-01-01T10:00:00+0500",
            "2025-01-01T10:00:00+24:00",
            "2025-01-01T10:00:00+05:60",
        ),
    ]
    assert evaluate(spark, parse_timestamp("value"), invalid_values) == dict.fromkeys(
        invalid_values
    )


def test_date_functions_use_utc(spark):
    date_fields = struct(
        utc_date("value").alias("day"),
        utc_month("value").alias("month"),
        in_year("value", 2025).alias("in_year"),
        whole_days_between(lit(at("2025-01-01")), "value").alias("days"),
    )
    expected = {
        at("2025-01-01"): (date(2025, 1, 1), "2025-01", True, 0),
        at("2025-12-31 23:59:59.999999"): (date(2025, 12, 31), "2025-12", True, 364),
        at("2026-01-01"): (date(2026, 1, 1), "2026-01", False, 365),
        at("1969-12-31 23:59:59"): (date(1969, 12, 31), "1969-12", False, -20090),
        None: (None, "unknown", None, None),
    }
    actual = evaluate(spark, date_fields, expected, "timestamp")
    assert {
        timestamp: tuple(row.values()) for timestamp, row in actual.items()
    } == expected


def test_lookup_url_percent_encodes_address_as_path(spark):
    addresses = [*map(chr, range(1, 300)), "", "1/2 A+B %2F %7E", "二階 \U0001f3da"]
    urls = evaluate(
        spark, lookup_url("https://lookup.example/a+b/", "value"), addresses
    )
    assert urls == {
        address: f"https://lookup.example/a+b/{quote(address)}" for address in addresses
    }


def test_clean_address_normalizes_and_is_idempotent(spark):
    expected = {
        " 12\tn. main\u00a0 street.\r\n": "12 N MAIN ST",
        "road road lane drive avenue boulevard": "RD RD LN DR AVE BLVD",
        "1 BROAD STREETS, STREET-2": "1 BROAD STREETS, STREET-2",
        "straße é": "STRAßE é",
        "1 STREET\u2028": "1 STREET\u2028",
        " . ": "",
    }
    assert evaluate(spark, clean_address("value"), expected) == expected
    assert evaluate(spark, clean_address(clean_address("value")), expected) == expected


def test_predicates_match_exactly_and_never_return_null(spark):
    statuses = {"Open": True, "open": True, "OPEN": False, "Open ": False, None: False}
    assert evaluate(spark, is_open("value"), statuses) == statuses
    accounts = {"007": True, " ": True, "": False, None: False}
    assert evaluate(spark, has_account("value"), accounts) == accounts


def test_report_matches_expected_format(spark):
    counts = [(1_234_567, 530_864, 496_296), (16, 1, 3), (0, 0, 0)]
    summaries = spark.createDataFrame(
        counts, "total_requests long, requests_with_violations long, open_requests long"
    )
    reports = with_summary_rates(summaries).select(
        render_report(at("2026-01-02 03:04:05"))
    )
    large_report, rounding_report, empty_report = (row[0] for row in reports.collect())
    assert large_report == (
        "311 Service Requests Report\nGenerated: 2026-01-02 03:04:05\n"
        + "=" * 50
        + "\n\n"
        "Total Service Requests: 1,234,567\n\n"
        "Service Requests with Code Violations: 530,864 (43.0%)\n\n"
        "Service Requests with Status 'Open': 496,296 (40.2%)\n"
    )
    assert "1 (6.2%)" in rounding_report and "3 (18.8%)" in rounding_report
    assert empty_report.count("0 (0.0%)") == 2
