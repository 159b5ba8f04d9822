"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from casework.plans.ingestion.scans import event_times
from casework.plans.matching.pairs import first_later_violation
from casework.plans.quality.sketches import (
    approx_distinct_addresses,
    frequent_addresses,
)
from casework.plans.reports.delays import approx_delay_quantiles
from casework.plans.reports.samples import sampled_validation_rate
from casework.plans.reports.summary import request_summary
from tests import made_up
from tests.compare import run_reference_sql, open_tables, sorted_rows

INPUT_FIXTURES = ["city_dir", "awkward_dir", "empty_dir"]


def make_high_cardinality_feed() -> list[tuple]:
    """Build a feed that exceeds sketch capacity, with a few heavy hitters of varying frequency."""
    addresses = [f"{number} OAK ST" for number in range(60_000)]
    addresses += [
        f"FLOOD {count}" for count in (50, 100, 150, 250, 30_000) for _ in range(count)
    ]
    return [
        (n, made_up.at("2025-03-01"), str(n), None, address, f"2025-0{1 + n % 2}-01")
        for n, address in enumerate(addresses)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("crowded")
    return made_up.write_tables(
        input_dir, {"request_feed": make_high_cardinality_feed()}
    )


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_feed_rows(data_dir: str) -> list[tuple]:
    with open_tables(data_dir) as database:
        columns = "arrival_seq, address, service_request_id"
        return database.sql(f"SELECT {columns} FROM request_feed").fetchall()


@pytest.mark.parametrize("data_dir", [*INPUT_FIXTURES, "crowded_dir"], indirect=True)
def test_distinct_counts_are_within_five_percent(spark, data_dir):
    month_by_seq = {
        arrival_seq: f"{event_time:%Y-%m}" if event_time else "unknown"
        for feed, arrival_seq, event_time, _ in sorted_rows(
            run_reference_sql(event_times, data_dir)
        )
        if feed == "requests"
    }
    rows_by_period = {"all": read_feed_rows(data_dir)}
    for row in rows_by_period["all"]:
        rows_by_period.setdefault(month_by_seq[row[0]], []).append(row)

    actual = sorted_rows(approx_distinct_addresses(spark, data_dir))
    assert [row[0] for row in actual] == sorted(rows_by_period)
    for period, row_count, *estimates in actual:
        assert row_count == len(rows_by_period[period])
        exact_counts = [
            len({row[column] for row in rows_by_period[period]} - {None})
            for column in (1, 2)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_duplicate_rows_do_not_change_distinct_counts(spark, crowded_dir, tables):
    duplicates_dir = tables(
        request_feed=make_high_cardinality_feed()[::-1]
        + make_high_cardinality_feed()[::3]
    )
    baseline, with_duplicates = (
        sorted_rows(approx_distinct_addresses(spark, input_dir).drop("row_count"))
        for input_dir in (crowded_dir, duplicates_dir)
    )
    assert baseline == with_duplicates


@pytest.mark.parametrize("data_dir", [*INPUT_FIXTURES, "crowded_dir"], indirect=True)
def test_finds_all_heavy_hitters_and_excludes_rare_addresses(spark, data_dir):
    exact_counts = Counter(
        address for _, address, _ in read_feed_rows(data_dir) if address is not None
    )
    total = exact_counts.total()
    actual = sorted_rows(frequent_addresses(spark, data_dir))
    assert {row[0] for row in actual} >= {
        a for a, count in exact_counts.items() if count > 0.002 * total
    }
    for address, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[address] >= 0.001 * total
        assert abs(estimate - exact_counts[address]) <= 0.001 * total


@pytest.mark.parametrize("data_dir", INPUT_FIXTURES, indirect=True)
def test_delay_quantiles_are_within_half_a_percentile(spark, data_dir):
    first_violations = run_reference_sql(first_later_violation, data_dir)
    delays = sorted(first_violations["delay_seconds"].drop_null().to_pylist())
    actual = sorted_rows(approx_delay_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == ([10, 25, 50, 75, 90, 99] if delays else [])
    for percentile, validated_count, delay in actual:
        min_rank = max(1, math.floor(validated_count * (percentile - 0.5) / 100))
        max_rank = math.ceil(validated_count * (percentile + 0.5) / 100)
        assert (
            validated_count == len(delays)
            and delays[min_rank - 1] <= delay <= delays[max_rank - 1]
        )


@pytest.mark.parametrize("data_dir", INPUT_FIXTURES, indirect=True)
def test_sampled_validation_rate_is_within_error_bounds(spark, data_dir):
    (exact_summary,) = run_reference_sql(request_summary, data_dir).to_pylist()
    ((total, sample_size, estimate, margin),) = sorted_rows(
        sampled_validation_rate(spark, data_dir)
    )
    assert total == exact_summary["total_requests"] and abs(
        sample_size - total / 10
    ) <= 1.5 * math.sqrt(total)
    if sample_size == 0:
        assert estimate is None and margin is None
    else:
        assert abs(estimate - exact_summary["pct_with_violations"]) <= 200 / math.sqrt(
            sample_size
        )
        assert margin == pytest.approx(
            1.96 * math.sqrt(estimate * (100 - estimate) / sample_size)
        )
