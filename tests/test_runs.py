"""Test batch job outputs and behavior on reruns, interruptions and invalid input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casework.defaults import AGENCY
from casework.plans.ingestion.page_loads import load_violation_pages
from casework.plans.matching.counts import late_violation_recount, violation_counts
from casework.plans.matching.pairs import match_one_to_one
from casework.plans.quality.downloads import page_failures
from casework.plans.reports.publish import publish_request_outcomes, read_published
from casework.plans.reports.summary import report_text, request_summary
from casework.plans.runs import end_to_end
from casework.plans.runs.end_to_end import incremental_run, run, summarize_warehouse
from casework.plans.runs.preview import stage_row_counts
from casework.schemas import (
    ADDRESS_CACHE,
    CODE_VIOLATIONS,
    REQUEST_FEED,
    REQUEST_ID,
    SERVICE_REQUESTS,
    VIOLATION_COUNTS,
    VIOLATION_ID,
)
from casework.sources.feeds import VIOLATIONS
from casework.sources.pages import entry_table_spec
from casework.sources.warehouse import Warehouse
from tests.compare import assert_results_equal, run_reference_sql, sorted_rows
from tests.made_up import at, write_file

NEW_YEAR = at("2025-01-01")


def snapshot_warehouse(warehouse: Warehouse) -> list:
    table_specs = SERVICE_REQUESTS, CODE_VIOLATIONS, ADDRESS_CACHE, VIOLATION_COUNTS
    tables = [*map(warehouse.table, table_specs), warehouse.quarantine(REQUEST_FEED)]
    return [
        Path(warehouse.report_path).read_text(),
        *(sorted_rows(table.read()) for table in tables),
    ]


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir, tmp_path_factory):
    return run(spark, awkward_dir, output_dir=str(tmp_path_factory.mktemp("unbroken")))


def test_shared_violation_counts_for_both_requests_but_matches_only_one(spark, tables):
    days = {"A": 1, "B": 2, "same instant": 3, "too late": 4}
    data_dir = tables(
        service_requests=[
            (name, "Open", "ELM", at(f"2025-01-0{n}")) for name, n in days.items()
        ],
        address_cache=[("ELM", "007", NEW_YEAR, NEW_YEAR)],
        code_violations=[(1, "007", at("2025-01-03")), (2, "7", at("2025-02-01"))],
    )
    counts = violation_counts(spark, data_dir).select(REQUEST_ID, "violation_count")
    assert dict(counts.collect()) == {"A": 1, "B": 1, "same instant": 0, "too late": 0}
    assert sorted_rows(
        match_one_to_one(spark, data_dir).select(REQUEST_ID, VIOLATION_ID)
    ) == [("A", 1)]


def test_run_row_counts_match_dry_run(unbroken, awkward_dir):
    assert unbroken.row_counts == dict(
        sorted_rows(run_reference_sql(stage_row_counts, awkward_dir))
    )


def test_reports_can_read_run_output(spark, unbroken):
    assert_results_equal(
        request_summary(spark, unbroken.warehouse.root),
        summarize_warehouse(unbroken.warehouse),
    )


def test_rerun_after_interruptions_matches_uninterrupted_run(
    spark, awkward_dir, output_dir, unbroken
):
    def interrupt(*_):
        raise InterruptedError

    for stage in ("resolve_new_addresses", "recount", "save_report"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(end_to_end, stage, interrupt)
            run(spark, awkward_dir, output_dir=output_dir)
        assert not Path(output_dir, "report.txt").exists()
    warehouse, row_counts, _ = run(spark, awkward_dir, output_dir=output_dir)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(unbroken.warehouse)
    assert row_counts["requests_added"] == row_counts["addresses_processed"] == 0


def test_request_is_flagged_new_only_in_first_successful_run(spark, tables, output_dir):
    data_dir = tables(
        request_feed=[(1, NEW_YEAR, "added", "Open", None, "2025-06-01", AGENCY)],
        service_requests=[("old",)],
    )

    def run_and_get_new_ids():
        requests = incremental_run(spark, data_dir, output_dir=output_dir)
        return sorted_rows(requests.filter("is_new").select(REQUEST_ID))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(end_to_end, "recount", None)
        run_and_get_new_ids()
    assert [run_and_get_new_ids(), run_and_get_new_ids()] == [[("added",)], []]


def test_clean_run_discards_state_from_another_year(spark, tables, output_dir):
    data_dir = tables(
        request_feed=[
            (1, NEW_YEAR, "1", "Open", None, "2024-06-01", "Streets"),
            (2, NEW_YEAR, "2", "Open", None, "2025-06-01", AGENCY),
        ],
        service_requests=[("0",)],
    )

    def run_and_get_ids(**options):
        warehouse, *_ = run(spark, data_dir, output_dir=output_dir, **options)
        return [row[0] for row in sorted_rows(warehouse.table(SERVICE_REQUESTS).read())]

    assert run_and_get_ids(year=2024, agency="Streets") == ["0", "1"]
    assert run_and_get_ids(clean=True) == ["2"]


def test_violation_counts_fails_without_violations_table(spark, tmp_path):
    for name in ("service_requests", "address_cache"):
        write_file(tmp_path / f"{name}.parquet", name, [])
    with pytest.raises(FileNotFoundError, match="code_violations"):
        violation_counts(spark, str(tmp_path))


def test_page_load_and_quarantine_are_idempotent(spark, awkward_dir, output_dir):
    for _ in range(2):
        loaded = load_violation_pages(spark, awkward_dir, output_dir=output_dir)
    assert_results_equal(loaded, run_reference_sql(load_violation_pages, awkward_dir))
    quarantine = (
        Warehouse(spark, output_dir).quarantine(entry_table_spec(VIOLATIONS)).read()
    )
    failures = page_failures(spark, awkward_dir).filter("feed = 'violations'")
    assert_results_equal(
        quarantine.filter("record_no IS NULL").select("page_id", "reason"),
        failures.select("page_id", "reason"),
    )
    records = sorted_rows(
        quarantine.filter("reason = 'null_id'").select("page_id", "record_no")
    )
    assert len(set(records)) == len(records) > 0


def test_late_violations_increment_counts_only_once(spark, awkward_dir, output_dir):
    violation_counts(spark, awkward_dir, output_dir=output_dir)
    assert not late_violation_recount(
        spark, awkward_dir, output_dir=output_dir
    ).isEmpty()
    assert late_violation_recount(spark, awkward_dir, output_dir=output_dir).isEmpty()
    updated_counts = Warehouse(spark, output_dir).table(VIOLATION_COUNTS).read()
    assert_results_equal(
        updated_counts, violation_counts(spark, awkward_dir, output_dir=output_dir)
    )


def test_report_overwrites_single_output_file(
    spark, awkward_dir, empty_dir, output_dir
):
    report_text(spark, awkward_dir, output_dir=output_dir)
    lines = sorted_rows(
        report_text(spark, empty_dir, output_dir=output_dir, run_time=NEW_YEAR)
    )
    assert lines[1] == (2, "Generated: 2025-01-01 00:00:00")
    assert Path(output_dir, "report.txt").read_text() == "".join(
        f"{text}\n" for _, text in lines
    )
    assert [path.name for path in Path(output_dir).glob("[!.]*")] == ["report.txt"]


def test_republishing_month_preserves_other_partitions(spark, tables, output_dir):
    def publish(status, **options):
        times = [at("2025-01-31 23:59"), at("2025-02-01"), None]
        data_dir = tables(
            service_requests=[(str(n), status, "", t) for n, t in enumerate(times)]
        )
        published = publish_request_outcomes(
            spark, data_dir, output_dir=output_dir, **options
        )
        return sorted_rows(published.select("request_month", "status"))

    publish("Open")
    expected = [("2025-01", "Open"), ("2025-02", "Closed"), ("unknown", "Open")]
    assert publish("Closed", months=["2025-02"]) == expected
    partition_dirs = sorted(
        Path(output_dir, "request_outcomes").glob("request_month=*")
    )
    assert [path.name.partition("=")[2] for path in partition_dirs] == [
        "2025-01",
        "2025-02",
        "unknown",
    ]
    assert sorted_rows(
        read_published(spark, output_dir, ["2025-02"]).select("status")
    ) == [("Closed",)]


def test_parquet_read_has_no_duplicates_after_request_changes_partition(
    spark, tables, output_dir
):
    for time in (None, at("2025-02-01")):
        data_dir = tables(service_requests=[("1", "Open", "", time)])
        publish_request_outcomes(spark, data_dir, output_dir=output_dir)
    published = spark.read.parquet(f"{output_dir}/request_outcomes")
    assert sorted_rows(published.select(REQUEST_ID, "request_month")) == [
        ("1", "2025-02")
    ]
    assert spark.read.parquet(
        f"{output_dir}/request_outcomes/request_month=unknown"
    ).isEmpty()
    assert list(
        Path(output_dir).glob("publications/*/replaced/request_month=unknown/*.parquet")
    )
