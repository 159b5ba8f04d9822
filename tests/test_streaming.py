"""Test that streaming results are independent of batching, input order, restarts and replays."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from casework.defaults import AGENCY
from casework.plans.matching.counts import late_violation_recount, violation_counts
from casework.schemas import ADDRESS_CACHE, SERVICE_REQUESTS
from casework.sources.lookups import LiveLookups
from casework.sources.tables import Table
from casework.sources.warehouse import Warehouse
from casework.streaming.backlog import stream_open_backlog
from casework.streaming.loads import stream_daily_volume, stream_load_requests
from casework.streaming.matching import (
    stream_prompt_validation,
    stream_request_summary,
    stream_violation_counts,
)
from casework.streaming.runner import Pace
from tests import made_up
from tests.compare import assert_results_equal, run_reference_sql, sorted_rows
from tests.fake_services import LOOKUP_URL, FakeLookups
from tests.made_up import at, make_lookup_body
from tests.plans import capture_scanned_rows

STREAMED_TABLES = (
    "request_feed",
    "violation_feed",
    "violation_pages",
    "lookup_responses",
)
NEW_YEAR = at("2025-01-01")


class LandingZone:
    """An input directory where files are appended to the streaming tables one at a time."""

    def __init__(self, root_dir: Path, **static_tables: list[tuple]) -> None:
        self.path = str(root_dir)
        for name in made_up.TABLE_SPECS:
            if name in STREAMED_TABLES:
                (root_dir / f"{name}.parquet").mkdir(parents=True)
            else:
                made_up.write_file(
                    root_dir / f"{name}.parquet", name, static_tables.get(name, [])
                )

    def land(self, **tables: list[tuple]) -> None:
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            made_up.write_file(table_dir / "_landing", name, rows)
            (table_dir / "_landing").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )


@pytest.fixture
def two_properties(tmp_path):
    cache = [("ELM", "007", NEW_YEAR, NEW_YEAR), ("OAK", "008", NEW_YEAR, NEW_YEAR)]
    return LandingZone(tmp_path / "input", address_cache=cache)


def make_delivery(
    arrival_seq: int, request_id: str, address: str | None, status: str = "Open"
) -> tuple:
    return arrival_seq, NEW_YEAR, request_id, status, address, "2025-03-01", AGENCY


@pytest.mark.parametrize(
    "job", [stream_daily_volume, stream_violation_counts, stream_request_summary]
)
def test_incremental_updates_match_full_recompute(
    spark, job, tmp_path, awkward_dir, output_dir
):
    tables = made_up.make_edge_case_tables()
    landing = LandingZone(tmp_path / "input", **tables)
    landing.land(lookup_responses=tables["lookup_responses"])
    for offset in (0, 1):
        landing.land(
            **{
                name: tables[name][offset::2]
                for name in ("request_feed", "violation_feed")
            }
        )
    result = job(
        spark, landing.path, output_dir=output_dir, pace=Pace(files_per_batch=1)
    )
    assert_results_equal(result, run_reference_sql(job, awkward_dir))
    if job is stream_request_summary:
        reported_counts = re.findall(
            r"[s']: (\d+)", Path(output_dir, "report.txt").read_text()
        )
        assert tuple(map(int, reported_counts)) == result.first()[:3]


@pytest.mark.parametrize("earlier_job", [violation_counts, late_violation_recount])
def test_summary_catches_up_from_state_written_by_other_jobs(
    spark, earlier_job, tmp_path, output_dir
):
    landing = LandingZone(
        tmp_path / "input", service_requests=[("a", "Open", "FIR", NEW_YEAR)]
    )
    landing.land(
        lookup_responses=[(1, NEW_YEAR, "FIR", 200, make_lookup_body("009"))],
        violation_feed=[(1, NEW_YEAR, 1, "009", "2025-04-01")],
    )
    earlier_job(spark, landing.path, output_dir=output_dir)
    summary = stream_request_summary(spark, landing.path, output_dir=output_dir)
    assert sorted_rows(summary) == [(1, 1, 1, 100.0, 100.0)]


@pytest.mark.parametrize(
    "job",
    [
        stream_request_summary,
        stream_open_backlog,
        stream_prompt_validation,
        stream_daily_volume,
    ],
)
def test_small_batch_scans_small_fraction_of_stored_rows(spark, job, tmp_path):
    num_rows = 50_000
    ids = [f"{number:05d}" for number in range(num_rows + 2)]
    boundary_addresses = [ids[0], ids[num_rows - 1]]
    landing = LandingZone(tmp_path / "input")
    cache = spark.range(num_rows).selectExpr(
        *["format_string('%05d', id)"] * 2, *["timestamp_seconds(0)"] * 2
    )
    Warehouse(spark, landing.path).table(ADDRESS_CACHE).replace(
        cache.toDF(*ADDRESS_CACHE.columns)
    )

    def run_batch(addresses: dict[int, str]) -> None:
        landing.land(
            request_feed=[
                make_delivery(n, ids[n], address) for n, address in addresses.items()
            ],
            violation_feed=[
                (n, NEW_YEAR, n, address, "2025-03-02")
                for n, address in addresses.items()
            ],
        )
        job(spark, landing.path, output_dir=landing.path)

    run_batch(dict(enumerate(ids[:num_rows])))
    with capture_scanned_rows(spark) as scan_row_counts:
        run_batch(dict(enumerate(boundary_addresses, num_rows)))
    assert 0 < max(scan_row_counts) <= 0.1 * num_rows


def test_stream_fails_on_new_file_with_missing_column(
    spark, two_properties, output_dir
):
    for arrival_seq in range(2):
        two_properties.land(
            request_feed=[make_delivery(arrival_seq, str(arrival_seq), "ELM")]
        )
    second_file = max(Path(two_properties.path, "request_feed.parquet").iterdir())
    pq.write_table(pq.read_table(second_file).drop_columns("status"), second_file)
    with pytest.raises(StreamingQueryException, match="lacks the column status"):
        stream_load_requests(spark, two_properties.path, output_dir=output_dir)
    assert not Warehouse(spark, output_dir).table(SERVICE_REQUESTS).exists()


def test_counts_update_for_superseded_records_after_restart(
    spark, two_properties, output_dir
):
    def run_and_get_counts():
        return sorted_rows(
            stream_violation_counts(spark, two_properties.path, output_dir=output_dir)
        )

    two_properties.land(
        request_feed=[
            make_delivery(10, "a", "ELM"),
            make_delivery(11, "b", "OAK"),
            make_delivery(12, "c", "OAK"),
        ],
        violation_feed=[(10, NEW_YEAR, 1, "007", "2025-04-01")],
    )
    assert run_and_get_counts() == [("a", "007", 1), ("b", "008", 0), ("c", "008", 0)]

    two_properties.land(
        request_feed=[make_delivery(1, "c", None)],
        violation_feed=[(1, NEW_YEAR, 1, "008", "2025-04-01")],
    )
    original_upsert = Table.upsert

    def fail_on_counts_upsert(table, *args, **kwargs):
        if table.layout.name == "violation_counts":
            raise InterruptedError
        return original_upsert(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "upsert", fail_on_counts_upsert)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_and_get_counts()
    assert run_and_get_counts() == [("a", "007", 0), ("b", "008", 1)]


def test_backlog_tracks_status_and_address_changes(spark, two_properties, output_dir):
    def get_backlog_after(*deliveries):
        two_properties.land(request_feed=list(deliveries))
        backlog = stream_open_backlog(spark, two_properties.path, output_dir=output_dir)
        return {account: count for account, count, _ in sorted_rows(backlog)}

    assert get_backlog_after(
        make_delivery(1, "a", "ELM"), make_delivery(2, "b", "ELM")
    ) == {"007": 2}
    assert get_backlog_after(
        make_delivery(5, "a", "ELM", "Closed"), make_delivery(6, "b", "OAK")
    ) == {"008": 1}
    assert get_backlog_after(
        make_delivery(7, "a", "ELM"), make_delivery(3, "b", "ELM")
    ) == {"007": 1, "008": 1}


def test_in_order_batches_are_append_only(spark, two_properties, output_dir):
    for arrival_seq in range(3):
        two_properties.land(
            request_feed=[make_delivery(arrival_seq, str(arrival_seq), "ELM")]
        )
    trigger = Pace(files_per_batch=1)
    loaded = stream_load_requests(
        spark, two_properties.path, output_dir=output_dir, pace=trigger
    )
    assert loaded.count() == 3
    folders = sorted(
        path.name for path in Path(output_dir).glob("**/service_requests/*")
    )
    assert folders == ["00000001-full", "00000002-added", "00000003-added"]


def test_running_stream_looks_up_new_addresses_and_refreshes_report(
    spark, two_properties, tmp_path, output_dir
):
    service = FakeLookups(tmp_path, {"FIR": "009"})
    options = {"lookup": LiveLookups(LOOKUP_URL, tasks=1, transport=service)}
    report_path = Path(output_dir, "report.txt")

    def wait_for_report_text(text):
        deadline = time.monotonic() + 180
        while True:
            with suppress(FileNotFoundError):
                if text in report_path.read_text():
                    return
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        options |= {"output_dir": output_dir, "pace": Pace(every="1 second")}
        stream_future = pool.submit(
            stream_request_summary, spark, two_properties.path, **options
        )
        try:
            two_properties.land(
                request_feed=[
                    make_delivery(1, "a", "ELM"),
                    make_delivery(2, "b", "FIR"),
                ]
            )
            wait_for_report_text("Violations: 0 (0.0%)")
            two_properties.land(
                request_feed=[
                    make_delivery(3, "c", "FIR"),
                    make_delivery(4, "d", "YEW"),
                ],
                violation_feed=[(1, NEW_YEAR, 1, "009", "2025-04-01")],
            )
            wait_for_report_text("Violations: 2 (50.0%)")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted_rows(stream_future.result()) == [(4, 2, 4, 50.0, 100.0)]
    assert service.asked() == ["FIR", "YEW"]


def test_summary_includes_stored_state_before_any_file_arrives(
    spark, tmp_path, output_dir
):
    landing = LandingZone(
        tmp_path / "input",
        service_requests=[("a", "Open", "ELM", NEW_YEAR)],
        address_cache=[("ELM", "007", NEW_YEAR, NEW_YEAR)],
        code_violations=[(1, "007", at("2025-02-01"))],
    )
    summary = stream_request_summary(spark, landing.path, output_dir=output_dir)
    assert sorted_rows(summary) == [(1, 1, 1, 100.0, 100.0)]
    assert "1 (100.0%)" in Path(output_dir, "report.txt").read_text()
