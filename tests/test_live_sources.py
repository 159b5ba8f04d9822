"""Tests for paginated downloads and live address lookups, using fake services."""

from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import pytest

from casework.defaults import AGENCY
from casework.plans.addresses.cache import refresh_address_cache, retry_failed_lookups
from casework.plans.addresses.cleaning import normalize_addresses
from casework.plans.ingestion.scans import scan_requests, scan_violations
from casework.plans.runs.download import resumable_download
from casework.plans.runs.end_to_end import run
from casework.schemas import (
    ACCOUNT,
    ADDRESS,
    CODE_VIOLATIONS,
    SERVICE_REQUESTS,
    VIOLATION_FEED,
)
from casework.sources.endpoint import DownloadError, PagedEndpoint
from casework.sources.lookups import LiveLookups
from casework.sources.transport import http_get
from casework.sources.warehouse import read_stored
from tests.compare import sorted_rows
from tests.fake_services import LOOKUP_URL, SOURCE_URL, FakeLookups, FakeSource
from tests.made_up import at

AUDIT_TIMESTAMPS = at("2025-01-01"), at("2025-01-01")


def make_endpoint(source: FakeSource, calls_per_second: float = 1000) -> PagedEndpoint:
    return PagedEndpoint(
        SOURCE_URL,
        calls_per_second=calls_per_second,
        tasks=2,
        pages_per_task=2,
        transport=source,
    )


def violations(count: int) -> dict[str, list[tuple]]:
    in_year_rows = [
        (violation_id, "007", "2025-06-01") for violation_id in reversed(range(count))
    ]
    return {"code_violations": [*in_year_rows, (-1, "007", "2026-01-01")]}


@pytest.mark.parametrize("count", [0, 7, 12, 13])
def test_pagination_stops_at_empty_page(spark, tmp_path, count):
    endpoint = make_endpoint(FakeSource(tmp_path, violations(count)))
    scanned = scan_violations(spark, "", page_size=3, endpoint=endpoint)
    assert sorted_rows(scanned) == [
        (n, n - n % 3, n % 3, n, "007", "2025-06-01") for n in range(count)
    ]


@pytest.mark.parametrize("count", [4, 23])
def test_reads_all_rows_when_source_caps_page_size(spark, tmp_path, count):
    endpoint = make_endpoint(FakeSource(tmp_path, violations(count), max_rows=2))
    scanned = scan_violations(spark, "", page_size=5, endpoint=endpoint)
    assert sorted_rows(scanned) == [
        (n, n - n % 5, n % 5, n, "007", "2025-06-01") for n in range(count)
    ]


def test_premature_empty_page_raises_download_error(spark, tmp_path):
    endpoint = make_endpoint(FakeSource(tmp_path, violations(20), hole=3))
    with pytest.raises(DownloadError, match="offset 3 is empty"):
        scan_violations(spark, "", page_size=3, endpoint=endpoint)


def test_interrupted_download_preserves_saved_pages_and_lookups(
    spark, tmp_path, output_dir
):
    requests = [(n, "Open", f"{n} OAK ST", "2025-01-01", AGENCY) for n in range(5)]
    endpoint = make_endpoint(FakeSource(tmp_path, {"service_requests": requests}))
    service = FakeLookups(tmp_path, {"4 OAK ST": "007"})
    live_lookup = LiveLookups(LOOKUP_URL, tasks=1, transport=service)

    def download(lookup):
        options = {
            "page_size": 1,
            "lookup_batch_size": 2,
            "endpoint": endpoint,
            "lookup": lookup,
        }
        return sorted_rows(
            resumable_download(spark, output_dir, output_dir=output_dir, **options)
        )

    def interrupt_after_first_batch(*args, original_method=PagedEndpoint.waves):
        yield next(original_method(*args))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PagedEndpoint, "waves", interrupt_after_first_batch)
        download(live_lookup)
    assert read_stored(spark, output_dir, SERVICE_REQUESTS).count() == 4
    with pytest.raises(InterruptedError):
        download(InterruptingLookupService(live_lookup))
    assert download(live_lookup) == [
        ("addresses", 1, 2, 2, 2, 4),
        ("addresses", 2, 1, 1, 0, 5),
        *(("requests", step, 1, 0, 0, 5) for step in range(1, 6)),
    ]
    queried_addresses = [
        address for address in service.asked() if not address.startswith(SOURCE_URL)
    ]
    assert queried_addresses == [address for _, _, address, *_ in requests]


def test_pushes_filters_and_projection_down_to_source(spark, tmp_path):
    agency = "Mayor's Parks & Trees"
    rows = [
        (9, "Open", "A", "2025-01-01", agency),
        (8, "Open", "A", "2025-01-01", AGENCY),
    ]
    source = FakeSource(tmp_path, {"service_requests": rows})
    scanned = scan_requests(spark, "", agency=agency, endpoint=make_endpoint(source))
    assert sorted_rows(scanned) == [(0, 0, 0, "9", "Open", "A", "2025-01-01")]
    for call in source.calls():
        assert (
            "SELECT service_request_id, status, address, requested_datetime FROM"
            in call["url"]
        )
        assert (
            "ORDER BY service_request_id" in call["url"]
            and "LIMIT 10000" in call["url"]
        )
        assert call["timeout"] == 60


@pytest.mark.parametrize(
    ("status", "fault"), [(503, "http_error"), (None, "no_response")]
)
def test_failed_page_raises_download_error(spark, tmp_path, status, fault):
    endpoint = make_endpoint(FakeSource(tmp_path, violations(20), faults={6: status}))
    with pytest.raises(DownloadError, match=f"offset 6 is unfit: {fault}"):
        scan_violations(spark, "", page_size=3, endpoint=endpoint)


def test_download_respects_rate_limit_and_fetches_each_page_once(spark, tmp_path):
    source = FakeSource(tmp_path, violations(10))
    scanned = scan_violations(spark, "", page_size=1, endpoint=make_endpoint(source, 4))
    assert scanned.count() == scanned.count() == 10
    calls = source.calls()
    assert len({call["url"] for call in calls}) == len(calls) == 12
    assert calls[-1]["began"] - calls[0]["began"] >= (len(calls) - 2) / 4


def test_each_pending_address_is_looked_up_once_within_concurrency_limit(
    spark, tmp_path, tables
):
    accounts = {f"{number} A/B ST?": str(number) for number in range(30)} | {
        "NULLED": None
    }
    pending = [*accounts, "", "SLOW"]
    data_dir = tables(
        service_requests=[
            (str(n), None, a) for n, a in enumerate([*pending, "CACHED", None] * 2)
        ],
        address_cache=[("CACHED", "", *AUDIT_TIMESTAMPS)],
    )
    service = FakeLookups(tmp_path, accounts)
    live_lookup = LiveLookups(LOOKUP_URL, max_calls=4, tasks=2, transport=service)
    cache = refresh_address_cache(spark, data_dir, lookup=live_lookup).select(
        ADDRESS, ACCOUNT
    )
    assert dict(cache.collect()) == accounts | {"": "", "SLOW": "", "CACHED": ""}
    assert service.asked() == sorted(pending)
    calls = service.calls()
    assert {call["timeout"] for call in calls} == {10}
    in_flight_counts = [
        sum(c["began"] <= call["began"] < c["ended"] for c in calls) for call in calls
    ]
    assert 1 < max(in_flight_counts) <= 4


@dataclass
class InterruptingLookupService:
    service: LiveLookups
    batch_size: int = 5
    used: bool = False

    def answers(self, addresses):
        if self.used:
            raise InterruptedError
        self.used = True
        return self.service.answers(addresses)


def test_restart_looks_up_only_unsaved_addresses(spark, tmp_path, tables, output_dir):
    addresses = [f"{number} OAK ST" for number in range(15)]
    data_dir = tables(
        service_requests=[(address, None, address) for address in addresses]
    )
    service = FakeLookups(tmp_path, {})
    live_lookup = LiveLookups(LOOKUP_URL, tasks=2, transport=service)
    interrupting_lookup = InterruptingLookupService(live_lookup)
    with pytest.raises(InterruptedError):
        refresh_address_cache(
            spark, data_dir, output_dir=output_dir, lookup=interrupting_lookup
        )
    assert 0 < len(service.asked()) < 15
    assert (
        refresh_address_cache(
            spark, data_dir, output_dir=output_dir, lookup=live_lookup
        ).count()
        == 15
    )
    assert service.asked() == sorted(addresses)


@pytest.mark.parametrize(
    ("job", "asked"),
    [
        (retry_failed_lookups, ["1 elm st", "1 elm street"]),
        (normalize_addresses, ["1 ELM ST"]),
    ],
)
def test_retries_query_only_unresolved_addresses(spark, tmp_path, tables, job, asked):
    failed = {"1 elm st": "", "1 elm street": None}
    cached = failed | {"2 oak st": "008"}
    data_dir = tables(
        address_cache=[(*entry, *AUDIT_TIMESTAMPS) for entry in cached.items()]
    )
    service = FakeLookups(tmp_path, dict.fromkeys(asked, "007"))
    result = job(
        spark, data_dir, lookup=LiveLookups(LOOKUP_URL, tasks=2, transport=service)
    )
    assert sorted_rows(result.select(ADDRESS, ACCOUNT)) == [
        (address, "007") for address in failed
    ]
    assert service.asked() == asked


def test_end_to_end_run_requires_only_source_and_lookup_services(
    spark, tmp_path, output_dir
):
    remote_tables = {
        "service_requests": [
            (1, "Open", "1 ELM ST", "2025-01-01T10:00:00Z", AGENCY),
            (2, "Closed", "NOWHERE", "2025-01-02T10:00:00Z", AGENCY),
            (3, "Open", "1 ELM ST", "2025-01-01T10:00:00Z", "Streets"),
        ],
        **violations(2),
    }
    source = FakeSource(tmp_path, remote_tables)
    lookups = FakeLookups(tmp_path, {"1 ELM ST": "007"})
    run(
        spark,
        output_dir,
        output_dir=output_dir,
        endpoint=make_endpoint(source, calls_per_second=3),
        lookup=LiveLookups(LOOKUP_URL, tasks=2, transport=lookups),
    )
    report = Path(output_dir, "report.txt").read_text()
    assert "Requests: 2\n" in report and report.count(": 1 (50.0%)") == 2
    page_urls = [
        call["url"] for call in source.calls() if call["url"].startswith(SOURCE_URL)
    ]
    # Feeds download sequentially. Each fetches one page of data plus one empty page per task.
    assert ["FROM service_requests" in url for url in page_urls] == [True] * 3 + [
        False
    ] * 3


def test_http_client_reuses_session(monkeypatch):
    requests = pytest.importorskip("requests")
    calls = []

    def fake_get(session, url, timeout):
        calls.append((session, url, timeout))
        return SimpleNamespace(status_code=404, content="é".encode())

    monkeypatch.setattr(requests.Session, "get", fake_get)
    assert [http_get(LOOKUP_URL, 3), http_get(LOOKUP_URL, 3)] == [(404, "é")] * 2
    assert calls[0] == calls[1] and calls[0][1:] == (LOOKUP_URL, 3)
