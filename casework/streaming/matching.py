"""Streaming jobs that match requests with violations, regardless of arrival order.

Both feeds go through one streaming query, so that the tables they share have a single writer. A
stream-stream join is unsuitable: it would join all rows of a skewed account in one task, and it
could not retract a match when an earlier version of a record arrives late.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from casework.defaults import AGENCY, RUN_TIME, YEAR
from casework.functions.rules import audit_columns, has_account, is_open, total
from casework.operators.joins import KeySet
from casework.operators.lineage import eager_checkpoint
from casework.operators.timeline import count_later_violations, filter_followed_within
from casework.plans.addresses.cache import resolve_new_addresses
from casework.plans.matching.counts import compute_all_counts
from casework.plans.outcomes import with_summary_rates
from casework.plans.reports.summary import save_report
from casework.plans.runs.end_to_end import summarize_warehouse
from casework.schemas import (
    ACCOUNT,
    ADDRESS,
    ADDRESS_CACHE,
    CODE_VIOLATIONS,
    REQUEST_ID,
    REQUEST_TIME,
    SERVICE_REQUESTS,
    VIOLATION_COUNTS,
    VIOLATION_TIME,
    TableSpec,
)
from casework.session import run_concurrently
from casework.sources.feeds import REQUESTS, Feed, map_feeds, union_feeds
from casework.sources.lookups import LookupService, lookup_service
from casework.sources.tables import Table
from casework.sources.warehouse import Warehouse, open_stored_table
from casework.streaming.loads import load_batch
from casework.streaming.merging import get_affected_accounts, with_batch_account
from casework.streaming.runner import (
    AVAILABLE_NOW,
    VersionCheckpoint,
    Pace,
    run_stream,
    stream_feed,
    stream_load,
)

_ALERT_TYPES = {REQUEST_ID: "string", ACCOUNT: "string"}
_SEEN_REQUEST_TYPES = {**_ALERT_TYPES, REQUEST_TIME: "timestamp"}
_SEEN_CASE_TYPES = {ACCOUNT: "string", VIOLATION_TIME: "timestamp"}
ALERTS = TableSpec("alerts", tuple(_ALERT_TYPES), _ALERT_TYPES, sought_by=ACCOUNT)
SEEN_REQUESTS = TableSpec(
    "seen_requests", tuple(_SEEN_REQUEST_TYPES), _SEEN_REQUEST_TYPES, sought_by=ACCOUNT
)
SEEN_CASES = TableSpec(
    "seen_cases", tuple(_SEEN_CASE_TYPES), _SEEN_CASE_TYPES, sought_by=ACCOUNT
)

_MATCHED_TABLES = SERVICE_REQUESTS, CODE_VIOLATIONS, VIOLATION_COUNTS


def stream_violation_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    agency: str = AGENCY,
    run_time: datetime = RUN_TIME,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain each request's count of later violations from both feeds.

    The address cache is read-only here. Each micro-batch recounts only its own requests and the
    requests on the accounts of its violations, unless another job has changed the tables.
    """
    warehouse = Warehouse(spark, output_dir)
    counts = warehouse.table(VIOLATION_COUNTS)
    cache = open_stored_table(spark, data_dir, ADDRESS_CACHE)
    checkpoint = VersionCheckpoint(
        warehouse, "counts", cache, *map(warehouse.table, _MATCHED_TABLES)
    )

    def full_refresh() -> None:
        counts.replace(
            compute_all_counts(warehouse, pace.stamp(run_time), cache.read())
        )
        checkpoint.save()

    def process_batch(batch: DataFrame) -> None:
        was_current = checkpoint.is_current()
        requests, violations = _load_feed_batches(warehouse, batch)
        if was_current:
            _recount_affected(
                warehouse, requests, violations, cache, pace.stamp(run_time)
            )
            checkpoint.save()
        else:
            full_refresh()

    feed_stream = _stream_feeds_to_load(spark, data_dir, year, agency, pace)
    run_stream(feed_stream, warehouse, "counts", process_batch, pace)
    if not checkpoint.is_current():
        full_refresh()
    return counts.read().select(REQUEST_ID, ACCOUNT, "violation_count")


def stream_request_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    agency: str = AGENCY,
    run_time: datetime = RUN_TIME,
    lookup: LookupService | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the full pipeline as a stream on top of the stored state and return the latest summary.

    Each micro-batch loads its rows, resolves new addresses, recounts the affected requests, applies
    the delta to the totals and overwrites the report. Changes left in the tables by another job or
    an interrupted batch first trigger a full refresh of the addresses and counts.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    cache = warehouse.table(ADDRESS_CACHE)
    counts = warehouse.table(VIOLATION_COUNTS)
    checkpoint = VersionCheckpoint(
        warehouse, "summary", cache, *map(warehouse.table, _MATCHED_TABLES)
    )

    def publish_report(summary: DataFrame, now: datetime) -> None:
        summary = eager_checkpoint(summary)
        save_report(warehouse, summary, now)
        checkpoint.save(**summary.first().asDict())

    def full_refresh() -> None:
        service = lookup_service(spark, data_dir, lookup)
        now = pace.stamp(run_time)
        resolve_new_addresses(
            cache, warehouse.table(SERVICE_REQUESTS).read(), service, now
        )
        counts.replace(compute_all_counts(warehouse, now))
        publish_report(summarize_warehouse(warehouse), now)

    def update_incrementally(batch: DataFrame) -> None:
        service = lookup_service(spark, data_dir, lookup)
        now = pace.stamp(run_time)
        incoming_requests, _ = REQUESTS.split_load(batch)
        old_requests = warehouse.table(SERVICE_REQUESTS).read(
            KeySet(incoming_requests, REQUEST_ID)
        )
        old_version = counts.version()
        requests, violations = _load_feed_batches(warehouse, batch)
        resolve_new_addresses(cache, requests, service, now, KeySet(requests, ADDRESS))
        ids = KeySet(
            _recount_affected(warehouse, requests, violations, cache, now), REQUEST_ID
        )
        old = (old_requests, counts.read(ids, old_version))
        new = (requests, counts.read(ids))
        publish_report(_apply_summary_delta(checkpoint.totals(), old, new), now)

    def process_batch(batch: DataFrame) -> None:
        if checkpoint.is_current():
            update_incrementally(batch)
        else:
            _load_feed_batches(warehouse, batch)
            full_refresh()

    feed_stream = _stream_feeds_to_load(spark, data_dir, year, agency, pace)
    run_stream(feed_stream, warehouse, "summary", process_batch, pace)
    if not checkpoint.is_current():
        full_refresh()
    return summarize_warehouse(warehouse)


def stream_prompt_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    agency: str = AGENCY,
    days: int = 30,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per request and account as soon as a violation within ``days`` is seen.

    Every version received from either feed counts, so an alert never has to be retracted.
    """
    warehouse = Warehouse(spark, output_dir)
    requests, cases, alerts = map(warehouse.table, (SEEN_REQUESTS, SEEN_CASES, ALERTS))
    cache = open_stored_table(spark, data_dir, ADDRESS_CACHE)

    def process_batch(batch: DataFrame) -> None:
        batch_requests = with_batch_account(
            batch.select(REQUEST_ID, ADDRESS, REQUEST_TIME).dropna(), cache
        )
        batch_requests = (
            batch_requests.select(*SEEN_REQUESTS.columns).dropna().distinct()
        )
        batch_cases = batch.filter(has_account()).select(*SEEN_CASES.columns).distinct()
        accounts = batch_requests.select(ACCOUNT).union(batch_cases.select(ACCOUNT))
        account_keys = KeySet(accounts, ACCOUNT) if alerts.exists() else None
        run_concurrently(
            spark,
            lambda: requests.insert_absent(batch_requests, within=account_keys),
            lambda: cases.insert_absent(batch_cases, within=account_keys),
        )
        matched = filter_followed_within(
            requests.read(account_keys), cases.read(account_keys), days
        )
        alerts.insert_absent(
            matched.select(*ALERTS.columns).distinct(), within=account_keys
        )

    def stream_in_scope_rows(feed: Feed) -> DataFrame:
        in_scope = (
            feed.qualifies(year, agency) if feed is REQUESTS else feed.qualifies()
        )
        return (
            stream_feed(spark, data_dir, feed, pace)
            .filter(in_scope)
            .select(*feed.stored.columns)
        )

    run_stream(
        union_feeds(spark, stream_in_scope_rows),
        warehouse,
        "alerts",
        process_batch,
        pace,
    )
    return alerts.read()


def _stream_feeds_to_load(
    spark: SparkSession, data_dir: str, year: int, agency: str, pace: Pace
) -> DataFrame:
    open_stream = partial(
        stream_load, spark, data_dir, year=year, agency=agency, pace=pace
    )
    return union_feeds(spark, open_stream)


def _load_feed_batches(warehouse: Warehouse, batch: DataFrame) -> list[DataFrame]:
    return map_feeds(warehouse.spark, lambda feed: load_batch(warehouse, feed, batch))


def _recount_affected(
    warehouse: Warehouse,
    requests: DataFrame,
    violations: DataFrame,
    cache: Table,
    run_time: datetime,
) -> DataFrame:
    """Recount and return the given stored requests plus all requests on the violations' accounts.

    If a request's current version has no account, any count row from another version is deleted.
    """
    violation_addresses = KeySet(
        cache.read(KeySet(get_affected_accounts(violations), ACCOUNT)), ADDRESS
    )
    related_requests = warehouse.table(SERVICE_REQUESTS).read(violation_addresses)
    affected = eager_checkpoint(
        requests.select(*related_requests.columns).union(related_requests).distinct()
    )
    enriched = with_batch_account(affected, cache).select(
        REQUEST_ID, ACCOUNT, REQUEST_TIME
    )
    counts = count_later_violations(
        enriched, warehouse.table(CODE_VIOLATIONS).read(KeySet(enriched, ACCOUNT))
    )
    counts = counts.withColumns(audit_columns(run_time))
    warehouse.table(VIOLATION_COUNTS).upsert(counts, remove=~has_account())
    return affected


def _apply_summary_delta(
    totals: Mapping[str, int], old: Sequence[DataFrame], new: Sequence[DataFrame]
) -> DataFrame:
    """Return the summary after subtracting old request and count rows and adding the new ones."""
    dfs_with_signs = [(df, -1) for df in old] + [(df, 1) for df in new]
    signed_dfs = [df.withColumn("sign", lit(sign)) for df, sign in dfs_with_signs]
    is_request = isnull("violation_count")
    conditions = {
        "total_requests": is_request,
        "requests_with_violations": col("violation_count") > 0,
        "open_requests": is_request & is_open(),
    }
    sums = [
        (total(when(cond, col("sign"))) + totals[name]).alias(name)
        for name, cond in conditions.items()
    ]
    changes = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), signed_dfs
    )
    return with_summary_rates(changes.agg(*sums))
