"""Orchestrate the pipeline stages as end-to-end runs.

Each stage is idempotent and reads the previous stage's stored output. An error in any stage aborts
the run, and rerunning produces the same result as an uninterrupted run.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from casework.defaults import AGENCY, RUN_TIME, YEAR
from casework.functions.rules import is_open, total
from casework.operators.lineage import eager_checkpoint
from casework.plans.addresses.cache import resolve_new_addresses
from casework.plans.ingestion.loads import load_feed
from casework.plans.ingestion.page_loads import load_pages
from casework.plans.matching.counts import recount
from casework.plans.outcomes import with_summary_rates
from casework.plans.reports.summary import save_report
from casework.schemas import (
    ACCOUNT,
    ADDRESS_CACHE,
    CODE_VIOLATIONS,
    REQUEST_ID,
    SERVICE_REQUESTS,
    VIOLATION_COUNTS,
    TableSpec,
)
from casework.sources.endpoint import PagedEndpoint
from casework.sources.feeds import FEEDS, Feed, map_feeds
from casework.sources.inputs import read_input_strict
from casework.sources.lookups import LookupService, lookup_service
from casework.sources.warehouse import Warehouse


class RunResult(NamedTuple):
    """A run's output warehouse, per-stage row counts and summary metrics."""

    warehouse: Warehouse
    row_counts: dict[str, int]
    summary: DataFrame


def run(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[str] = (),
    *,
    output_dir: str | None = None,
    clean: bool = False,
    year: int = YEAR,
    agency: str = AGENCY,
    run_time: datetime = RUN_TIME,
    endpoint: PagedEndpoint | None = None,
    lookup: LookupService | None = None,
) -> RunResult:
    """Load both feeds, resolve new addresses, recompute all counts and overwrite the report.

    The run builds on state stored by earlier runs, unless ``clean`` discards it first. ``sizes``
    names extra table metrics to include in the summary; see ``summarize_warehouse``.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir, clean=clean)

    def ingest_feed(feed: Feed) -> dict[str, int]:
        fetched, added = load_feed(warehouse, feed, endpoint or data_dir, year, agency)
        return {f"{feed.name}_fetched": fetched, f"{feed.name}_added": added}

    # Download from the endpoint sequentially; concurrent feeds would run at twice its rate limit.
    request_stats, violation_stats = (
        map(ingest_feed, FEEDS) if endpoint else map_feeds(spark, ingest_feed)
    )
    result = match_and_report(
        warehouse, lookup_service(spark, data_dir, lookup), run_time, *sizes
    )
    return result._replace(
        row_counts=request_stats | violation_stats | result.row_counts
    )


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    agency: str = AGENCY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the pipeline from scratch and return each table's row count with the report metrics."""
    return run(
        spark,
        data_dir,
        (
            "total_violations",
            "cached_addresses",
            "counted_requests",
            "violation_count_sum",
        ),
        output_dir=output_dir,
        clean=True,
        year=year,
        agency=agency,
        run_time=run_time,
    ).summary


def incremental_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    agency: str = AGENCY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the pipeline on stored state and return each request's account and violation count.

    Counts for existing requests are recomputed to include late-arriving violations. ``is_new``
    flags the requests added by this run, including those added by an interrupted attempt.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    requests = warehouse.table(SERVICE_REQUESTS)
    run_state = warehouse.note("incremental_run")
    start_version = run_state.read().get("began_at", requests.version())
    run_state.write(began_at=start_version)
    run(
        spark,
        data_dir,
        output_dir=warehouse.root,
        year=year,
        agency=agency,
        run_time=run_time,
    )
    run_state.write()
    previous_requests = requests.read(version=start_version)
    return (
        requests.read()
        .join(
            previous_requests.select(REQUEST_ID, lit(False).alias("is_new")),
            REQUEST_ID,
            "left",
        )
        .join(warehouse.table(VIOLATION_COUNTS).read(), REQUEST_ID, "left")
        .fillna({"is_new": True})
        .select(REQUEST_ID, "is_new", "status", ACCOUNT, "violation_count")
    )


def rebuild_from_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild all tables and the report from archived responses, without calling any service."""
    warehouse = Warehouse(spark, output_dir, clean=True)
    map_feeds(
        spark,
        lambda feed: load_pages(
            warehouse, feed, read_input_strict(spark, data_dir, feed.pages)
        ),
    )
    service = lookup_service(spark, data_dir, None)
    return match_and_report(warehouse, service, run_time, "total_violations").summary


def match_and_report(
    warehouse: Warehouse, service: LookupService, run_time: datetime, *sizes: str
) -> RunResult:
    """Run the post-load stages: resolve addresses, recompute counts and save the report."""
    cache = warehouse.table(ADDRESS_CACHE)
    requests = warehouse.table(SERVICE_REQUESTS).read()
    row_counts = {
        "addresses_processed": resolve_new_addresses(
            cache, requests, service, run_time
        ),
        "counts_written": recount(warehouse, run_time),
    }
    summary = eager_checkpoint(summarize_warehouse(warehouse, *sizes))
    save_report(warehouse, summary, run_time)
    return RunResult(warehouse, row_counts, summary)


def summarize_warehouse(warehouse: Warehouse, *sizes: str) -> DataFrame:
    """Compute the report metrics from the warehouse, plus the table metrics named in ``sizes``."""
    row_count = count("*")
    table_metrics: list[tuple[TableSpec, dict[str, Column]]] = [
        (
            SERVICE_REQUESTS,
            {"total_requests": row_count, "open_requests": count_if(is_open())},
        ),
        (CODE_VIOLATIONS, {"total_violations": row_count}),
        (ADDRESS_CACHE, {"cached_addresses": row_count}),
        (
            VIOLATION_COUNTS,
            {
                "counted_requests": row_count,
                "violation_count_sum": F.sum("violation_count"),
                "requests_with_violations": count_if(col("violation_count") > 0),
            },
        ),
    ]
    selected_metrics = [
        "total_requests",
        *sizes,
        "requests_with_violations",
        "open_requests",
    ]
    table_summaries = [
        warehouse.table(spec)
        .read()
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        for spec, metrics in table_metrics
        if metrics.keys() & selected_metrics
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_summaries
    )
    return with_summary_rates(
        combined.agg(*(total(name).alias(name) for name in selected_metrics))
    )
