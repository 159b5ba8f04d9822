"""Count each request's later violations and maintain the violation counts table."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from casework.defaults import RUN_TIME, YEAR
from casework.functions.rules import audit_columns
from casework.operators.joins import KeySet
from casework.operators.lineage import eager_checkpoint
from casework.operators.ordered import running_sum
from casework.operators.timeline import (
    group_by_case,
    count_later_violations,
    count_violations_in_windows,
    days_after,
    days_before,
    aggregate_later_violations,
)
from casework.operators.versions import upsert_by_key
from casework.plans.outcomes import get_resolved_requests
from casework.schemas import (
    ACCOUNT,
    ADDRESS,
    ADDRESS_CACHE,
    CODE_VIOLATIONS,
    REQUEST_ID,
    REQUEST_TIME,
    SERVICE_REQUESTS,
    VIOLATION_COUNTS,
    VIOLATION_ID,
)
from casework.sources.feeds import VIOLATIONS
from casework.sources.lookups import get_latest_lookup_results, read_responses
from casework.sources.warehouse import STATE_TABLES, Warehouse, read_state

log = logging.getLogger(__name__)


def violation_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Count the violations recorded after each request at its property, and store the counts.

    A violation counts towards every earlier request on its account, with no time limit. Requests
    without an account are excluded. Returns the counts table.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    warehouse.require(*STATE_TABLES)
    recount(warehouse, run_time)
    return warehouse.table(VIOLATION_COUNTS).read()


def upsert_violation_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    earlier_run_time: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Compute counts from the cached accounts, then upsert counts from the latest lookup results.

    The upsert is keyed by request and never deletes, so a request whose address no longer resolves
    keeps its earlier row. Returns the counts table.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    warehouse.require(*STATE_TABLES)
    recount(warehouse, earlier_run_time)
    cached_accounts = warehouse.table(ADDRESS_CACHE).read().select(ADDRESS, ACCOUNT)
    current_accounts = upsert_by_key(
        cached_accounts,
        get_latest_lookup_results(read_responses(spark, data_dir)),
        [ADDRESS],
    )
    recount(warehouse, run_time, current_accounts)
    return warehouse.table(VIOLATION_COUNTS).read()


def late_violation_recount(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load late-arriving violations, and upsert and return the counts that increased.

    Only accounts with a new violation are recounted. Counts are written first, as totals rather
    than increments, so restarting an interrupted run does not double-count.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    warehouse.require(*STATE_TABLES)
    violations_table = warehouse.table(CODE_VIOLATIONS)
    new_violations = eager_checkpoint(
        VIOLATIONS.first_versions(VIOLATIONS.read(spark, data_dir), year)
        .join(violations_table.read(), VIOLATION_ID, "left_anti")
        .select(*CODE_VIOLATIONS.columns, lit(False).alias("was_stored"))
    )
    affected_accounts = KeySet(new_violations, ACCOUNT)
    requests = get_resolved_requests(
        warehouse.table(SERVICE_REQUESTS).read(),
        warehouse.table(ADDRESS_CACHE).read(affected_accounts),
    )
    combined_violations = (
        violations_table.read(affected_accounts)
        .withColumn("was_stored", lit(True))
        .unionByName(new_violations)
    )
    cases = group_by_case(combined_violations).agg(
        count_if("was_stored").alias("old"), count("*").alias("new")
    )
    aggregates = {"old_count": running_sum("old"), "new_count": running_sum("new")}
    changes = eager_checkpoint(
        aggregate_later_violations(requests, cases, aggregates)
        .filter(col("new_count") > col("old_count"))
        .drop(REQUEST_TIME)
    )
    updates = changes.withColumns(
        {"violation_count": col("new_count"), **audit_columns(run_time)}
    )
    upserted_count = warehouse.table(VIOLATION_COUNTS).upsert(updates)
    inserted_count = violations_table.append(new_violations)
    log.info(
        "violations: added %d, which raised %d counts", inserted_count, upserted_count
    )
    return changes.withColumn("newly_validated", col("old_count") == 0)


def violation_counts_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations within 7, 30 and 90 days after each request, and 30 days before it.

    Fixed horizons make early and late requests comparable. ``cases_30d`` is ``after_30d``
    deduplicated by timestamp, since records with the same timestamp belong to one case.
    """
    requests, cache, violations = read_state(spark, data_dir)
    windows = {
        "before_30d": days_before(30),
        "after_7d": days_after(7),
        "after_30d": days_after(30),
        "after_90d": days_after(90),
        "cases_30d": days_after(30, cases=True),
    }
    resolved_requests = get_resolved_requests(
        requests.dropna(subset=REQUEST_TIME), cache
    )
    return count_violations_in_windows(resolved_requests, violations, windows).select(
        REQUEST_ID, *windows
    )


def recount(
    warehouse: Warehouse, run_time: datetime, accounts: DataFrame | None = None
) -> int:
    """Upsert counts for every stored request with an account. Returns the number of rows written.

    Addresses are resolved using ``accounts`` if given, and otherwise using the address cache.
    """
    rows_written = warehouse.table(VIOLATION_COUNTS).merge(
        compute_all_counts(warehouse, run_time, accounts)
    )
    log.info("counts: wrote %d rows", rows_written)
    return rows_written


def compute_all_counts(
    warehouse: Warehouse, run_time: datetime, accounts: DataFrame | None = None
) -> DataFrame:
    """Compute the per-request violation counts and audit columns that ``recount`` writes."""
    if accounts is None:
        accounts = warehouse.table(ADDRESS_CACHE).read()
    requests = get_resolved_requests(warehouse.table(SERVICE_REQUESTS).read(), accounts)
    counts = count_later_violations(requests, warehouse.table(CODE_VIOLATIONS).read())
    return counts.withColumns(audit_columns(run_time))
