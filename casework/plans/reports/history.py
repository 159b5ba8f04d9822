"""Effects of late-arriving data and the year-end cutoff on the report's metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, when

from casework.defaults import AGENCY, YEAR
from casework.functions.rules import is_open, percent
from casework.operators.ordered import running_min, running_sum, sweep
from casework.operators.timeline import (
    group_by_case,
    aggregate_later_violations,
    with_last_violation,
)
from casework.plans.outcomes import (
    has_later_violation,
    request_month,
    get_resolved_addresses,
    with_account,
    with_outcome,
)
from casework.schemas import (
    ACCOUNT,
    ADDRESS_CACHE,
    REQUEST_ID,
    REQUEST_TIME,
    VIOLATION_ID,
)
from casework.sources.feeds import REQUESTS, VIOLATIONS, union_feeds
from casework.sources.inputs import read_input
from casework.sources.warehouse import read_state, read_stored


def report_history(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, agency: str = AGENCY
) -> DataFrame:
    """Backfill the report's counts as of each download to show how they converge.

    Counts are computed as running totals, without replaying downloads. A request counts as
    validated once both it and at least one of its later violations have been fetched.
    """
    request_feed = REQUESTS.read(spark, data_dir)
    violation_feed = VIOLATIONS.read(spark, data_dir)
    cache = read_stored(spark, data_dir, ADDRESS_CACHE)
    requests = with_account(
        REQUESTS.first_versions(request_feed, year, agency), cache, "left"
    )
    requests = requests.select(
        REQUEST_ID, ACCOUNT, REQUEST_TIME, "fetched_at", "status"
    )
    violations = VIOLATIONS.first_versions(violation_feed, year)
    cases = group_by_case(violations).agg(F.min("fetched_at").alias("known_at"))
    requests = aggregate_later_violations(
        requests, cases, {"evidence_at": running_min("known_at")}
    )

    metric_times = {
        "total_requests": col("fetched_at"),
        "requests_with_violations": when(
            isnotnull("evidence_at"), greatest("fetched_at", "evidence_at")
        ),
        "open_requests": when(is_open(), col("fetched_at")),
    }
    deliveries = union_feeds(
        spark, lambda feed: read_input(spark, data_dir, feed.deliveries)
    )
    downloads = deliveries.select(col("fetched_at").alias("run_at"))
    increments = (
        requests.withColumns(metric_times)
        .unpivot([], list(metric_times), "measure", "run_at")
        .dropna()
        .unionByName(downloads, allowMissingColumns=True)
        .groupBy("run_at")
        .agg(*(count_if(col("measure") == name).alias(name) for name in metric_times))
    )
    prior_totals = {f"earlier_{name}": running_sum(name) for name in metric_times}
    return sweep(increments, [], ["run_at"], prior_totals).select(
        "run_at",
        *((col(f"earlier_{name}") + col(name)).alias(name) for name in metric_times),
    )


def year_end_followup(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Measure, per month, the validations missed because violations are cut off at year end.

    The extended count also uses next year's violations that are in the feed but not in the table.
    """
    requests, cache, violations = read_state(spark, data_dir)
    next_year_violations = VIOLATIONS.first_versions(
        VIOLATIONS.read(spark, data_dir), year + 1
    )
    new_violations = next_year_violations.join(violations, VIOLATION_ID, "left_anti")
    addresses = with_last_violation(get_resolved_addresses(cache), new_violations)
    addresses = addresses.withColumnRenamed("last_violation_at", "last_next_year")
    gain = col("validated_extended") - col("validated_stored")
    return (
        with_outcome(requests, addresses, violations)
        .groupBy(request_month())
        .agg(
            count("*").alias("total_requests"),
            count_if(has_later_violation()).alias("validated_stored"),
            count_if(
                has_later_violation() | has_later_violation("last_next_year")
            ).alias("validated_extended"),
        )
        .withColumn("pct_gain", percent(gain, "total_requests"))
    )
