"""Match violations to requests using the one-to-many and one-to-one rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    unix_micros,
    when,
)

from casework.functions.rules import has_account, is_open, percent
from casework.functions.times import seconds_between, utc_month
from casework.operators.joins import lookup_join
from casework.operators.ordered import running_count, running_min
from casework.operators.timeline import (
    with_next_violation,
    join_later_violations,
    aggregate_earlier_requests,
    one_to_one,
)
from casework.plans.outcomes import (
    get_resolved_requests,
    request_month,
    with_account,
    with_outcome,
)
from casework.schemas import (
    ACCOUNT,
    ADDRESS,
    REQUEST_ID,
    REQUEST_TIME,
    VIOLATION_ID,
    VIOLATION_TIME,
)
from casework.sources.warehouse import read_state


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with at least one later violation at the same property.

    This is the one-to-many rule: a violation validates every earlier request on its account.
    """
    state = read_state(spark, data_dir)
    return (
        with_outcome(*state)
        .filter("is_validated")
        .select(*state.requests.columns, ACCOUNT)
    )


def later_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each open request to every later violation at its property, for use by inspectors.

    A request that has an account but no later violation appears once, with null violation columns.
    """
    requests, cache, violations = read_state(spark, data_dir)
    pairs = join_later_violations(
        get_resolved_requests(requests.filter(is_open()), cache), violations
    )
    return pairs.select(REQUEST_ID, VIOLATION_ID, ACCOUNT, REQUEST_TIME, VIOLATION_TIME)


def first_later_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first violation after each request that has an account, and the delay in seconds."""
    requests, cache, violations = read_state(spark, data_dir)
    first_violations = with_next_violation(
        get_resolved_requests(requests, cache), violations
    )
    delay = seconds_between(REQUEST_TIME, VIOLATION_TIME)
    return first_violations.withColumn("delay_seconds", delay).drop(REQUEST_TIME)


def violation_prior_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests before each violation at its property, and identify the latest one.

    A count of 0 marks a violation that inspectors found without a complaint. Ties on the latest
    timestamp are broken by the lowest request id.
    """
    requests, cache, violations = read_state(spark, data_dir)
    is_request = isnotnull(REQUEST_ID)
    sort_key = struct(-unix_micros(REQUEST_TIME), REQUEST_ID, REQUEST_TIME)
    aggregates = {
        "prior_requests": running_count(is_request),
        "last": running_min(when(is_request, sort_key)),
    }
    return aggregate_earlier_requests(
        violations, get_resolved_requests(requests, cache), aggregates
    ).select(
        VIOLATION_ID,
        ACCOUNT,
        "prior_requests",
        col("last")[REQUEST_ID].alias("last_request_id"),
        col("last")[REQUEST_TIME].alias("last_requested_at"),
    )


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each violation to only the oldest unmatched earlier request on its account (FIFO)."""
    requests, cache, violations = read_state(spark, data_dir)
    return one_to_one(get_resolved_requests(requests, cache), violations)


def matching_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly validation rates under the one-to-many and one-to-one matching rules."""
    one_to_many_counts = (
        with_outcome(*read_state(spark, data_dir))
        .groupBy(request_month())
        .agg(
            count("*").alias("total_requests"),
            count_if("is_validated").alias("one_to_many"),
        )
    )
    one_to_one_by_month = match_one_to_one(spark, data_dir).groupBy(request_month())
    return (
        one_to_many_counts.join(
            one_to_one_by_month.agg(count("*").alias("one_to_one")),
            "request_month",
            "left",
        )
        .fillna({"one_to_one": 0})
        .withColumn("pct_one_to_many", percent("one_to_many", "total_requests"))
        .withColumn("pct_one_to_one", percent("one_to_one", "total_requests"))
    )


def match_pairs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (request, later violation) pairs by request month and violation month.

    The pairs are never materialised. All of an account's requests in one month pair with all of its
    violations in a later month, so the counts are multiplied. Within the same month, a running
    count gives the number of requests that precede each violation.
    """
    requests, cache, violations = read_state(spark, data_dir)
    requests = get_resolved_requests(requests.dropna(subset=REQUEST_TIME), cache)
    requests = requests.withColumn("month", utc_month(REQUEST_TIME))
    violations = violations.filter(has_account()).dropna(subset=VIOLATION_TIME)
    violations = violations.withColumn("month", utc_month(VIOLATION_TIME))

    aggregates = {"follows": running_count(isnotnull(REQUEST_ID))}
    monthly_violations = (
        aggregate_earlier_requests(
            violations, requests, aggregates, keys=[ACCOUNT, "month"]
        )
        .groupBy(ACCOUNT, col("month").alias("violation_month"))
        .agg(
            count("*").alias("violations"),
            F.sum("follows").alias("own_pairs"),
            F.max("follows").alias("own_requests"),
            count_if(col("follows") > 0).alias("own_violations"),
        )
    )
    monthly_requests = requests.groupBy(
        ACCOUNT, col("month").alias("request_month")
    ).agg(count("*").alias("requests"))

    is_same_month = col("request_month") == col("violation_month")
    measures = {
        "pair_count": ("own_pairs", col("requests") * col("violations")),
        "request_count": ("own_requests", col("requests")),
        "violation_count": ("own_violations", col("violations")),
    }
    return (
        monthly_requests.join(monthly_violations, ACCOUNT)
        .filter(col("request_month") <= col("violation_month"))
        .groupBy("request_month", "violation_month")
        .agg(
            *(
                F.sum(
                    when(is_same_month, col(same_month_col)).otherwise(cross_month_expr)
                ).alias(name)
                for name, (same_month_col, cross_month_expr) in measures.items()
            )
        )
        .filter(col("pair_count") > 0)
    )


def violation_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter violations to accounts that have requests, since no others can match.

    The filter is exact. A Bloom filter would suffice, but it grows with the number of accounts and
    must be broadcast to every executor, whereas a semi join works at any scale.
    """
    requests, cache, violations = read_state(spark, data_dir)
    request_accounts = (
        with_account(requests.select(ADDRESS).distinct(), cache)
        .select(ACCOUNT)
        .distinct()
    )
    return lookup_join(violations, request_accounts, ACCOUNT, how="left_semi")
