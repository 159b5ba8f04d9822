"""Attach accounts to requests, and report ambiguous or stale lookup results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    sort_array,
    zeroifnull,
)

from casework.defaults import YEAR
from casework.functions.rules import has_account
from casework.functions.times import instant
from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet
from casework.operators.timeline import with_last_violation
from casework.operators.versions import last_version
from casework.plans.outcomes import has_later_violation, get_resolved_addresses
from casework.schemas import (
    ACCOUNT,
    ADDRESS,
    ADDRESS_CACHE,
    REQUEST_TIME,
    SERVICE_REQUESTS,
)
from casework.sources.lookups import (
    get_latest_lookup_results,
    read_responses,
    with_lookup_result,
    with_candidates,
)
from casework.sources.warehouse import read_state, read_stored


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the account from each lookup response and classify it as a hit, miss or error."""
    results = with_lookup_result(read_responses(spark, data_dir))
    return results.select("response_id", ADDRESS, ACCOUNT, "lookup_status")


def attach_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join requests to the address cache, adding the account and a ``usable`` flag."""
    requests = read_stored(spark, data_dir, SERVICE_REQUESTS)
    accounts = read_stored(spark, data_dir, ADDRESS_CACHE).select(ADDRESS, ACCOUNT)
    return lookup_join(requests, accounts, ADDRESS, how="inner").withColumn(
        "usable", has_account()
    )


def requests_per_address(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(YEAR, 1, 1),
    end: datetime = datetime(YEAR, 12, 31),
) -> DataFrame:
    """Count the requests at each exact address between ``start`` and ``end``, inclusive."""
    return (
        read_stored(spark, data_dir, SERVICE_REQUESTS)
        .filter(
            isnotnull(ADDRESS) & col(REQUEST_TIME).between(instant(start), instant(end))
        )
        .groupBy(ADDRESS)
        .agg(count("*").alias("request_count"))
    )


def ambiguous_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses whose latest response has multiple candidate accounts.

    Only the first candidate is ever cached, so their requests may be linked to the wrong property.
    """
    responses = with_candidates(read_responses(spark, data_dir))
    request_counts = (
        read_stored(spark, data_dir, SERVICE_REQUESTS).groupBy(ADDRESS).count()
    )
    return (
        last_version(responses, [ADDRESS], "response_id")
        .filter(array_size("candidates") > 1)
        .join(request_counts, ADDRESS, "left")
        .select(
            ADDRESS,
            array_size("candidates").cast("bigint").alias("account_count"),
            array_join(sort_array("candidates"), ",").alias("accounts"),
            zeroifnull("count").alias("request_count"),
        )
    )


def cache_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cached addresses that the service now resolves to a different account.

    Each row includes the address's request count and the number validated under each account.
    """
    requests, cache, violations = read_state(spark, data_dir)
    current = get_resolved_addresses(
        get_latest_lookup_results(read_responses(spark, data_dir))
    )
    drifted = (
        get_resolved_addresses(cache)
        .withColumnRenamed(ACCOUNT, "cached_account")
        .join(current.withColumnRenamed(ACCOUNT, "current_account"), ADDRESS)
        .filter(col("cached_account") != col("current_account"))
    )
    versions = ("cached", "current")
    for version in versions:
        with_account = drifted.withColumn(ACCOUNT, col(f"{version}_account"))
        drifted = with_last_violation(with_account, violations)
        drifted = drifted.withColumnRenamed("last_violation_at", f"last_on_{version}")
    drifted = materialize_to_parquet(drifted)
    request_counts = (
        lookup_join(requests, drifted, ADDRESS, how="inner")
        .groupBy(ADDRESS)
        .agg(
            count("*").alias("requests"),
            *(
                count_if(has_later_violation(f"last_on_{v}")).alias(f"validated_{v}")
                for v in versions
            ),
        )
    )
    accounts = drifted.select(ADDRESS, "cached_account", "current_account")
    return accounts.join(request_counts, ADDRESS, "left").fillna(0)
