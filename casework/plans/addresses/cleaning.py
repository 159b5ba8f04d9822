"""Normalization and fuzzy matching for unresolved addresses and unmatched accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, min_by

from casework.functions.addresses import clean_account, clean_address
from casework.functions.rules import has_account
from casework.operators.joins import lookup_join
from casework.operators.one_edit import one_edit_join
from casework.operators.timeline import with_last_violation
from casework.plans.outcomes import (
    has_later_violation,
    get_resolved_addresses,
    with_outcome,
)
from casework.schemas import ACCOUNT, ADDRESS, ADDRESS_CACHE, REQUEST_ID
from casework.sources.lookups import LookupService, lookup_service
from casework.sources.warehouse import read_state, read_stored


def normalize_addresses(
    spark: SparkSession, data_dir: str, *, lookup: LookupService | None = None
) -> DataFrame:
    """Normalize each address that failed to resolve, and retry the lookup with the result."""
    cache = read_stored(spark, data_dir, ADDRESS_CACHE)
    return look_up_cleaned_addresses(
        get_failed_lookups(cache), lookup_service(spark, data_dir, lookup)
    )


def normalization_gain(
    spark: SparkSession, data_dir: str, *, lookup: LookupService | None = None
) -> DataFrame:
    """Count resolved and validated requests before and after normalizing failed addresses."""
    requests, cache, violations = read_state(spark, data_dir)
    retried = look_up_cleaned_addresses(
        get_failed_lookups(cache), lookup_service(spark, data_dir, lookup)
    )
    combined = get_resolved_addresses(cache).unionByName(
        retried, allowMissingColumns=True
    )
    is_original = isnull("clean_address")
    return with_outcome(requests, combined, violations).agg(
        count("*").alias("total_requests"),
        count_if(has_account() & is_original).alias("resolved_before"),
        count_if(has_account()).alias("resolved_after"),
        count_if(col("is_validated") & is_original).alias("validated_before"),
        count_if("is_validated").alias("validated_after"),
    )


def fuzzy_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an account for each failed address from resolved addresses at edit distance 1.

    The suggestion is the first candidate in lexicographic order. ``account_count`` above 1 means
    that the candidates have different accounts.
    """
    cache = read_stored(spark, data_dir, ADDRESS_CACHE)
    candidates = get_resolved_addresses(cache).withColumnRenamed(ADDRESS, "candidate")
    return (
        one_edit_join(get_failed_lookups(cache), ADDRESS, candidates, "candidate")
        .groupBy(ADDRESS)
        .agg(
            F.min("candidate").alias("matched_address"),
            min_by(ACCOUNT, "candidate").alias(ACCOUNT),
            count("*").alias("candidate_count"),
            count_distinct(ACCOUNT).alias("account_count"),
        )
    )


def account_format_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that are unvalidated only because of inconsistent account formatting.

    Accounts match as exact strings, but both sources sometimes pad them or drop leading zeros.
    Each request includes its ``clean_account`` and the time of that account's latest violation.
    """
    requests, cache, violations = read_state(spark, data_dir)
    addresses = with_last_violation(get_resolved_addresses(cache), violations).select(
        ADDRESS,
        col(ACCOUNT).alias("cached_account"),
        col("last_violation_at").alias("last_as_written"),
        clean_account(ACCOUNT).alias(ACCOUNT),
    )
    return (
        with_outcome(
            requests, addresses, violations.withColumn(ACCOUNT, clean_account(ACCOUNT))
        )
        .filter(col("is_validated") & ~has_later_violation("last_as_written"))
        .withColumnRenamed(ACCOUNT, "clean_account")
        .select(REQUEST_ID, "cached_account", "clean_account", "last_violation_at")
    )


def get_failed_lookups(cache: DataFrame) -> DataFrame:
    """Return the addresses whose lookup found no account."""
    return cache.filter(~has_account()).select(ADDRESS)


def look_up_cleaned_addresses(
    addresses: DataFrame, service: LookupService
) -> DataFrame:
    """Add ``clean_address`` and its lookup result, looking up each distinct value once."""
    cleaned = addresses.select(ADDRESS, clean_address(ADDRESS).alias("clean_address"))
    results = service.answers(
        cleaned.select(col("clean_address").alias(ADDRESS)).distinct()
    )
    results = results.withColumnRenamed(ADDRESS, "clean_address")
    return lookup_join(cleaned, results, "clean_address")
