"""Request outcomes: the resolved account, and whether the request is validated or still open.

A request is *validated* when a violation is recorded on its account strictly after it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from casework.functions.rules import has_account, is_open, percent
from casework.functions.times import utc_month
from casework.operators.joins import lookup_join
from casework.operators.timeline import with_last_violation
from casework.schemas import ACCOUNT, ADDRESS, REQUEST_ID, REQUEST_TIME


def get_resolved_addresses(cache: DataFrame) -> DataFrame:
    """Return the cached addresses that have an account, without the audit timestamps."""
    return cache.filter(has_account()).drop("created_at", "updated_at")


def with_account(
    requests: DataFrame, cache: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join requests to accounts on exact address. ``how="left"`` keeps unmatched requests."""
    return lookup_join(requests, get_resolved_addresses(cache), ADDRESS, how=how)


def get_resolved_requests(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return requests that have an account, with only the id, account and time used in matching."""
    return with_account(requests, cache).select(REQUEST_ID, ACCOUNT, REQUEST_TIME)


def with_outcome(
    requests: DataFrame, cache: DataFrame, violations: DataFrame
) -> DataFrame:
    """Add the nullable account, ``last_violation_at`` and ``is_validated`` to every request.

    Violations are joined to addresses first, so the much larger requests table is joined only once.
    """
    addresses = with_last_violation(get_resolved_addresses(cache), violations)
    return lookup_join(requests, addresses, ADDRESS).withColumn(
        "is_validated", has_later_violation()
    )


def has_later_violation(last_violation_col: str = "last_violation_at") -> Column:
    """Return whether a request precedes the latest violation on its account. Never null."""
    return coalesce(col(last_violation_col) > col(REQUEST_TIME), lit(False))


def request_month() -> Column:
    """Return the UTC month in which a request was made, or ``unknown``."""
    return utc_month(REQUEST_TIME).alias("request_month")


def summary_count_columns() -> list[Column]:
    """Return aggregate expressions for the total, validated and open request counts."""
    return [
        count("*").alias("total_requests"),
        count_if("is_validated").alias("requests_with_violations"),
        count_if(is_open()).alias("open_requests"),
    ]


def with_summary_rates(counts: DataFrame) -> DataFrame:
    """Add the validated and open percentages. The denominator is all requests, resolved or not."""
    return counts.withColumns(
        {
            "pct_with_violations": percent(
                "requests_with_violations", "total_requests"
            ),
            "pct_open": percent("open_requests", "total_requests"),
        }
    )


def summarize_outcomes(outcomes: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the summary metrics per group, or as one row if no grouping columns are given."""
    return with_summary_rates(
        outcomes.groupBy(*group_cols).agg(*summary_count_columns())
    )
