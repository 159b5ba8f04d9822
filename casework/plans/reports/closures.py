"""Request closure times, inferred from repeated deliveries.

The source has no closure timestamp. A request counts as closed at the first download with a closed
status, which can lag the actual closure by up to one download interval.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    min_by,
    when,
)

from casework.defaults import AGENCY, YEAR
from casework.functions.rules import is_closed
from casework.functions.times import DAY, add_microseconds, whole_days_between
from casework.operators.timeline import with_next_violation
from casework.plans.outcomes import with_account
from casework.schemas import (
    ACCOUNT,
    ADDRESS,
    ADDRESS_CACHE,
    ARRIVAL,
    CODE_VIOLATIONS,
    REQUEST_ID,
    REQUEST_TIME,
    VIOLATION_TIME,
)
from casework.sources.feeds import REQUESTS
from casework.sources.warehouse import read_stored

CLOSING_DAYS = (7, 30, 90)


def closure_times(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, agency: str = AGENCY
) -> DataFrame:
    """Summarize closed request counts and days to close by service type.

    The report's open rate uses each request's first status. This shows how fast that goes stale.
    """
    days_to_close = when(isnotnull("closed_at"), greatest(col("days"), lit(0)))
    return (
        _read_requests_with_closed_at(spark, data_dir, year, agency)
        .fillna({"service_name": ""})
        .withColumn("days", whole_days_between(REQUEST_TIME, "closed_at"))
        .groupBy("service_name")
        .agg(
            count("*").alias("requests"),
            count("closed_at").alias("closed"),
            *(
                count_if(days_to_close <= limit).alias(f"within_{limit}d")
                for limit in CLOSING_DAYS
            ),
            avg(days_to_close).alias("mean_days"),
        )
    )


def premature_closures(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    agency: str = AGENCY,
    days: int = 30,
) -> DataFrame:
    """List requests whose first subsequent violation was recorded within ``days`` after closure.

    These are the complaints that may have been dismissed too early.
    """
    closed_requests = _read_requests_with_closed_at(
        spark, data_dir, year, agency
    ).dropna(subset="closed_at")
    closed_requests = with_account(
        closed_requests, read_stored(spark, data_dir, ADDRESS_CACHE)
    )
    next_violations = with_next_violation(
        closed_requests.select(REQUEST_ID, ACCOUNT, REQUEST_TIME, "closed_at"),
        read_stored(spark, data_dir, CODE_VIOLATIONS),
    )
    violation_time = col(VIOLATION_TIME)
    window_end = add_microseconds("closed_at", days * DAY)
    return next_violations.filter(
        (violation_time > col("closed_at")) & (violation_time <= window_end)
    )


def _read_requests_with_closed_at(
    spark: SparkSession, data_dir: str, year: int, agency: str
) -> DataFrame:
    """Read the first version of each request, with ``closed_at`` (null if it never closed)."""
    first_version_cols = ADDRESS, REQUEST_TIME, "service_name"
    return (
        REQUESTS.read(spark, data_dir)
        .filter(REQUESTS.qualifies(year, agency))
        .groupBy(REQUEST_ID)
        .agg(
            *(min_by(name, ARRIVAL).alias(name) for name in first_version_cols),
            F.min(when(is_closed(), col("fetched_at"))).alias("closed_at"),
        )
    )
