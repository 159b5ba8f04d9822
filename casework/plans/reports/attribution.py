"""Attribution analysis: whether requests lead to violations or merely precede them.

A property that is cited every month validates any request made about it. These jobs measure how
much of the validation rate exceeds that chance baseline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from casework.defaults import YEAR
from casework.functions.rules import percent, total
from casework.functions.times import DAY, add_microseconds, year_start
from casework.operators.ordered import running_max
from casework.operators.timeline import (
    count_violations_in_windows,
    days_after,
    days_before,
    aggregate_earlier_requests,
)
from casework.operators.versions import last_version
from casework.plans.outcomes import get_resolved_requests, request_month
from casework.schemas import (
    ACCOUNT,
    ARRIVAL,
    REQUEST_TIME,
    VIOLATION_FEED,
    VIOLATION_ID,
    VIOLATION_TIME,
)
from casework.sources.inputs import read_input
from casework.sources.warehouse import read_state


def validation_above_chance(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, days: int = 30
) -> DataFrame:
    """Compare violation rates in the ``days`` before and after a request, by month.

    A request cannot cause earlier violations, so their rate is the chance baseline, and
    ``pct_excess`` is the uplift from requests. Requests within ``days`` of either end of the year
    are excluded, since the stored violations fully cover only one of their two windows.
    """
    requests, cache, violations = read_state(spark, data_dir)
    request_time = col(REQUEST_TIME)
    window_micros = days * DAY
    start = add_microseconds(year_start(year), window_micros)
    end = add_microseconds(year_start(year + 1), -window_micros)
    eligible_requests = get_resolved_requests(
        requests.filter((request_time >= start) & (request_time < end)), cache
    )
    windows = {"preceded": days_before(days), "followed": days_after(days)}
    return (
        count_violations_in_windows(eligible_requests, violations, windows)
        .groupBy(request_month())
        .agg(
            count("*").alias("requests"),
            *(count_if(col(name) > 0).alias(name) for name in windows)
        )
        .withColumn(
            "pct_excess", percent(col("followed") - col("preceded"), "requests")
        )
    )


def violation_code_summary(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Count, per violation code, the violations recorded within ``days`` after a request.

    A low ``pct_prompted`` indicates a code that inspectors mostly enforce proactively. Loads do not
    store the code, so it is read from each violation's latest delivery and defaults to ``''``.
    """
    requests, cache, violations = read_state(spark, data_dir)
    latest = last_version(
        read_input(spark, data_dir, VIOLATION_FEED), [VIOLATION_ID], ARRIVAL
    )
    violation_counts = (
        violations.join(
            latest.select(VIOLATION_ID, "violationcode"), VIOLATION_ID, "left"
        )
        .fillna({"violationcode": ""})
        .groupBy(ACCOUNT, VIOLATION_TIME, "violationcode")
        .count()
    )
    last_request_agg = {"last_request_at": running_max(REQUEST_TIME)}
    is_prompted = col(VIOLATION_TIME) <= add_microseconds("last_request_at", days * DAY)
    return (
        aggregate_earlier_requests(
            violation_counts, get_resolved_requests(requests, cache), last_request_agg
        )
        .groupBy("violationcode")
        .agg(
            total("count").alias("violations"),
            total(when(is_prompted, col("count"))).alias("prompted"),
        )
        .withColumn("pct_prompted", percent("prompted", "violations"))
    )
