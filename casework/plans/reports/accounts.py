"""Per-property metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, isnotnull

from casework.functions.rules import has_account, is_open
from casework.operators.versions import top_n_per_group
from casework.plans.outcomes import request_month, with_outcome
from casework.schemas import ACCOUNT, ADDRESS, REQUEST_TIME, VIOLATION_TIME
from casework.sources.warehouse import read_state


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requests and violations of every property that has either."""
    state = read_state(spark, data_dir)
    request_stats = (
        with_outcome(*state)
        .filter(has_account())
        .groupBy(ACCOUNT)
        .agg(
            count("*").alias("requests"),
            count_if(is_open()).alias("open_requests"),
            count_if("is_validated").alias("validated"),
            count_distinct(ADDRESS).alias("addresses"),
            F.min(REQUEST_TIME).alias("first_request_at"),
        )
    )
    violation_stats = (
        state.violations.filter(has_account())
        .groupBy(ACCOUNT)
        .agg(
            count("*").alias("violations"),
            count_distinct(VIOLATION_TIME).alias("cases"),
            F.max(VIOLATION_TIME).alias("last_violation_at"),
        )
    )
    count_cols = [
        "requests",
        "open_requests",
        "validated",
        "addresses",
        "violations",
        "cases",
    ]
    profiles = request_stats.join(violation_stats, ACCOUNT, "full").fillna(
        0, count_cols
    )
    return profiles.select(
        ACCOUNT, *count_cols, "first_request_at", "last_violation_at"
    )


def top_accounts_by_month(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each month's top properties, ranked by validated requests, then total requests."""
    totals = (
        with_outcome(*read_state(spark, data_dir))
        .filter(isnotnull("last_violation_at"))
        .groupBy(request_month(), ACCOUNT)
        .agg(count_if("is_validated").alias("validated"), count("*").alias("requests"))
        .filter(col("validated") > 0)
    )
    order_cols = [desc("validated"), desc("requests"), ACCOUNT]
    ranked = top_n_per_group(totals, ["request_month"], order_cols, places, "place")
    return ranked.select("request_month", "place", ACCOUNT, "validated", "requests")
