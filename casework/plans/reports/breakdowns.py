"""Summary metrics broken down by time, agency, service type, location and outcome."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping_id,
    isnull,
    lit,
    sequence,
    when,
)

from casework.defaults import YEAR
from casework.functions.rules import has_account, is_open, percent, total
from casework.functions.times import utc_date, whole_days_between, year_start
from casework.operators.joins import lookup_join
from casework.operators.timeline import with_last_violation
from casework.operators.versions import first_version, last_version
from casework.plans.outcomes import (
    summary_count_columns,
    has_later_violation,
    request_month,
    summarize_outcomes,
    with_account,
    with_summary_rates,
    with_outcome,
)
from casework.schemas import (
    ACCOUNT,
    ADDRESS,
    ARRIVAL,
    REQUEST_FEED,
    REQUEST_ID,
    REQUEST_TIME,
    VIOLATION_TIME,
)
from casework.sources.feeds import REQUESTS, VIOLATIONS, Feed
from casework.sources.inputs import read_input
from casework.sources.lookups import get_latest_lookup_results, read_responses
from casework.sources.warehouse import read_state


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics by request month."""
    return summarize_outcomes(
        with_outcome(*read_state(spark, data_dir)), request_month()
    )


def agency_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics for every agency and year in the feeds.

    Each row matches a clean run for that agency and year, so an id delivered under several agencies
    or years counts in each, and only violations from the same year validate a request.
    """

    def read_first_versions_per_year(feed: Feed, *group_cols: str) -> DataFrame:
        df = feed.read(spark, data_dir).filter(feed.qualifies())
        df = df.withColumn("report_year", F.year(utc_date(feed.time)))
        return first_version(df, [feed.id, "report_year", *group_cols], ARRIVAL)

    requests = read_first_versions_per_year(REQUESTS, REQUESTS.agency).dropna(
        subset=REQUESTS.agency
    )
    requests = with_account(
        requests, get_latest_lookup_results(read_responses(spark, data_dir)), how="left"
    )
    outcomes = with_last_violation(
        requests, read_first_versions_per_year(VIOLATIONS), [ACCOUNT, "report_year"]
    )
    outcomes = outcomes.withColumn("is_validated", has_later_violation())
    return summarize_outcomes(outcomes, REQUESTS.agency, "report_year")


def service_zip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics by service type and ZIP code, with subtotals and a grand total.

    Loads store neither column, so both come from each request's latest delivery. ``level``
    identifies a row's grouping set: both, service, zip or total.
    """
    group_cols = ["service_name", "zipcode"]
    latest = last_version(
        read_input(spark, data_dir, REQUEST_FEED), [REQUEST_ID], ARRIVAL
    )
    base_counts = (
        with_outcome(*read_state(spark, data_dir))
        .join(latest.select(REQUEST_ID, *group_cols), REQUEST_ID, "left")
        .fillna("", group_cols)
        .groupBy(*group_cols)
        .agg(*summary_count_columns())
    )
    count_cols = [name for name in base_counts.columns if name not in group_cols]
    level = lit(["both", "service", "zip", "total"])[grouping_id().cast("int")]
    cube_counts = base_counts.cube(*group_cols).agg(
        level.alias("level"), *(F.sum(c).alias(c) for c in count_cols)
    )
    return with_summary_rates(
        cube_counts.select("level", *group_cols, *count_cols).fillna("", group_cols)
    )


def rolling_daily_rates(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute request counts and the rolling 28-day validation rate for every day of the year."""
    first_day = date(year, 1, 1)
    last_day = date(year, 12, 31)
    lookback_days = 27
    daily_counts = (
        with_outcome(*read_state(spark, data_dir))
        .groupBy(utc_date(REQUEST_TIME).alias("day"))
        .agg(count("*").alias("requests"), count_if("is_validated").alias("validated"))
        .filter(col("day").between(first_day - timedelta(lookback_days), last_day))
    )
    # Explode each day's counts into every trailing window that contains that day.
    window_ends = sequence("day", date_add("day", lookback_days))
    exploded_counts = daily_counts.withColumn("request_date", explode(window_ends))
    date_spine = spark.tvf.explode(sequence(lit(first_day), lit(last_day))).toDF(
        "request_date"
    )
    is_window_end = col("day") == col("request_date")
    measures = ("requests", "validated")
    return (
        exploded_counts.filter(F.year("request_date") == year)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("request_date")
        .agg(
            *(total(when(is_window_end, col(name))).alias(name) for name in measures),
            *(total(name).alias(f"{name}_28d") for name in measures),
        )
        .withColumn("pct_validated_28d", percent("validated_28d", "requests_28d"))
    )


def open_backlog_aging(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Bucket open requests by age at year end, and count how many are validated."""
    age = col("age")
    age_band = (
        when(age >= 180, "180+")
        .when(age >= 90, "90-179")
        .when(age >= 30, "30-89")
        .when(age >= 0, "0-29")
        .otherwise("unknown")
    )
    return (
        with_outcome(*read_state(spark, data_dir))
        .filter(is_open())
        .withColumn("age", whole_days_between(REQUEST_TIME, year_start(year + 1)))
        .groupBy(age_band.alias("age_band"))
        .agg(
            count("*").alias("open_requests"),
            count(ACCOUNT).alias("with_account"),
            count_if("is_validated").alias("validated"),
        )
    )


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by the first funnel stage they fail, to explain why they are not validated."""
    requests, cache, violations = read_state(spark, data_dir)
    cited_accounts = (
        violations.filter(has_account())
        .groupBy(ACCOUNT)
        .agg(F.max(VIOLATION_TIME).alias("last_violation_at"), lit(True).alias("cited"))
    )
    addresses = lookup_join(
        cache.withColumn("looked_up", lit(True)), cited_accounts, ACCOUNT
    )
    stages = {
        "no_address": isnull(ADDRESS),
        "not_looked_up": isnull("looked_up"),
        "lookup_failed": ~has_account(),
        "no_time": isnull(REQUEST_TIME),
        "no_violations": isnull("cited"),
        "none_later": ~has_later_violation(),
        "validated": lit(True),
    }
    outcome = coalesce(*(when(condition, name) for name, condition in stages.items()))
    return (
        lookup_join(requests, addresses, ADDRESS)
        .select(outcome.alias("outcome"))
        .agg(
            count("*").alias("total"),
            *(count_if(col("outcome") == name).alias(name) for name in stages),
        )
        .unpivot("total", list(stages), "outcome", "request_count")
        .select(
            "outcome", "request_count", percent("request_count", "total").alias("pct")
        )
    )
