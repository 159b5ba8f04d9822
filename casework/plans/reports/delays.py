"""Statistics on the delay between a request and the first subsequent violation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    percentile_approx,
    product,
    when,
)

from casework.defaults import YEAR
from casework.functions.times import seconds_between, whole_days_between, year_start
from casework.operators.lineage import materialize_to_parquet
from casework.operators.ordered import with_row_index
from casework.operators.timeline import with_next_violation
from casework.plans.outcomes import get_resolved_requests, request_month
from casework.schemas import REQUEST_ID, REQUEST_TIME, VIOLATION_TIME
from casework.sources.warehouse import read_state

MONTHLY_PERCENTILES = (50, 90, 99)
OVERALL_PERCENTILES = (10, 25, 50, 75, 90, 99)


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's mean delay and exact nearest-rank percentiles, in seconds."""
    delays = with_row_index(
        _compute_delays(spark, data_dir), ["request_month", "delay"], "number"
    )
    # Look up each percentile by row index. Joining on month would make every join key a hot key.
    rank = ceil(col("validated") * col("share") / 100)
    percentile_indices = materialize_to_parquet(
        delays.groupBy("request_month")
        .agg(
            count("*").alias("validated"),
            avg("delay").alias("mean_seconds"),
            F.min("number").alias("number"),
        )
        .withColumn("share", explode(lit(list(MONTHLY_PERCENTILES))))
        .withColumn("number", col("number") + rank - 1)
    )

    def percentile_column(pct: int) -> Column:
        return F.max(when(col("share") == pct, col("delay"))).alias(f"p{pct}_seconds")

    return (
        percentile_indices.join(delays.select("number", "delay"), "number")
        .groupBy("request_month", "validated", "mean_seconds")
        .agg(*map(percentile_column, MONTHLY_PERCENTILES))
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate overall delay percentiles, with a rank error of ``1 / accuracy``."""
    quantiles = [pct / 100 for pct in OVERALL_PERCENTILES]
    estimates = _compute_delays(spark, data_dir).agg(
        count("*").alias("validated"),
        lit(list(OVERALL_PERCENTILES)).alias("percentile"),
        percentile_approx("delay", quantiles, accuracy).alias("delay_seconds"),
    )
    exploded = estimates.select(
        "validated", inline(arrays_zip("percentile", "delay_seconds"))
    )
    return exploded.select("percentile", "validated", "delay_seconds")


def time_to_violation_curve(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Estimate the cumulative validation rate by days since filing (Kaplan-Meier).

    Requests with no violation by year end are right-censored. They count as at risk only while
    observed, so the short follow-up of late requests does not bias the curve downward.
    """
    requests, cache, violations = read_state(spark, data_dir)
    year_end = year_start(year + 1)
    next_violations = with_next_violation(
        get_resolved_requests(requests.filter(col(REQUEST_TIME) < year_end), cache),
        violations.filter(col(VIOLATION_TIME) < year_end),
    )
    duration = whole_days_between(
        REQUEST_TIME, coalesce(VIOLATION_TIME, year_end)
    ).cast("int")
    daily_counts = next_violations.groupBy(duration.alias("day_no")).agg(
        count(VIOLATION_TIME).alias("events"),
        count_if(isnull(VIOLATION_TIME)).alias("censored"),
    )
    # These unpartitioned windows are safe: there is one row per day, regardless of request volume.
    at_risk = F.sum(col("events") + col("censored")).over(
        Window.orderBy(desc("day_no"))
    )
    survival = product(1 - col("events") / col("at_risk")).over(
        Window.orderBy("day_no")
    )
    return daily_counts.select(
        "day_no", at_risk.alias("at_risk"), "events", "censored"
    ).withColumn("pct_validated", 100 * (1 - survival))


def _compute_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validated request with its month and its delay in seconds."""
    requests, cache, violations = read_state(spark, data_dir)
    next_violations = with_next_violation(
        get_resolved_requests(requests, cache), violations
    ).dropna(subset=VIOLATION_TIME)
    delay = seconds_between(REQUEST_TIME, VIOLATION_TIME)
    return next_violations.select(REQUEST_ID, request_month(), delay.alias("delay"))
