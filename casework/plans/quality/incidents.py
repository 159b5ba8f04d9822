"""Detect anomalous periods in a source, such as outages and volume spikes, for data review."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    session_window,
    sqrt,
    unix_date,
    zeroifnull,
)

from casework.defaults import AGENCY, YEAR
from casework.functions.times import utc_date, utc_hour
from casework.schemas import REQUEST_TIME
from casework.sources.feeds import REQUESTS
from casework.sources.lookups import read_responses, with_lookup_result


def lookup_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    error_share: float = 0.25,
    min_errors: int = 3,
) -> DataFrame:
    """Detect address service outages, to identify which cached failures are worth retrying.

    An outage is a run of consecutive clock hours, each with an error rate of at least
    ``error_share`` and at least ``min_errors`` errors.
    """
    errors = col("errors")
    outage_hours = (
        with_lookup_result(read_responses(spark, data_dir))
        .groupBy(utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if(col("lookup_status") == "error").alias("errors"),
        )
        .filter((errors >= min_errors) & (errors >= error_share * col("calls")))
    )
    return (
        outage_hours.groupBy(session_window("hour_start", "1 hour").alias("outage"))
        .agg(F.sum("calls").alias("calls"), F.sum("errors").alias("errors"))
        .select("outage.start", "outage.end", "calls", "errors")
        .toDF("started_at", "ended_at", "calls", "errors")
    )


def request_surges(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    agency: str = AGENCY,
    weeks: int = 4,
    min_score: float = 4.0,
) -> DataFrame:
    """Detect days on which a ZIP code's request volume spiked, for example after a storm.

    ``usual`` is the baseline: the ZIP code's mean for that weekday over the previous ``weeks``
    weeks, so the year's first weeks are excluded. ``score`` is an approximate Poisson z-score.
    """
    requests = REQUESTS.first_versions(REQUESTS.read(spark, data_dir), year, agency)
    daily_counts = (
        requests.fillna({"zipcode": ""})
        .groupBy("zipcode", utc_date(REQUEST_TIME).alias("request_date"))
        .agg(count("*").alias("requests"))
    )
    # Each (ZIP code, weekday) partition has at most 53 rows here, regardless of request volume.
    day = unix_date("request_date")
    baseline_window = (
        Window.partitionBy("zipcode", day % 7).orderBy(day).rangeBetween(-7 * weeks, -1)
    )
    baseline = col("usual")
    return (
        daily_counts.withColumn(
            "usual", zeroifnull(F.sum("requests").over(baseline_window)) / weeks
        )
        .withColumn("score", (col("requests") - baseline) / sqrt(baseline + 1))
        .filter(col("request_date") >= date(year, 1, 1) + timedelta(weeks=weeks))
        .filter(col("score") >= min_score)
    )
