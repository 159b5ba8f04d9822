"""Sessionise repeated requests for a property into episodes, so each problem is counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, sequence

from casework.functions.times import DAY, time_bucket_index, add_microseconds
from casework.operators.joins import lookup_join
from casework.operators.lineage import eager_checkpoint
from casework.plans.outcomes import get_resolved_requests
from casework.schemas import ACCOUNT, REQUEST_TIME, VIOLATION_TIME
from casework.sources.warehouse import read_state


def repeat_request_episodes(
    spark: SparkSession, data_dir: str, *, gap_days: int = 30
) -> DataFrame:
    """Group each property's requests into episodes separated by gaps longer than ``gap_days``.

    ``violations`` counts the violations after an episode's start and at most ``gap_days`` after its
    end, so no violation is counted in two episodes.
    """
    requests, cache, violations = read_state(spark, data_dir)
    gap_micros = gap_days * DAY
    episodes = eager_checkpoint(
        _sessionize_requests(
            get_resolved_requests(requests.dropna(subset=REQUEST_TIME), cache),
            gap_micros,
        )
    )

    # Bucketed range join: an account's match windows are at least one time bucket long and never
    # overlap, so each violation joins to at most two episodes in its bucket.
    window_end = add_microseconds("ended_at", gap_micros)
    buckets = sequence(
        time_bucket_index("started_at", gap_micros),
        time_bucket_index(window_end, gap_micros),
    )
    matched = lookup_join(
        violations.withColumn("period", time_bucket_index(VIOLATION_TIME, gap_micros)),
        episodes.withColumn("period", explode(buckets)),
        ACCOUNT,
        "period",
        how="inner",
    ).filter(
        (col(VIOLATION_TIME) > col("started_at")) & (col(VIOLATION_TIME) <= window_end)
    )
    counts = matched.groupBy(ACCOUNT, "started_at").agg(count("*").alias("violations"))
    return episodes.join(counts, [ACCOUNT, "started_at"], "left").fillna(
        {"violations": 0}
    )


def _sessionize_requests(requests: DataFrame, gap_micros: int) -> DataFrame:
    """Sessionise the requests of each account.

    Requests in the same time bucket of width ``gap_micros`` always belong to the same episode.
    Pre-aggregating to one row per bucket keeps window partitions small even for skewed accounts.
    """
    account_window = Window.partitionBy(ACCOUNT).orderBy("first")
    is_new_episode = col("first") > add_microseconds(
        lag("last").over(account_window), gap_micros
    )
    return (
        requests.groupBy(ACCOUNT, time_bucket_index(REQUEST_TIME, gap_micros))
        .agg(
            F.min(REQUEST_TIME).alias("first"),
            F.max(REQUEST_TIME).alias("last"),
            count("*").alias("requests"),
        )
        .withColumn("episode", count_if(is_new_episode).over(account_window))
        .groupBy(ACCOUNT, "episode")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("requests").alias("requests"),
        )
        .drop("episode")
    )
