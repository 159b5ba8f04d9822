"""Request sampling. Both samples hash the request id, so they are deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sha2,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from casework.functions.rules import has_account
from casework.operators.versions import top_n_per_group
from casework.plans.outcomes import request_month, with_outcome
from casework.schemas import REQUEST_ID
from casework.sources.warehouse import read_state

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def sampled_validation_rate(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the validation rate and its 95% margin of error from a random sample of requests."""
    requests, cache, violations = read_state(spark, data_dir)
    uniform_hash = xxhash64(lit(seed), REQUEST_ID) / 2.0**64 + 0.5
    estimate = col("pct_estimate")
    sample_size = col("sample_size")
    return (
        with_outcome(requests.filter(uniform_hash < fraction), cache, violations)
        .agg(
            count("*").alias("sample_size"),
            (avg(col("is_validated").cast("int")) * 100).alias("pct_estimate"),
        )
        .select(
            requests.agg(count("*")).scalar().alias("total_requests"),
            sample_size,
            estimate,
            (_Z_95 * sqrt(try_divide(estimate * (100 - estimate), sample_size))).alias(
                "pct_margin"
            ),
        )
    )


def audit_sample(spark: SparkSession, data_dir: str, *, draws: int = 20) -> DataFrame:
    """Draw a deterministic sample of requests for manual audit, stratified by month and outcome."""
    outcome = (
        when(~has_account(), "no_account")
        .when(col("is_validated"), "validated")
        .otherwise("not_validated")
    )
    strata = with_outcome(*read_state(spark, data_dir)).select(
        REQUEST_ID,
        request_month(),
        outcome.alias("outcome"),
        sha2(REQUEST_ID, 256).alias("lot"),
    )
    sample = top_n_per_group(
        strata, ["request_month", "outcome"], ["lot"], draws, "draw_no"
    )
    return sample.drop("lot")
