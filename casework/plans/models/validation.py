"""Predict which requests will be followed by a violation, to help prioritize inspections."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from casework.defaults import YEAR
from casework.functions.rules import is_open
from casework.functions.times import as_utc, instant
from casework.operators.lineage import eager_checkpoint
from casework.operators.timeline import (
    count_violations_in_windows,
    days_after,
    days_before,
)
from casework.plans.models import classifier
from casework.plans.outcomes import get_resolved_requests
from casework.schemas import ACCOUNT, REQUEST_ID, REQUEST_TIME
from casework.sources.warehouse import Warehouse, read_state

MODEL_NAME = "validation"
HORIZON_DAYS = 30

# The model's only features: the property's violation history before the request was made.
HISTORY_WINDOWS = {
    "violations_90d": days_before(90),
    "cases_90d": days_before(90, cases=True),
    "cases_365d": days_before(365, cases=True),
}


def predict_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_before: datetime = datetime(2025, 9, 1),
    score_from: datetime = datetime(2025, 10, 1),
    score_before: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Train a model to predict a violation within 30 days of a request, and score a later period.

    Returns the scoring period's requests with their predicted ``probability`` and true ``label``.
    The model is saved for ``rank_open_requests``.
    """
    if as_utc(train_before) + timedelta(HORIZON_DAYS) > as_utc(score_from):
        raise ValueError(
            "the training labels would be drawn from the period that is scored"
        )
    requests, cache, violations = read_state(spark, data_dir)
    request_time = col(REQUEST_TIME)
    is_training = request_time < instant(train_before)
    is_scoring = (request_time >= instant(score_from)) & (
        request_time < instant(score_before)
    )
    resolved_requests = get_resolved_requests(
        requests.filter(is_training | is_scoring), cache
    )
    windows = {**HISTORY_WINDOWS, "followers": days_after(HORIZON_DAYS)}
    examples = eager_checkpoint(
        count_violations_in_windows(resolved_requests, violations, windows).withColumn(
            "label", col("followers") > 0
        )
    )

    model = classifier.train(
        examples.filter(is_training), _feature_columns(), col("label")
    )
    classifier.save(Warehouse(spark, output_dir), MODEL_NAME, model)
    scored = classifier.with_probability(
        examples.filter(is_scoring), _feature_columns(), model
    )
    return scored.select(REQUEST_ID, "probability", "label")


def rank_open_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = datetime(YEAR + 1, 1, 1),
) -> DataFrame:
    """Score open requests with the saved model to prioritize inspections.

    Each request made by ``as_of`` gets the probability of a violation in the 30 days after
    ``as_of``, based on its property's history up to that time. If the output directory has no
    saved model, one is trained first.
    """
    warehouse = Warehouse(spark, output_dir)
    if not classifier.is_trained(warehouse, MODEL_NAME):
        predict_validation(spark, data_dir, output_dir=warehouse.root)
    model, _ = classifier.load(warehouse, MODEL_NAME)
    requests, cache, violations = read_state(spark, data_dir)
    open_requests = get_resolved_requests(
        requests.filter(is_open() & (col(REQUEST_TIME) <= instant(as_of))), cache
    )
    requests_as_of = open_requests.withColumns(
        {"made_at": col(REQUEST_TIME), REQUEST_TIME: instant(as_of)}
    )
    scored = classifier.with_probability(
        count_violations_in_windows(requests_as_of, violations, HISTORY_WINDOWS),
        _feature_columns(),
        model,
    )
    return scored.select(
        REQUEST_ID, ACCOUNT, col("made_at").alias(REQUEST_TIME), "probability"
    )


def _feature_columns() -> list[Column]:
    return [log1p(name) for name in HISTORY_WINDOWS]
