"""Segment properties to distinguish problem properties from low-activity ones."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, log1p, var_pop

from casework.functions.rules import has_account, is_open
from casework.operators.lineage import eager_checkpoint
from casework.plans.outcomes import with_account
from casework.schemas import ACCOUNT
from casework.sources.warehouse import read_state

FEATURE_COLUMNS = ("requests", "open_requests", "violations")

_MAX_INITIALIZATIONS = 10
# Acceptable within-cluster sum of squares, as a fraction of the total sum of squares.
_COST_THRESHOLD = 0.4


def segment_accounts(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster properties by their request, open request and violation counts.

    Runs k-means on log-transformed counts, so that a few high-volume properties do not dominate.
    Segments are numbered from 0 in order of increasing activity.
    """
    requests, cache, violations = read_state(spark, data_dir)
    request_events = with_account(requests, cache).select(
        ACCOUNT, lit(1), is_open().cast("int"), lit(0)
    )
    violation_events = violations.filter(has_account()).select(
        ACCOUNT, lit(0), lit(0), lit(1)
    )
    events = request_events.union(violation_events).toDF(ACCOUNT, *FEATURE_COLUMNS)
    accounts = eager_checkpoint(
        events.groupBy(ACCOUNT).agg(*(F.sum(c).alias(c) for c in FEATURE_COLUMNS))
    )

    # Many properties have identical counts, so fit on distinct points weighted by frequency.
    points = eager_checkpoint(
        accounts.groupBy(*FEATURE_COLUMNS).count().orderBy(*FEATURE_COLUMNS)
    )
    segments = min(segments, points.count())
    if segments < 2:
        return accounts.withColumn("segment", lit(0))
    total_sum_of_squares = accounts.agg(
        count("*") * sum(var_pop(log1p(c)) for c in FEATURE_COLUMNS)
    ).first()[0]
    feature_vector = array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    model = _fit_kmeans(
        points.withColumn("features", feature_vector),
        segments,
        _COST_THRESHOLD * total_sum_of_squares,
    )

    cluster_activity = [
        (centroid.sum(), cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    ranks = lit([sorted(cluster_activity).index(entry) for entry in cluster_activity])
    predictions = model.transform(accounts.withColumn("features", feature_vector))
    return predictions.select(
        *accounts.columns, ranks[col("prediction")].alias("segment")
    )


def _fit_kmeans(points: DataFrame, segments: int, target_cost: float) -> KMeansModel:
    """Fit k-means with successive seeds and return the best model, stopping at ``target_cost``.

    A poor initialisation can leave a cluster empty or assign several clusters to a few outliers.
    """
    kmeans = KMeans(k=segments, weightCol="count", initSteps=segments - 1, maxIter=100)
    fits = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = kmeans.setSeed(seed).fit(points)
        cost = (
            model.summary.trainingCost if all(model.summary.clusterSizes) else math.inf
        )
        fits.append((cost, seed, model))
        if cost <= target_cost:
            break
    return min(fits)[-1]
