"""Train, save and apply logistic regression models with Spark ML."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, exp, lit

from casework.operators.lineage import eager_checkpoint
from casework.sources.warehouse import Warehouse


def train(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression model to a boolean label.

    Features are flags and small counts, so most examples are duplicates. Aggregating them into
    weighted rows keeps each iteration cheap regardless of input size. One pseudo-example of weight
    0.5 per class is added as a prior, so a model can be fitted even if one class is absent.
    """
    feature_array = array(*(feature.cast("double") for feature in features))
    weighted_examples = examples.groupBy(
        feature_array.alias("features"), label.cast("double").alias("label")
    ).count()
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)), "id", lit(0.5)
    )
    training_df = eager_checkpoint(weighted_examples.union(prior)).withColumn(
        "features", array_to_vector("features")
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        training_df
    )


def with_probability(
    df: DataFrame, features: Sequence[Column], model: LogisticRegressionModel
) -> DataFrame:
    """Add the positive-class ``probability``, computed with native column expressions."""
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    log_odds = model.intercept + sum(
        weight * feature.cast("double") for weight, feature in terms
    )
    return df.withColumn("probability", 1 / (1 + exp(-log_odds)))


def save(
    warehouse: Warehouse, name: str, model: LogisticRegressionModel, **tables: DataFrame
) -> None:
    """Save a new model version, along with any tables needed to build its features."""
    versions = warehouse.models(name)
    version_dir = versions.next("trained")
    model.save(f"{version_dir}/classifier")
    for table_name, df in tables.items():
        df.write.parquet(f"{version_dir}/{table_name}")
    versions.finish(version_dir)


def is_trained(warehouse: Warehouse, name: str) -> bool:
    """Return whether any version of the model has been saved."""
    return bool(warehouse.models(name).finished())


def load(warehouse: Warehouse, name: str) -> tuple[LogisticRegressionModel, str]:
    """Return the latest saved version of a model and the directory containing its tables."""
    version_dirs = warehouse.models(name).finished()
    if not version_dirs:
        raise FileNotFoundError(f"{warehouse.root} holds no trained {name} model")
    return (
        LogisticRegressionModel.load(f"{version_dirs[-1]}/classifier"),
        version_dirs[-1],
    )
