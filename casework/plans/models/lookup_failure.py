"""Predict lookup failures from address text, before calling the lookup service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    explode_outer,
    lit,
    regexp_extract_all,
    upper,
    zeroifnull,
)

from casework.functions.addresses import STREET_TYPES
from casework.functions.rules import has_account
from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet
from casework.plans.addresses.cache import pending_addresses
from casework.plans.models import classifier
from casework.schemas import ACCOUNT, ADDRESS, ADDRESS_CACHE
from casework.sources.lookups import get_latest_lookup_results, read_responses
from casework.sources.warehouse import Warehouse, read_stored

MODEL_NAME = "lookup_failure"

# Address formatting issues, each used as a binary feature.
FEATURE_PATTERNS = {
    "no leading digit": r"\A(?![0-9])",
    "no house number": r"\A\s*+(?![0-9])",
    "lower case": r"[a-z]",
    "full stop": r"\.",
    "other punctuation": r"[,;?%*+]",
    "odd white space": r"\A\s|\s\z|\s\s|[\t\u00A0]",
    "outside ASCII": r"[^\x00-\x7F\u00A0]",
    "street type spelled out": rf"(?i)\b(?:{'|'.join(STREET_TYPES)})\b",
    "unit": r"(?i)#|\b(?:APT|UNIT|FLOOR)\b",
    "range or fraction": r"\d[-/]\d",
    "free text": r"(?s)\A.{60}",
}


def predict_lookup_failure(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a lookup failure classifier on the cache and score the uncached addresses.

    Features capture formatting issues and words that are rare among the other cached addresses,
    which are usually typos. Returns each uncached address that has a response, with its predicted
    ``probability`` and actual ``failed`` label. The model is saved for
    ``screen_pending_addresses``.
    """
    cache = read_stored(spark, data_dir, ADDRESS_CACHE).select(ADDRESS, ACCOUNT)
    vocabulary = materialize_to_parquet(
        cache.select(explode(_extract_words()).alias("word")).groupBy("word").count()
    )
    # Train on leave-one-out counts, since addresses scored later do not contribute to the counts.
    examples = _with_min_word_frequency(
        cache, vocabulary.withColumn("count", col("count") - 1)
    )
    model = classifier.train(examples, _build_features(), ~has_account())
    classifier.save(
        Warehouse(spark, output_dir), MODEL_NAME, model, vocabulary=vocabulary
    )

    holdout = get_latest_lookup_results(read_responses(spark, data_dir)).join(
        cache, ADDRESS, "left_anti"
    )
    scored = classifier.with_probability(
        _with_min_word_frequency(holdout, vocabulary), _build_features(), model
    )
    return scored.select(ADDRESS, "probability", (~has_account()).alias("failed"))


def screen_pending_addresses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score pending addresses with the saved model, so likely failures can be cleaned first.

    Trains a model if the output directory does not contain one.
    """
    warehouse = Warehouse(spark, output_dir)
    if not classifier.is_trained(warehouse, MODEL_NAME):
        predict_lookup_failure(spark, data_dir, output_dir=warehouse.root)
    model, version_dir = classifier.load(warehouse, MODEL_NAME)
    vocabulary = spark.read.parquet(f"{version_dir}/vocabulary")
    addresses = _with_min_word_frequency(pending_addresses(spark, data_dir), vocabulary)
    return classifier.with_probability(addresses, _build_features(), model).select(
        ADDRESS, "probability"
    )


def _extract_words() -> Column:
    return array_distinct(regexp_extract_all(upper(ADDRESS), lit(r"\p{L}{4,}"), 0))


def _with_min_word_frequency(addresses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``rarest``: the minimum vocabulary count of an address's words, or 0 if it has none."""
    words = addresses.withColumn("word", explode_outer(_extract_words()))
    words_by_address = lookup_join(words, vocabulary, "word").groupBy(
        *addresses.columns
    )
    return words_by_address.agg(F.min(zeroifnull("count")).alias("rarest"))


def _build_features() -> list[Column]:
    pattern_flags = [
        col(ADDRESS).rlike(pattern) for pattern in FEATURE_PATTERNS.values()
    ]
    return [*pattern_flags, col("rarest") == 0, col("rarest") < 3]
