"""Score document quality with regularised quadratic discriminant analysis (Friedman, JASA 1989).

Each class is a Gaussian over log- and logit-transformed features of the whole text. Spark
aggregates the moments of all labelled rows, so only two small matrices per class are ever held on
one node.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from casework.llm.tasks import (
    Batches,
    map_batches,
    prepare_workers,
    find_run_bounds,
    text_slices,
)
from casework.llm.words import as_bytes, split_words

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
    "\"'()-/:;",
    "\n",
)
NUM_FEATURES = len(_BYTE_CLASSES) + 8


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, inverse Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.inverse_factor)).sum()
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one Gaussian for poor documents and one for good documents."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature vector."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is good; 0 if null or without words."""
        prepare_workers(SparkSession.active())

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = extract_features(texts)
            return pa.array(
                np.where(_has_words(features), self.probability(features), 0.0)
            )

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, ridge: float = 0.1
) -> QualityModel:
    """Fit the model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``quality``).

    Each class's covariance is shrunk towards the pooled covariance by ``pooling``, and then towards
    the overall variances by ``ridge``. Null ids, texts without words and labels other than 0 and 1
    are ignored. Labels are deduplicated by ``doc_id``, and conflicts resolve to 0. If either class
    has no examples, every text with words scores the smoothed fraction of good examples, which is
    0.5 when there are no examples at all.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        features = pa.FixedSizeListArray.from_arrays(
            extract_features(texts).ravel(), NUM_FEATURES
        )
        return features.cast(pa.list_(pa.float64()))

    valid_labels_df = labels.filter(col("quality").isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    # Extract features before the join to avoid shuffling the text.
    features_df = docs.select("doc_id", text_statistics("text").alias("point"))
    return _fit_discriminant(
        _compute_moments(features_df.join(doc_labels_df, "doc_id")), pooling, ridge
    )


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix of transformed features with one row per text."""
    parts = [_extract_slice_features(texts[part]) for part in text_slices(texts)]
    return np.vstack([np.empty((0, NUM_FEATURES)), *parts])


def _extract_slice_features(texts: pa.Array) -> np.ndarray:
    contents = as_bytes(texts)
    histogram = np.array(
        [np.bincount(np.frombuffer(c, np.uint8), minlength=256) for c in contents]
    )
    num_bytes = histogram.sum(axis=1)
    byte_freqs = histogram / np.maximum(num_bytes, 1)[:, None]
    lines = [list(filter(None, content.split(b"\n"))) for content in contents]

    def sum_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, minlength=len(texts))

    words = split_words(pc.ascii_lower(texts))
    text_indices = words.owners
    num_words = words.counts
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    run_bounds = find_run_bounds(np.sort(text_indices << 32 | words.codes))
    max_word_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freqs, text_indices[run_bounds[:-1]], np.diff(run_bounds))

    # Key each bigram by both word codes, and sort within each text so bigrams stay grouped by text.
    bigrams = words.codes[:-1].astype(np.int64) << 32 | words.codes[1:]
    is_same_text = text_indices[:-1] == text_indices[1:]
    bigrams = bigrams[is_same_text]
    bigram_text_indices = text_indices[1:][is_same_text]
    for text_bigrams in np.split(bigrams, find_run_bounds(bigram_text_indices)[1:-1]):
        text_bigrams.sort()
    distinct_bigrams = sum_per_text(
        bigram_text_indices[find_run_bounds(bigram_text_indices, bigrams)[:-1]]
    )

    return np.column_stack(
        [
            np.log1p(num_words),
            np.log1p(
                sum_per_text(text_indices, word_lengths) / np.maximum(num_words, 1)
            ),
            _logit(sum_per_text(text_indices, word_lengths <= 3), num_words),
            _logit(sum_per_text(text_indices[run_bounds[:-1]]), num_words),
            _logit(max_word_freqs, num_words),
            _logit(distinct_bigrams, sum_per_text(bigram_text_indices)),
            _logit(
                np.array([len(set(x)) for x in lines]), np.array(list(map(len, lines)))
            ),
            -(byte_freqs * np.log2(np.where(histogram, byte_freqs, 1))).sum(axis=1),
            *(
                _logit(histogram[:, list(chars.encode())].sum(axis=1), num_bytes)
                for chars in _BYTE_CLASSES
            ),
        ]
    )


def _logit(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return log odds, smoothed so that ratios within 0.01 of 0 or 1 are close to that extreme."""
    ratio = count / np.maximum(total, 1)
    return np.log((ratio + 0.01) / (1.01 - ratio))


def _has_words(features: np.ndarray) -> np.ndarray:
    return features[:, 0] > 0


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per class, giving count, sums and cross products."""
    shape = (2, NUM_FEATURES + 1, NUM_FEATURES + 1)

    def sum_moments(batches: Batches) -> Batches:
        sums = np.zeros(shape)
        for batch in batches:
            features = batch["point"].flatten().to_numpy().reshape(-1, NUM_FEATURES)
            augmented = np.column_stack([np.ones(len(features)), features])
            for label in (0, 1):
                class_rows = augmented[
                    _has_words(features) & (batch["quality"].to_numpy() == label)
                ]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partials_df = map_batches(
        examples.select("quality", "point"), sum_moments, "cell long, part double"
    )
    moments = np.zeros(shape)
    for cell, total in partials_df.groupBy("cell").sum("part").collect():
        moments.flat[cell] = total
    return moments


def _fit_discriminant(
    moments: np.ndarray, pooling: float, ridge: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        zero_mean = np.zeros(NUM_FEATURES)
        identity = np.eye(NUM_FEATURES)
        return QualityModel(
            *(Gaussian(zero_mean, identity, prior) for prior in log_priors)
        )

    def covariance(sums: np.ndarray) -> np.ndarray:
        scaled = sums / sums[0, 0]
        return scaled[1:, 1:] - np.outer(scaled[0, 1:], scaled[0, 1:])

    pooled_cov = np.average(
        [covariance(sums) for sums in moments], axis=0, weights=counts
    )
    # The variance floor stops a feature that was constant in training from dominating predictions.
    variances = np.diag(np.maximum(np.diag(covariance(moments.sum(axis=0))), 0.01))
    gaussians = []
    for sums, log_prior in zip(moments, log_priors, strict=True):
        shrunk_cov = (1 - pooling) * covariance(sums) + pooling * pooled_cov
        factor = np.linalg.cholesky((1 - ridge) * shrunk_cov + ridge * variances)
        gaussians.append(
            Gaussian(sums[0, 1:] / sums[0, 0], np.linalg.inv(factor), log_prior)
        )
    return QualityModel(*gaussians)
