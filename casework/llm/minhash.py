"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit minwise hashing", WWW 2010).

Documents are bucketed by LSH bands of their full MinHash values. Only the low bits of each value
are stored, packed into a compact signature, and similarity within a bucket is estimated by counting
mismatches. Candidate pairs are grouped into clusters, and only those documents' texts are shuffled
to verify the pairs on full shingle sets. Exact duplicates are collapsed before bucketing.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit
from xxhash import xxh3_128_digest

from casework.llm.grouped_links import Test, find_spanning_edges
from casework.llm.rows import deduplicate_by_key
from casework.llm.tasks import (
    Batches,
    map_batches,
    matrix_from_binary,
    matrix_to_binary,
    find_run_bounds,
    split_batches,
)
from casework.llm.words import combine_hashes, split_words
from casework.operators.components import connected_components
from casework.operators.joins import KeySet, lookup_join
from casework.operators.lineage import materialize_to_parquet
from casework.operators.versions import first_version

_SKETCH_SCHEMA = (
    "node long, n_shingles long, digest binary, signature binary, bands array<long>"
)
_MIN_BANDS = 16
# During verification, a document uses one unit of tile capacity per this many shingles, rounded up.
_SHINGLES_PER_LOAD_UNIT = 1_000


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    The number of bands and the estimate cutoff are derived from ``miss_rate``, the false negative
    rate allowed at each of the two steps for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 2
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to meet ``miss_rate`` for a pair at the threshold."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return max(
            ceil(log(self.miss_rate, band_miss_prob)) if band_miss_prob else 0,
            _MIN_BANDS,
        )

    @property
    def size(self) -> int:
        """Number of MinHash values per document."""
        return self.bands * self.band_rows

    def cutoff(self) -> float:
        """Return the ``miss_rate`` quantile of the estimate for a pair at the threshold."""
        mismatch_prob = (1 - self.threshold) * (1 - 0.5**self.bits)
        pmf = np.polynomial.polynomial.polypow(
            [mismatch_prob, 1 - mismatch_prob], self.size
        )
        return self._corrected(np.searchsorted(np.cumsum(pmf), self.miss_rate))

    def minima(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each hash set's MinHash value under each permutation, or 0 for an empty set."""
        multipliers = (
            np.random.default_rng(self.seed).integers(2**32, size=self.size) | 1
        )
        hashes32 = (hashes >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(bounds))
        minhashes = np.zeros((len(bounds) - 1, self.size), np.uint32)
        for i, multiplier in enumerate(multipliers.astype(np.uint32)):
            minhashes[non_empty, i] = np.minimum.reduceat(
                hashes32 * multiplier, bounds[non_empty]
            )
        # A product's low bits depend only on low input bits; this bijection mixes in higher ones.
        return minhashes ^ (minhashes >> 7) ^ (minhashes >> 13)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Hash each band of each row of MinHash values into an LSH bucket key."""
        banded = minhashes.reshape(len(minhashes), self.bands, self.band_rows)
        band_indices = np.arange(self.bands, dtype=np.uint64)
        return combine_hashes([*banded.transpose(2, 0, 1), band_indices]).view(np.int64)

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into bit planes of 64-bit words."""
        padded = np.pad(minhashes, ((0, 0), (0, -self.size % 64)))
        planes = [np.packbits(padded >> bit & 1, axis=1) for bit in range(self.bits)]
        return np.hstack(planes).view(np.uint64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between ``signature`` and each of ``others``."""
        planes = (signature ^ others).reshape(len(others), self.bits, -1)
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.size - n_mismatches)

    def _corrected(self, n_matches: np.ndarray) -> np.ndarray:
        """Convert match counts to Jaccard estimates, correcting for random low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.size - collision_prob) / (1 - collision_prob)


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_docs: int = 512
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by the Jaccard similarity of their word shingles.

    Returns each document's ``n_shingles``, ``component_id`` (the smallest ID in its connected
    component) and ``kept`` (whether that is its own ID). ASCII letters are lowercased. A text
    shorter than the shingle size forms one shingle; null or blank texts have none and never match.
    The threshold is inclusive, and texts are not truncated. Document IDs are deduplicated with
    ``deduplicate_by_key``.
    """
    docs = deduplicate_by_key(
        docs.select(col("doc_id").cast("long").alias("node"), "text"), "node"
    )
    sketches = materialize_to_parquet(_compute_sketches(docs, minhash))
    distinct = materialize_to_parquet(
        first_version(sketches.filter("n_shingles > 0"), ["digest"], "node")
    )

    cutoff = minhash.cutoff()
    candidate_edges = materialize_to_parquet(
        find_spanning_edges(
            distinct.select(
                explode("bands").alias("group"), "node", lit(1).alias("load")
            ),
            distinct.select("node", "signature"),
            lambda tile: _make_estimate_predicate(tile["signature"], minhash, cutoff),
            capacity=4 * tile_docs,
        )
    )
    candidate_nodes = KeySet(
        candidate_edges.select(explode(array("node", "other")).alias("node")), "node"
    )
    clusters = connected_components(candidate_nodes.values, candidate_edges).join(
        distinct, "node"
    )
    load = F.ceil(col("n_shingles") / _SHINGLES_PER_LOAD_UNIT)
    verified_edges = find_spanning_edges(
        materialize_to_parquet(
            clusters.select(col("component").alias("group"), "node", load.alias("load"))
        ),
        materialize_to_parquet(candidate_nodes.keep(docs)),
        lambda tile: _make_exact_predicate(tile["text"], minhash),
        capacity=tile_docs,
    )

    components = connected_components(candidate_nodes.values, verified_edges).select(
        "node", "component"
    )
    component_by_digest = distinct.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("component")
    )
    component = coalesce("component", "node")
    return lookup_join(sketches, component_by_digest, "digest").select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (component == col("node")).alias("kept"),
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text bounds."""
    doc_indices, hashes = split_words(pc.ascii_lower(texts)).shingle_hashes(width)
    for start, end in pairwise(find_run_bounds(doc_indices).tolist()):
        hashes[start:end].sort()
    run_starts = find_run_bounds(doc_indices, hashes)[:-1]
    return hashes[run_starts], np.searchsorted(
        doc_indices[run_starts], np.arange(len(texts) + 1)
    )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            hashes, bounds = build_shingle_sets(batch["text"], minhash.shingle_words)
            minhashes = minhash.minima(hashes, bounds)
            offsets = np.arange(len(bounds), dtype=np.int32) * minhash.bands
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": np.diff(bounds),
                    "digest": [
                        xxh3_128_digest(hashes[a:b])
                        for a, b in pairwise(bounds.tolist())
                    ],
                    "signature": matrix_to_binary(minhash.signatures(minhashes)),
                    "bands": pa.ListArray.from_arrays(
                        offsets, minhash.band_keys(minhashes).ravel()
                    ),
                }
            )

    return map_batches(docs, sketch_batches, _SKETCH_SCHEMA)


def _make_estimate_predicate(column: pa.Array, minhash: MinHash, cutoff: float) -> Test:
    signatures = matrix_from_binary(column, np.uint64)
    return (
        lambda row, others: minhash.estimate(signatures[row], signatures[others])
        >= cutoff
    )


def _make_exact_predicate(texts: pa.Array, minhash: MinHash) -> Test:
    """Build an exact Jaccard predicate using bitsets of the shingles shared by multiple texts."""
    doc_indices, word_columns = split_words(pc.ascii_lower(texts)).shingles(
        minhash.shingle_words
    )
    shingle_ids = (
        matrix_to_binary(np.column_stack(word_columns))
        .dictionary_encode()
        .indices.to_numpy()
    )
    pairs = np.sort(doc_indices << 32 | shingle_ids)
    doc_indices, shingles = np.divmod(pairs[find_run_bounds(pairs)[:-1]], 1 << 32)
    sizes = np.bincount(doc_indices, minlength=len(texts))

    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    word, bit = np.divmod((np.cumsum(is_shared) - 1)[shingles[shared_mask]], 64)
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        doc_indices[shared_mask] * bitsets.shape[1] + word,
        1 << bit.astype(np.uint64),
    )
    threshold = Fraction(minhash.threshold).limit_denominator(1_000_000)

    def are_similar(row: int, others: np.ndarray) -> np.ndarray:
        nonzero_words = np.flatnonzero(bitsets[row])
        intersection = (
            bitsets[others[:, None], nonzero_words] & bitsets[row, nonzero_words]
        )
        n_common = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        return (
            n_common * threshold.denominator
            >= (sizes[row] + sizes[others] - n_common) * threshold.numerator
        )

    return are_similar
