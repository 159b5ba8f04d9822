"""BM25 (Robertson and Zaragoza, 2009) over hashed terms, with an inverted index per shard."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from casework.llm.tasks import concat_ranges, find_run_bounds
from casework.llm.words import TokenizedTexts, hash_strings

# An entry packs a term id into the upper 20 bits and its count in one document into the lower 12.
NUM_TERM_BUCKETS = 1 << 20
_COUNT_BITS = 12
_MAX_COUNT = (1 << _COUNT_BITS) - 1
# Terms in more than this fraction of a shard's documents store their postings as dense rows.
_DENSE_THRESHOLD = 1 / 16


@dataclass(frozen=True)
class Bm25:
    """Corpus-wide statistics and the standard BM25 parameters ``k1`` and ``b``."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    @classmethod
    def from_counts(
        cls, doc_freqs: np.ndarray, num_docs: int, num_tokens: int
    ) -> "Bm25":
        """Compute the statistics from per-term document frequencies and corpus totals."""
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(num_tokens, 1) / max(num_docs, 1))


def encode_term_counts(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return packed term-count entries, sorted by document and term id, and document offsets.

    A term is a token with leading and trailing punctuation stripped and ASCII letters lowercased.
    """
    terms = pc.ascii_lower(pc.ascii_trim(tokens.vocabulary, string.punctuation))
    term_ids = (hash_strings(terms) % NUM_TERM_BUCKETS).astype(np.int64)
    keys = np.sort(tokens.owners * NUM_TERM_BUCKETS + term_ids[tokens.codes])
    run_bounds = find_run_bounds(keys)
    unique_keys = keys[run_bounds[:-1]]
    entries = (unique_keys & (NUM_TERM_BUCKETS - 1)) << _COUNT_BITS | np.minimum(
        np.diff(run_bounds), _MAX_COUNT
    )
    offsets = np.searchsorted(
        unique_keys, np.arange(len(tokens.bounds)) * NUM_TERM_BUCKETS
    )
    return entries.astype(np.uint32), offsets


def extract_term_ids(entries: np.ndarray) -> np.ndarray:
    """Extract the term id from each packed entry."""
    return entries >> _COUNT_BITS


class InvertedIndex:
    """Posting lists for one shard's documents, with precomputed BM25 weights."""

    def __init__(self, entries: np.ndarray, offsets: np.ndarray, bm25: Bm25) -> None:
        self._bounds = offsets.tolist()
        self._size = num_docs = len(offsets) - 1
        doc_indices = np.repeat(np.arange(num_docs), np.diff(offsets))
        term_ids = extract_term_ids(entries)
        counts = (entries & _MAX_COUNT).astype(np.float32)
        relative_lengths = np.bincount(doc_indices, counts, num_docs) / bm25.mean_length
        length_norms = (bm25.k1 * (1 - bm25.b + bm25.b * relative_lengths)).astype(
            np.float32
        )
        weights = (
            bm25.idf[term_ids]
            * counts
            * (bm25.k1 + 1)
            / (counts + length_norms[doc_indices])
        )

        order = (
            np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
            & 0xFFFFFFFF
        )
        run_bounds = find_run_bounds(term_ids[order])
        self._starts = run_bounds[:-1]
        self._lengths = np.diff(run_bounds)
        self._owners = doc_indices[order]
        self._weights = weights[order]
        self._lists = np.empty(len(term_ids), np.int64)
        self._lists[order] = np.repeat(np.arange(len(self._lengths)), self._lengths)

        is_dense = self._lengths > _DENSE_THRESHOLD * num_docs
        self._rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1)[self._lists]
        self._dense = np.zeros((is_dense.sum(), num_docs), np.float32)
        dense_mask = self._rows >= 0
        self._dense[self._rows[dense_mask], doc_indices[dense_mask]] = weights[
            dense_mask
        ]

    def scores(self, doc_index: int) -> np.ndarray:
        """Score every document, using the given document's distinct terms as the query."""
        query_slice = slice(self._bounds[doc_index], self._bounds[doc_index + 1])
        dense_rows = self._rows[query_slice]
        sparse_lists = self._lists[query_slice][dense_rows < 0]
        postings = concat_ranges(
            self._starts[sparse_lists], self._lengths[sparse_lists]
        )
        sparse_scores = np.bincount(
            self._owners[postings], self._weights[postings], self._size
        )
        query_vector = np.zeros(len(self._dense), np.float32)
        query_vector[dense_rows[dense_rows >= 0]] = 1
        return sparse_scores + query_vector @ self._dense
