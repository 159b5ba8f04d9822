"""Vectorized word splitting and shingling. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casework.llm.tasks import from_binary, concat_ranges

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_WORD = -1


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Text ``n`` consists of the words ``vocabulary[codes[bounds[n] : bounds[n + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each shingle's text index, and one array of word codes per shingle position.

        A text with at least one word but fewer than ``width`` produces a single padded shingle.
        """
        text_indices = np.arange(len(self.counts))
        padding = text_indices * (width - 1)
        padded = np.full(
            len(self.codes) + len(text_indices) * (width - 1), _NO_WORD, np.int32
        )
        padded[concat_ranges(self.bounds[:-1] + padding, self.counts)] = self.codes
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(self.bounds[:-1] + padding, shingle_counts)
        return np.repeat(text_indices, shingle_counts), [
            padded[pos:][starts] for pos in range(width)
        ]

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and a 64-bit hash that depends only on its words."""
        text_indices, codes_by_position = self.shingles(width)
        word_hashes = np.append(hash_strings(self.vocabulary), np.uint64(0))
        return text_indices, combine_hashes(
            [word_hashes[codes] for codes in codes_by_position]
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words. Null texts are treated as empty."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_words = word_lists.flatten()
    encoded = flat_words.dictionary_encode()
    empty_indices = np.flatnonzero(pc.binary_length(flat_words).to_numpy() == 0)
    offsets = word_lists.offsets.to_numpy()
    codes = np.delete(encoded.indices.to_numpy(), empty_indices)
    return TokenizedTexts(
        encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
    )


def as_bytes(strings: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes, treating nulls as empty."""
    return (
        strings.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits from its length and the sum of its 8-byte chunk hashes."""
    data, offsets = from_binary(strings, np.uint8)
    lengths = np.diff(offsets).astype(np.int64)
    chunk_counts = lengths // 8 + 1
    ends = np.cumsum(chunk_counts)
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    padded = np.append(data, np.zeros(8, np.uint8))
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunks = sliding_windows[np.repeat(offsets[:-1], chunk_counts) + chunk_offsets]
    chunks[ends - 1] &= (1 << 8 * (lengths & 7).view(np.uint64)) - 1
    chunk_offsets = chunk_offsets.view(np.uint64)
    prefix_sums = np.cumsum(combine_hashes([chunk_offsets, chunks, chunk_offsets]))[
        ends - 1
    ]
    return combine_hashes(
        [np.diff(prefix_sums, prepend=np.uint64(0)), lengths.view(np.uint64)]
    )


def combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one order-sensitive 64-bit hash per row."""
    combined = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        combined += column
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> 32
    return combined
