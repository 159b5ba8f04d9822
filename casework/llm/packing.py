"""Pack related documents into training sequences using lexical retrieval.

The first pass computes term frequencies and sizes for the corpus. The second tokenizes the
documents and partitions them into evenly sized shards by minimum term hash, which documents are
more likely to share the more words they have in common. Each shard builds a BM25 index and fills
each window with a seed document and its highest-scoring unused neighbours. Any overflow seeds the
next window, so only a shard's last window needs padding.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from casework.llm.bm25 import (
    NUM_TERM_BUCKETS,
    Bm25,
    InvertedIndex,
    encode_term_counts,
    extract_term_ids,
)
from casework.llm.tasks import (
    BATCH_BYTES,
    Batches,
    from_binary,
    map_batches,
    split_batches,
    iter_sorted_groups,
    to_binary,
)
from casework.llm.tokens import ID_TYPE, Encoder
from casework.llm.words import split_words

# Documents are ordered by curriculum phase, then by topic. Each (phase, topic) pair is a bucket.
NUM_PHASES = 256
_NUM_TOPIC_BUCKETS = 4_096
# Per-row overhead added to the text size, so that empty documents also count towards shard size.
_ROW_BYTES = 256
# Most work is done once per distinct word in a slice, so large slices are more efficient.
_SLICE_BYTES = BATCH_BYTES

_ENCODED_SCHEMA = "shard long, draw long, doc_id long, ids binary, entries binary"
_PIECE_SCHEMA = (
    "doc_id long, copy_id long, doc_tokens long, start long, length long,"
    " sequence_id long, offset long, ids binary"
)


@dataclass
class _PackingPlan:
    """State broadcast to all tasks: about 12 MB regardless of corpus size, plus the tokenizer."""

    corpus: Bm25
    shelf_starts: np.ndarray
    tokenizer: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.tokenizer)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2_048,
    position: Column | None = None,
    shard_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Split documents (``doc_id``, ``text``) into chunks that fill sequences of ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. A null or empty text yields
    only ``end_id``, and a long one spans as many sequences as needed. Returns one row per chunk:
    ``doc_id``, ``doc_tokens``, ``start`` within the document, ``length``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit integers. Score
    ties are broken by row hash.

    Every row is packed, even if its id is null or duplicated, because a mix repeats documents on
    purpose. ``copy_id`` distinguishes the rows, and heavily repeated documents are spread across
    shards. Copies of a document share a sequence only when their shard has nothing else left. If a
    curriculum ``position`` from 0 to 1 is given, sequence ids follow that order to within one
    shard or one of ``NUM_PHASES`` steps.
    """
    phase = floor(zeroifnull(lit(0) if position is None else position) * NUM_PHASES)
    phased_df = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        least(greatest(phase, lit(0)), lit(NUM_PHASES - 1)).alias("phase"),
    )
    corpus, bucket_offsets = _compute_corpus_stats(phased_df)
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    plan = docs.sparkSession.sparkContext.broadcast(
        _PackingPlan(corpus, bucket_offsets, tokenizer)
    )

    def encode_batches(batches: Batches) -> Batches:
        hash_counts: Counter[int] = Counter()
        for batch in split_batches(batches, _SLICE_BYTES):
            salted_hashes = _salt_duplicates(batch["draw"].to_numpy(), hash_counts)
            words = split_words(batch["text"])
            entries, bounds = encode_term_counts(words)
            buckets = _assign_buckets(batch, entries, bounds)
            start = plan.value.shelf_starts[buckets]
            end = plan.value.shelf_starts[buckets + 1]
            yield pa.record_batch(
                {
                    "shard": (start + salted_hashes % (end - start)) // shard_bytes,
                    "draw": batch["draw"],
                    "doc_id": batch["doc_id"],
                    "ids": to_binary(*plan.value.encoder.encode(batch["text"], words)),
                    "entries": to_binary(entries, bounds),
                }
            )

    def pack_batches(batches: Batches) -> Batches:
        # A row duplicated across many tasks can overflow its shard, which is then packed in parts.
        shard, id_offset = None, 0
        for part in iter_sorted_groups(batches, ["shard"], max_bytes=8 * shard_bytes):
            if shard != (shard := part["shard"][0].as_py()):
                id_offset = 0
            chunks = _pack_shard(
                part, plan.value.corpus, window, end_id, (shard << 32) + id_offset
            )
            id_offset += len(chunks)
            yield chunks

    hashed_df = phased_df.withColumn("draw", xxhash64("doc_id", "text"))
    sharded_df = map_batches(hashed_df, encode_batches, _ENCODED_SCHEMA).repartition(
        "shard"
    )
    return map_batches(
        sharded_df.sortWithinPartitions("shard", "draw"), pack_batches, _PIECE_SCHEMA
    )


def _compute_corpus_stats(df: DataFrame) -> tuple[Bm25, np.ndarray]:
    """Return the corpus-wide BM25 statistics and the starting byte offset of each bucket."""
    # One array holds the document frequency of each term, the bytes per bucket, and two totals.
    split_points = [
        NUM_TERM_BUCKETS,
        NUM_TERM_BUCKETS + NUM_PHASES * _NUM_TOPIC_BUCKETS,
    ]

    def compute_partial_counts(batches: Batches) -> Batches:
        counters = np.zeros(split_points[-1] + 2, np.int64)
        doc_freqs, bucket_bytes, totals = np.split(counters, split_points)
        for batch in split_batches(batches, _SLICE_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            entries, bounds = encode_term_counts(words)
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            np.add.at(doc_freqs, extract_term_ids(entries), 1)
            np.add.at(bucket_bytes, _assign_buckets(batch, entries, bounds), sizes)
            totals += len(batch), len(words.codes)
        slots = np.flatnonzero(counters)
        yield pa.record_batch({"slot": slots, "part": counters[slots]})

    sums = (
        map_batches(df, compute_partial_counts, "slot long, part long")
        .groupBy("slot")
        .sum("part")
        .toArrow()
    )
    counters = np.zeros(split_points[-1] + 2, np.int64)
    counters[sums[0].to_numpy()] = sums[1].to_numpy()
    doc_freqs, bucket_bytes, totals = np.split(counters, split_points)
    return Bm25.from_counts(doc_freqs, *totals.tolist()), np.append(
        0, np.cumsum(bucket_bytes)
    )


def _assign_buckets(
    batch: pa.RecordBatch, entries: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    min_term_ids = np.where(
        np.diff(bounds), extract_term_ids(np.append(entries, 0)[bounds[:-1]]), 0
    )
    return (
        batch["phase"].to_numpy() * _NUM_TOPIC_BUCKETS
        + min_term_ids % _NUM_TOPIC_BUCKETS
    )


def _salt_duplicates(row_hashes: np.ndarray, hash_counts: Counter[int]) -> np.ndarray:
    """Salt each row hash that this task has already seen, as tracked in ``hash_counts``.

    Duplicate rows are interchangeable, so a retried task sends the same rows to each shard
    regardless of input order.
    """
    partition_id = TaskContext.get().partitionId()
    salted_hashes = row_hashes.copy()
    for i, row_hash in enumerate(row_hashes.tolist()):
        if repeats := hash_counts[row_hash]:
            salted_hashes[i] = hash((row_hash, partition_id, repeats))
        hash_counts[row_hash] = repeats + 1
    return salted_hashes


def _pack_shard(
    shard: pa.RecordBatch, corpus: Bm25, window: int, end_id: int, first_id: int
) -> pa.RecordBatch:
    token_ids, bounds = from_binary(shard["ids"], np.uint32)
    token_ids = np.insert(token_ids, bounds[1:], end_id).astype(ID_TYPE, copy=False)
    bounds = bounds + np.arange(len(bounds))
    index = InvertedIndex(*from_binary(shard["entries"], np.uint32), corpus)
    doc_lengths = np.diff(bounds)
    chunks = np.array(
        list(fill_windows(doc_lengths, shard["draw"].to_numpy(), index, window))
    )
    doc_indices, starts, lengths = chunks.T
    ends = np.cumsum(lengths)
    sequences, offsets = np.divmod(ends - lengths, window)
    token_starts = (bounds[doc_indices] + starts).tolist()
    packed = [
        token_ids[i : i + n]
        for i, n in zip(token_starts, lengths.tolist(), strict=True)
    ]
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "copy_id": first_id + doc_indices,
            "doc_tokens": doc_lengths[doc_indices],
            "start": starts,
            "length": lengths,
            "sequence_id": first_id + sequences,
            "offset": offsets,
            "ids": to_binary(np.concatenate(packed), np.append(0, ends)),
        }
    )


def fill_windows(
    doc_lengths: np.ndarray, doc_hashes: np.ndarray, index: InvertedIndex, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the document index, start and length of each chunk, in packing order.

    Documents with equal ``doc_hashes`` are duplicates. Once one is packed, the rest rank below all
    other candidates for that window.
    """
    is_used = np.zeros(len(doc_lengths), bool)
    scores, doc_idx, free_tokens = None, 0, window
    for _ in range(len(doc_lengths)):
        is_used[doc_idx] = True
        start, doc_length = 0, int(doc_lengths[doc_idx])
        while start < doc_length:
            if free_tokens == window:
                scores = None
            length = min(doc_length - start, free_tokens)
            yield doc_idx, start, length
            start = start + length
            free_tokens = free_tokens - length or window
        if scores is None:
            scores = np.where(is_used, -np.inf, index.scores(doc_idx))
        scores[(doc_hashes == doc_hashes[doc_idx]) & ~is_used] = -1
        scores[doc_idx] = -np.inf
        doc_idx = int(scores.argmax())
