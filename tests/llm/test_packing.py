"""Test that sequence packing is lossless and retrieval scores match the BM25 formula."""

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, shiftright
from tokenizers import Tokenizer

from casework.llm.bm25 import (
    NUM_TERM_BUCKETS,
    Bm25,
    InvertedIndex,
    encode_term_counts,
    extract_term_ids,
)
from casework.llm.packing import fill_windows, pack_documents
from casework.llm.tokens import Encoder
from casework.llm.words import split_words
from tests.llm.made_up import TEXTS_DDL, make_prose, table, words

EOS_TOKEN_ID = 1
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \n",
        "It's 12o'CLOCK...'LL",
        "ÀÉ×÷ßÿ Ñandú",
        "e\u0301 \u0301 ΟΔΟΣ İ \u212a",
    ),
    *(
        "a<|endoftext|>b <|ENDOFTEXT|>",
        "x\u00a0y\u2003z\x1f\x85w\0",
        "漢字 \U0001f3da ½ª",
    ),
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts: list, path: str) -> list[list[int]]:
    inputs = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(
            inputs, add_special_tokens=False
        )
    ]


def make_inverted_index(texts: list[str]) -> InvertedIndex:
    tokenized = split_words(pa.array(texts))
    entries, offsets = encode_term_counts(tokenized)
    doc_freqs = np.bincount(extract_term_ids(entries), minlength=NUM_TERM_BUCKETS)
    bm25 = Bm25.from_counts(doc_freqs, len(texts), len(tokenized.codes))
    return InvertedIndex(entries, offsets, bm25)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_level_encoding_matches_tokenizer(name):
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x110)), *"  '''stdmrevl" * 8]
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1),
        *("".join(rng.choices(alphabet, k=40)) for _ in range(1_500)),
    ]
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    column = pa.array(texts)
    for _ in range(2):
        ids, offsets = encoder.encode(column, split_words(column))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(texts, tokenizer_path(name))


def test_packs_every_token_exactly_once_into_full_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose("long", 60_000),
        *(make_prose(n, 5 + n) for n in range(150)),
    ]
    rows = [
        *enumerate(texts),
        *[(20, texts[20])] * 300,
        (20, "same id"),
        (None, "no id"),
    ]
    docs = table(spark, TEXTS_DDL, rows)
    packed = pack_documents(
        docs, tokenizer_path(), EOS_TOKEN_ID, window=256, shard_bytes=20_000
    )
    chunks = packed.toArrow().sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    )

    seq_lengths = Counter()
    tokens_by_copy = defaultdict(list)
    for chunk in chunks.to_pylist():
        tokens = tokens_by_copy[chunk["copy_id"], chunk["doc_id"], chunk["doc_tokens"]]
        assert (chunk["start"], chunk["offset"]) == (
            len(tokens),
            seq_lengths[chunk["sequence_id"]],
        )
        tokens += np.frombuffer(chunk["ids"], "<u4").tolist()
        assert 0 < chunk["length"] == len(tokens) - chunk["start"]
        seq_lengths[chunk["sequence_id"]] += chunk["length"]
    expected = zip(
        rows,
        reference_token_ids([text for _, text in rows], tokenizer_path()),
        strict=True,
    )
    assert Counter(
        (n, size, *ids) for (_, n, size), ids in tokens_by_copy.items()
    ) == Counter((n, len(ids) + 1, *ids, EOS_TOKEN_ID) for (n, _), ids in expected)
    shards = {sequence_id >> 32 for sequence_id in seq_lengths}
    assert max(seq_lengths.values()) == 256 and len(shards) > 5
    assert sum(length < 256 for length in seq_lengths.values()) <= len(shards)


def test_sequences_follow_curriculum_order_regardless_of_partitioning(spark):
    docs = table(spark, TEXTS_DDL, [(n, make_prose(n, 60)) for n in range(200)])

    def pack_and_collect(df):
        options = {
            "window": 512,
            "position": col("doc_id") / 200,
            "shard_bytes": 12_000,
        }
        chunks = pack_documents(df, tokenizer_path(), EOS_TOKEN_ID, **options)
        return sorted(chunks.select("sequence_id", "offset", "doc_id").collect())

    chunks = pack_and_collect(docs)
    doc_order = list(dict.fromkeys(chunk.doc_id for chunk in chunks))
    assert max(abs(position - doc_id) for position, doc_id in enumerate(doc_order)) < 25
    assert pack_and_collect(docs.repartition(7)) == chunks


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            table(spark, TEXTS_DDL, []), tokenizer_path(), EOS_TOKEN_ID
        ).collect()
        == []
    )


def test_scores_match_bm25_formula():
    bags = [Counter(words(n, 4 + n % 9)) for n in range(60)]
    index = make_inverted_index([", ".join(bag.elements()).title() for bag in bags])
    doc_freqs = Counter(term for bag in bags for term in bag)
    avg_doc_len = sum(bag.total() for bag in bags) / len(bags)

    def score_term(term: str, bag: Counter) -> float:
        idf = math.log(
            1 + (len(bags) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / avg_doc_len))
        )

    for query_idx, query in enumerate(bags):
        expected = [sum(score_term(term, bag) for term in query) for bag in bags]
        assert index.scores(query_idx) == pytest.approx(expected, rel=1e-5)


def test_windows_group_similar_documents_without_duplicates():
    texts = [f"topic{n % 5} theme{n % 5} own{n} the" for n in range(20)] * 2
    chunks = fill_windows(
        np.full(40, 10), np.arange(40) % 20, make_inverted_index(texts), window=40
    )
    windows = np.array([doc_idx for doc_idx, _, _ in chunks]).reshape(10, 4)
    assert sorted(windows.ravel()) == list(range(40))
    assert all(
        len(set(window % 5)) == 1 and len(set(window % 20)) == 4 for window in windows
    )


def test_heavily_duplicated_rows_do_not_skew_shards(spark):
    docs = table(
        spark, TEXTS_DDL, [(7, "the same row")] * 3_000 + [(None, None)] * 3_000
    )
    chunks = pack_documents(
        docs, tokenizer_path(), EOS_TOKEN_ID, window=64, shard_bytes=30_000
    )
    shard_counts = (
        chunks.filter("start = 0").groupBy(shiftright("sequence_id", 32)).count()
    )
    sizes = [size for _, size in shard_counts.collect()]
    assert sum(sizes) == 6_000 and max(sizes) < 200
