"""Test queries on a synthetic corpus against reference SQL, held-out labels or plain Python."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from casework.llm import queries
from tests.compare import assert_results_equal, run_reference_sql
from tests.plans import UNSCALABLE_OPERATORS, executed_plans
from tests.test_recovery import losing_shuffles

QUERIES_WITH_SQL = [
    queries.embedding_duplicates,
    queries.minhash_duplicates,
    queries.top_inner_products,
    queries.archived_pages,
    queries.deduplicated_lines,
]


def read_column_by_doc_id(data_dir: str, table_name: str, column: str) -> dict:
    data = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column], strict=True))


@pytest.fixture(autouse=True)
def scalable_plans(spark):
    with executed_plans(spark) as plans:
        yield
    assert not any(map(UNSCALABLE_OPERATORS.search, plans))


@pytest.mark.parametrize("job", QUERIES_WITH_SQL, ids=lambda job: job.__name__)
def test_query_matches_reference_sql(spark, city_dir, job):
    assert_results_equal(job(spark, city_dir), run_reference_sql(job, city_dir))


def test_archives_are_complete_after_shuffle_loss(spark, city_dir, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), losing_shuffles(
        spark
    ) as recomputed:
        records = queries.archived_pages(spark, city_dir).toArrow()
    assert recomputed
    assert_results_equal(records, run_reference_sql(queries.archived_pages, city_dir))


def test_quality_recall_on_held_out_set(spark, city_dir):
    labels = read_column_by_doc_id(city_dir, "labels", "quality")
    rows = queries.quality_scores(spark, city_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_doc_id(city_dir, "documents", "lang")
    )
    for quality in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_language_accuracy_on_held_out_set(spark, city_dir):
    langs = read_column_by_doc_id(city_dir, "documents", "lang")
    rows = queries.predicted_languages(spark, city_dir).collect()
    is_correct = [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(langs) and np.mean(is_correct) > 0.95


def test_detects_base_licenses(spark, city_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rows = {
        row.doc_id: row for row in queries.license_labels(spark, city_dir).collect()
    }
    for doc_id, text in read_column_by_doc_id(city_dir, "documents", "text").items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for n in range(len(words))
            for size in (2, 3)
        )
        matches = {n: phrases[ngram] for n, ngram in ngrams if ngram in phrases}
        first = min(matches, default=None)
        last = max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        assert rows[doc_id][1:6] == (len(words), len(matches), first, last, labels)
        assert set(matches.values()) <= set(rows[doc_id].labels.split(","))
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in rows.values()
    }


def test_curriculum_mix_meets_source_targets(spark, city_dir):
    sources, texts = (
        read_column_by_doc_id(city_dir, "documents", name)
        for name in ("source", "text")
    )
    rows = queries.curriculum_mix(spark, city_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        n: len(t.split()) for n, t in texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    weights = {name: n % 3 + 1 for n, name in enumerate(sorted(set(sources.values())))}
    words_per_weight = sum(row.size for row in rows) / sum(weights.values())
    for name, weight in weights.items():
        source_rows = [row for row in rows if sources[row.doc_id] == name]
        assert source_rows[0].target == pytest.approx(words_per_weight * weight)
        abs_error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert abs_error <= max(row.size for row in source_rows) / 2


def test_packed_chunk_checksums_match_token_ids(spark, city_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in read_column_by_doc_id(city_dir, "documents", "text").items()
    }
    doc_lengths, seq_lengths = Counter(), Counter()
    for chunk in queries.packed_sequences(spark, city_dir).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(
        seq_lengths.values()
    ) == 2_048 and seq_lengths.total() > 0.99 * 2_048 * len(seq_lengths)
