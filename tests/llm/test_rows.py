"""Test row deduplication, sampling and fold assignment."""

import zlib

from casework.llm.rows import bounded_sample, in_fold, deduplicate_by_key
from tests.compare import sorted_rows
from tests.llm.made_up import TEXTS_DDL, table


def test_deduplicate_keeps_one_row_per_key(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, "b"), (2, "c"), (3, None), (None, "d")]
    deduped_df = deduplicate_by_key(
        table(spark, TEXTS_DDL, rows, clash=False), "doc_id"
    )
    assert sorted_rows(deduped_df) == [(1, "a"), (2, "c"), (3, None)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 9_000, 1, n), "id", 100, 9_000) for n in (1, 7)
    ]
    first, second = (sample.collect() for sample in samples)
    assert first == second and 60 < len(first) <= 100


def test_folds_are_assigned_by_crc32_of_id(spark):
    df = table(spark, TEXTS_DDL, [(n,) for n in (*range(-5, 20), None)])
    membership = dict(df.select("doc_id", in_fold("doc_id", 4, 2)).collect())
    assert membership == {
        n: n is not None and zlib.crc32(str(n).encode()) % 4 == 2 for n in membership
    }
