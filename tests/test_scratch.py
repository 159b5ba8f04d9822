"""Test that intermediate results are deleted when their scope exits and other data is preserved."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from casework.operators.lineage import (
    eager_checkpoint,
    new_checkpoint_path,
    scratch_scope,
    get_checkpoint_dir,
    materialize_to_parquet,
)
from casework.session import run_concurrently
from casework.streaming.matching import stream_violation_counts


def list_shared_entries(spark) -> set[Path]:
    return set(Path(urlparse(get_checkpoint_dir(spark)).path).iterdir())


def test_scratch_scope_deletes_only_its_own_files(spark):
    df = spark.range(5)
    existing_dfs = [eager_checkpoint(df), materialize_to_parquet(df)]
    result_path = new_checkpoint_path(spark, "result")
    entries_before = list_shared_entries(spark)
    with scratch_scope(spark):
        checkpointed_df, parquet_df = run_concurrently(
            spark,
            lambda: eager_checkpoint(existing_dfs[0]),
            lambda: materialize_to_parquet(df),
        )
        with scratch_scope(spark):
            materialize_to_parquet(checkpointed_df)
        assert len(list_shared_entries(spark) - entries_before) == 2
        checkpointed_df.union(parquet_df).write.parquet(result_path)
    assert list_shared_entries(spark) == entries_before | {
        Path(urlparse(result_path).path)
    }
    assert [
        retained_df.count()
        for retained_df in (*existing_dfs, spark.read.parquet(result_path))
    ] == [5, 5, 10]


def test_scratch_scope_cleans_up_on_error(spark):
    entries_before = list_shared_entries(spark)
    with pytest.raises(RuntimeError, match="stopped"), scratch_scope(spark):
        eager_checkpoint(spark.range(0))
        raise RuntimeError("stopped")
    assert list_shared_entries(spark) == entries_before


def test_stream_cleans_up_micro_batch_scratch_files(spark, awkward_dir, output_dir):
    entries_before = list_shared_entries(spark)
    counts = stream_violation_counts(spark, awkward_dir, output_dir=output_dir)
    assert list_shared_entries(spark) == entries_before and counts.count() > 0
