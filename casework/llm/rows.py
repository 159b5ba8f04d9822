"""Row selection helpers: deduplication by key, bounded sampling and fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and keep the greatest row for each remaining key.

    Rows are compared as JSON text, which works for any column type, with nulls sorting lowest.
    Duplicates are detected from the key column alone, so a table without any is not shuffled.
    """
    df = df.filter(col(key).isNotNull())
    dup_keys_df = df.groupBy(key).count().filter("count > 1").select(key)
    if dup_keys_df.isEmpty():
        return df
    dup_keys_df = materialize_to_parquet(dup_keys_df)
    dup_rows_df = lookup_join(df, dup_keys_df, key, how="left_semi")
    sort_key = array(*(when(isnotnull(c), to_json(array(c))) for c in df.columns))
    deduped_df = dup_rows_df.groupBy(key).agg(
        max_by(struct(*df.columns), sort_key).alias("row")
    )
    return lookup_join(df, dup_keys_df, key, how="left_anti").unionByName(
        deduped_df.select("row.*")
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample about ``max_rows`` of ``total_rows``, never more, selected and ordered by key hash."""
    key_hash = xxhash64(lit("sample"), key)
    return (
        df.filter(pmod(key_hash, max(total_rows, 1)) < max_rows)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key, cast to string, equals ``fold`` modulo ``num_folds``.

    A null key belongs to no fold.
    """
    return (crc32(col(key).cast("string")) % num_folds).eqNullSafe(fold)
