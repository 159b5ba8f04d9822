"""Exact similarity join for strings at edit distance 1 (insertion, deletion or substitution)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from casework.operators.joins import lookup_join

# Substitutions are tagged with their 1-based position. These tags mark insertions and deletions.
_LEFT_IS_LONGER = -1
_RIGHT_IS_LONGER = -2


def one_edit_join(
    left_df: DataFrame, left_col: str, right_df: DataFrame, right_col: str
) -> DataFrame:
    """Join left and right rows whose strings differ by exactly one edit of one code point.

    Two such strings become equal after deleting one character from the longer, or the same position
    from both. Each deletion variant is used as a blocking key, so only true neighbours share a
    block. Keys are hashed, so their size is independent of string length; a final Levenshtein
    check rules out hash collisions.
    """
    left_keys_df = _with_blocking_keys(
        left_df, left_col, "_left", _LEFT_IS_LONGER, _RIGHT_IS_LONGER
    )
    right_keys_df = _with_blocking_keys(
        right_df, right_col, "_right", _RIGHT_IS_LONGER, _LEFT_IS_LONGER
    )
    # Force a sort-merge join: the planner estimates an exploded table at the size of its input
    # and would otherwise broadcast one that is far too large.
    pairs_df = (
        left_keys_df.join(right_keys_df.hint("merge"), "_file")
        .select("_left", "_right")
        .distinct()
    )
    for df, text_col, hash_col in (
        (left_df, left_col, "_left"),
        (right_df, right_col, "_right"),
    ):
        pairs_df = lookup_join(
            pairs_df, df.withColumn(hash_col, xxhash64(text_col)), hash_col, how="inner"
        )
    return pairs_df.filter(levenshtein(left_col, right_col) == 1).drop(
        "_left", "_right"
    )


def _with_blocking_keys(
    df: DataFrame, text_col: str, hash_col: str, longer_tag: int, shorter_tag: int
) -> DataFrame:
    """Return each string's hash (``hash_col``) with each of its blocking keys (``_file``)."""
    text, delete_pos = col(text_col), col("_cut")
    variant = when(delete_pos == 0, text).otherwise(
        overlay(text, lit(""), delete_pos, 1)
    )
    edit_tags = when(delete_pos == 0, lit([shorter_tag])).otherwise(
        array(delete_pos, lit(longer_tag))
    )
    return (
        df.select(text, xxhash64(text).alias(hash_col))
        .withColumn("_cut", explode(sequence(lit(0), length(text))))
        .select(hash_col, xxhash64(variant).alias("_rest"), delete_pos)
        .withColumn("_edit", explode(edit_tags))
        .select(hash_col, xxhash64("_rest", "_edit").alias("_file"))
    )
