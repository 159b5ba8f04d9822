"""Rank, deduplicate and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with 1-based row numbers in ``rank_column``.

    Spark pushes a limit on a row number below the shuffle (``WindowGroupLimit`` in the plan, for
    limits up to 1,000), so each task emits at most ``n`` rows for even the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_version(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest values in the ``order`` columns."""
    return top_n_per_group(rows, key, order, 1, "_place").drop("_place")


def last_version(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the ``order`` columns."""
    return top_n_per_group(rows, key, [desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing rows with matching keys."""
    combined = updates.withColumn("_age", lit(0)).unionByName(
        existing.withColumn("_age", lit(1))
    )
    return first_version(combined, key, "_age").drop("_age")
