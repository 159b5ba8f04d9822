"""Upserts that keep one version per key when versions arrive out of order.

The target table holds the state. Each row is stored with its ordering columns, so that a
late-arriving version that takes precedence can still replace it. If the table has a
``previous_account`` column, the new row also records the account of the row it replaced. Data
derived for that account can then be corrected even if the batch is replayed after the overwrite.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from casework.functions.rules import has_account
from casework.operators.joins import KeySet
from casework.operators.lineage import checkpoint_with_metrics
from casework.operators.versions import first_version, last_version
from casework.plans.outcomes import with_account
from casework.schemas import ACCOUNT, ADDRESS, PREVIOUS_ACCOUNT
from casework.sources.tables import Table


def upsert_earliest(table: Table, df: DataFrame, *order_by: str) -> DataFrame:
    """Upsert the first row per key by ``order_by`` and return the stored rows for those keys."""
    return _upsert_by_order(table, df, order_by, first_version, operator.lt)


def upsert_latest(table: Table, df: DataFrame, *order_by: str) -> DataFrame:
    """Upsert the last row per key by ``order_by`` and return the stored rows for those keys."""
    return _upsert_by_order(table, df, order_by, last_version, operator.gt)


def get_affected_accounts(stored: DataFrame) -> DataFrame:
    """Return the current and previous accounts of the given stored rows."""
    accounts = stored.select(explode(array(ACCOUNT, PREVIOUS_ACCOUNT)).alias(ACCOUNT))
    return accounts.filter(has_account())


def with_batch_account(requests: DataFrame, cache: Table) -> DataFrame:
    """Left-join accounts onto a batch of requests without scanning the whole address cache."""
    return with_account(requests, cache.read(KeySet(requests, ADDRESS)), how="left")


def _upsert_by_order(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    deduplicate: Callable[..., DataFrame],
    supersedes: Callable[[Column, Column], Column],
) -> DataFrame:
    candidates = deduplicate(df, table.layout.key, *order_by)
    if not table.exists():
        table.append(candidates.withColumn(PREVIOUS_ACCOUNT, lit(None).cast("string")))
        return table.read()

    (key,) = table.layout.key
    keys = KeySet(df, key)
    tracks_previous_account = PREVIOUS_ACCOUNT in table.layout.columns
    previous_account_cols = (
        [col(ACCOUNT).alias(PREVIOUS_ACCOUNT)] if tracks_previous_account else []
    )
    existing = table.read(keys).select(
        key, struct(*order_by).alias("_held"), *previous_account_cols
    )
    # Batch-loaded rows have null ordering columns. Nulls sort first, so no earlier version replaces them.
    changes, metrics = checkpoint_with_metrics(
        candidates.join(existing, key, "left")
        .filter(isnull("_held") | supersedes(struct(*order_by), col("_held")))
        .select(*table.layout.columns, isnotnull("_held").alias("_displaces")),
        displaced=count_if("_displaces"),
    )
    if metrics["displaced"]:
        table.upsert(changes)
    else:
        table.append(changes)
    return table.read(keys)
