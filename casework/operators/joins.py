"""Joins that tolerate heavily skewed keys."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length, lit

from casework.functions.rules import total
from casework.operators.lineage import checkpoint_with_metrics
from casework.session import set_conf_if_unset

SKEW_FACTOR_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Key sets up to this size (roughly 10,000 values) can be inlined in an IN predicate.
MAX_IN_LIST_BYTES = 640 * 1024
_BYTES_PER_ENTRY = 48


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Equi-join using the plan shape that adaptive query execution needs to split a hot key.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same key immediately before
    or after the join silently disables this. Comparing the first join key as binary gives the join
    a partitioning that no aggregation shares. Spark still auto-broadcasts a small ``lookup_df``.

    Rows with a hot key compress so well that Spark's default skew factor of 5 can miss them, so it
    is lowered to 2 unless the session already sets it.

    The result has the columns of ``rows``, followed by the non-key columns of ``lookup_df``.
    """
    set_conf_if_unset(rows.sparkSession, SKEW_FACTOR_SETTING, 2)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    first_key, *other_keys = keys
    condition = [_as_bytes(first_key) == _as_bytes(key_aliases[first_key])]
    condition += [col(key) == col(key_aliases[key]) for key in other_keys]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class KeySet:
    """The distinct values of a key column, used to filter large tables.

    Statistics are computed once. A small set is broadcast to avoid shuffling the large table; a
    larger one uses a regular join. The min/max range is pushed down to the scan to prune row
    groups, so looking up a batch of new IDs stays cheap however many old ones are stored.
    """

    def __init__(
        self, rows: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        # Collect the bounds as bytes, since Python cannot represent every Spark date or string.
        keys_df, stats = checkpoint_with_metrics(
            rows.select(key).dropna().distinct(),
            size=total(length(_as_bytes(key)) + _BYTES_PER_ENTRY),
            low=_as_bytes(F.min(key)),
            high=_as_bytes(F.max(key)),
        )
        key_type = keys_df.schema[key].dataType
        low, high = (
            lit(stats[bound]).cast("string").cast(key_type) for bound in ("low", "high")
        )
        self.values = keys_df
        self.is_small = stats["size"] <= max_bytes
        self._is_listable = stats["size"] <= min(max_bytes, MAX_IN_LIST_BYTES)
        self._key = key
        self._in_range = col(key).between(low, high)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, using a semi join."""
        keys_df = broadcast(self.values) if self.is_small else self.values
        return lookup_join(
            rows.filter(self._in_range), keys_df, self._key, how="left_semi"
        )

    def seek(self, rows: DataFrame) -> DataFrame:
        """Filter like ``keep``, but push a small key set down to the scan as an IN predicate.

        For files sorted by the key, the scan then reads only the pages that may contain those
        keys, however far apart they are.
        """
        return rows.filter(self._is_listed) if self._is_listable else self.keep(rows)

    @cached_property
    def _is_listed(self) -> Column:
        key_type = self.values.schema[self._key].dataType.simpleString()
        hex_keys = self.values.select(F.hex(_as_bytes(self._key))).collect()
        literals = ", ".join(
            f"X'{hex_key}'::STRING::{key_type}" for (hex_key,) in hex_keys
        )
        return expr(f"`{self._key}` IN ({literals})" if hex_keys else "false")


def _as_bytes(key: Column | str) -> Column:
    column = col(key) if isinstance(key, str) else key
    return column.cast("string").cast("binary")
