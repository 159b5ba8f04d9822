"""Running aggregates and row numbers over ordered data that is too large for one task.

A window partitioned by a key sends all of that key's rows to one task. This module first splits
the rows into range slices at sampled boundaries, so a skewed key is split in proportion to its
size. Each slice is aggregated independently, then merged with the aggregates of preceding slices.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    col,
    count,
    desc_nulls_first,
    explode,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from casework.functions.rules import total
from casework.operators.lineage import eager_checkpoint, checkpoint_with_metrics

# Pages that end within this many rows use a top-k. A fixed number of tasks merges the
# per-partition results, so the input to the final task does not grow with the table.
MAX_TOP_ROWS = 20_000
MERGE_TASKS = 16

# Slices are hash-partitioned, so each task needs many small ones to balance the load.
_BOUNDARIES_PER_TASK = 16
# A key with fewer sampled boundaries is not considered skewed and is not split.
_MIN_BOUNDARIES = 3
# Each level of a key's boundary search tree resolves this many bits of a row's slice index.
_BITS_PER_LEVEL = 6
# This many rows take about a megabyte, the size below which Spark would coalesce partitions.
_MIN_ROWS_PER_TASK = 25_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"

_KEY = "_key"
_TIEBREAKER = "_tie"
_SLICE = "_slice"
_NODE = "_node"
_POSITION = "_place"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

# The lower 33 bits of ``monotonically_increasing_id`` are a row's position in its partition.
_POSITION_MASK = (1 << 33) - 1
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Descending:
    """A descending sort expression for ``sweep``. Nulls still sort first."""

    value: Column | str


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over all preceding rows, and how to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class ExplodeSpec:
    """Specifies an array ``values`` to explode into the column ``name``, one row per element."""

    name: str
    values: Column


Order = Sequence[Column | str | Descending]
Step = Mapping[str, RunningAggregate]


def running_sum(value: Column | str) -> RunningAggregate:
    """Sum the preceding rows, returning 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_count(condition: Column) -> RunningAggregate:
    """Count the preceding rows that meet a condition."""
    return running_sum(condition.cast("int"))


def running_min(value: Column | str) -> RunningAggregate:
    """Return the minimum over the preceding rows, or null if there is none."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    """Return the maximum over the preceding rows, or null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def sweep(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *steps: Step,
    reordered: Sequence[tuple[Order, Step]] = (),
    copies: ExplodeSpec | None = None,
    per_key: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same keys.

    Each step maps new column names to aggregates, and may reference columns from earlier steps.
    Ties in ``order`` are broken by row hash.

    The rows are shuffled once, and derived data is computed after the shuffle: the sort columns,
    the hash and the rows exploded by ``copies``. Only skewed keys are exploded beforehand, since
    the copies of one row may fall into different slices.

    ``reordered`` lists additional steps, each with its own sort order. Only skewed keys are
    reshuffled for them; the others are re-sorted within their partitions.

    ``per_key`` transforms the result and must not combine rows with different keys. It is applied
    separately to the skewed keys, so it can group the others by key without another shuffle.
    """
    size = total(array_size(copies.values)) if copies else count("*")
    # Checkpoint the initial slice index with the rows, since Spark won't hash join on a constant.
    checkpointed, metrics = checkpoint_with_metrics(
        rows.withColumn(_SLICE, lit(0)), rows=size
    )
    passes = [(order, steps), *((pass_order, [step]) for pass_order, step in reordered)]
    parts = _sweep_by_skew(checkpointed, keys, passes, metrics["rows"], copies)
    return reduce(DataFrame.unionByName, (per_key(part.drop(_SLICE)) for part in parts))


def with_row_index(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 0-based row index in the given order."""
    sliced = eager_checkpoint(_range_partition(rows, order)).withColumnRenamed(
        _POSITION, name
    )
    step = {name: running_sum(lit(1))}
    return _merge_prefix_aggregates(
        sliced, _compute_prefix_aggregates(sliced, [], step), [], step
    ).drop(_SLICE)


def page(rows: DataFrame, key: str, offset: int, limit: int, name: str) -> DataFrame:
    """Return ``limit`` rows after ``offset``, ranked by a unique key, with 1-based row numbers."""
    end = offset + limit
    candidates = rows.sortWithinPartitions(key).filter(_position_in_partition() < end)
    if end <= MAX_TOP_ROWS:
        row_number = F.row_number().over(Window.orderBy(key)).cast("bigint")
        numbered = (
            candidates.repartition(MERGE_TASKS, key)
            .orderBy(key)
            .limit(end)
            .withColumn(name, row_number)
        )
    else:
        numbered = with_row_index(candidates, [key], name).withColumn(
            name, col(name) + 1
        )
    return numbered.filter(col(name).between(offset + 1, end))


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's slice index and position in the slice.

    The boundaries are sampled and would change on recomputation, so checkpoint the result.
    """
    tie_breaker = xxhash64(*rows.columns)
    sorted_rows = rows.repartitionByRange(*order, tie_breaker).sortWithinPartitions(
        *order
    )
    return sorted_rows.withColumns(
        {_SLICE: spark_partition_id(), _POSITION: _position_in_partition()}
    )


def _position_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


class _SortKey:
    """Composite sort key for a sweep: the key hash, the sort expressions, then the row hash."""

    def __init__(
        self, keys: Sequence[str], order: Order, columns: Sequence[str]
    ) -> None:
        exprs = {_KEY: _key_hash(keys)}
        exprs |= {f"_order_{index}": expr for index, expr in enumerate(order)}
        exprs[_TIEBREAKER] = xxhash64(*columns)
        is_descending = {
            name: isinstance(expr, Descending) for name, expr in exprs.items()
        }
        self.names = list(exprs)
        self.falls = is_descending
        self.in_order = [
            desc_nulls_first(name) if is_descending[name] else asc(name)
            for name in exprs
        ]
        self._values = [
            expr.value if is_descending[name] else expr for name, expr in exprs.items()
        ]
        # Sort by plain columns directly, so that no duplicate column takes up space in the sort.
        self.within_key = [
            asc(expr) if isinstance(expr, str) else derived_order
            for expr, derived_order in zip(exprs.values(), self.in_order, strict=True)
        ][1:]

    def added_to(self, rows: DataFrame) -> DataFrame:
        return rows.select("*", *self._values).toDF(*rows.columns, *self.names)


def _sweep_by_skew(
    checkpointed: DataFrame,
    keys: Sequence[str],
    passes: Sequence[tuple[Order, Sequence[Step]]],
    size: int,
    copies: ExplodeSpec | None = None,
) -> list[DataFrame]:
    """Run every pass and return separate results for the unskewed keys, then the skewed keys.

    ``size`` is the row count of the entire sweep, used to size slices and tasks.
    """

    def explode_copies(rows: DataFrame) -> DataFrame:
        return rows.withColumn(copies.name, explode(copies.values)) if copies else rows

    (order, steps), *remaining_passes = passes
    sort_key = _SortKey(keys, order, explode_copies(checkpointed).drop(_SLICE).columns)
    keyed = sort_key.added_to(explode_copies(checkpointed))
    boundaries = _compute_range_boundaries(
        keyed.select(*sort_key.names), sort_key.in_order, size
    )
    num_tasks = _task_count(checkpointed.sparkSession, size)

    group = keys or [_SLICE]
    # A task buffers its rows once per sort order, so scale the partition count to compensate.
    unskewed = explode_copies(
        _filter_unskewed_keys(checkpointed, keys, boundaries).repartition(
            num_tasks * len(passes), *group
        )
    )
    for pass_order, pass_steps in passes:
        unskewed = _sweep_within_partitions(unskewed, group, pass_order, pass_steps)
    if not boundaries:
        return [unskewed]

    sliced = eager_checkpoint(
        _slice_skewed_keys(keyed, boundaries, sort_key.falls).drop(*sort_key.names)
    )
    num_skewed_tasks = min(
        num_tasks, sum(map(len, boundaries.values())) // _BOUNDARIES_PER_TASK + 1
    )
    skewed = sort_key.added_to(sliced.repartition(num_skewed_tasks, *keys, _SLICE))
    for step in steps:
        windowed = _with_window_aggregates(
            skewed, [*keys, _SLICE], sort_key.within_key, step
        )
        skewed = sliced = _merge_prefix_aggregates(
            windowed, _compute_prefix_aggregates(sliced, keys, step), keys, step
        )
    skewed = skewed.drop(*sort_key.names)
    if not remaining_passes:
        return [unskewed, skewed]
    unsliced = eager_checkpoint(skewed.withColumn(_SLICE, lit(0)))
    return [unskewed, *_sweep_by_skew(unsliced, keys, remaining_passes, size)]


def _sweep_within_partitions(
    rows: DataFrame, group: Sequence[str], order: Order, steps: Sequence[Step]
) -> DataFrame:
    """Compute running aggregates for rows that are already partitioned by ``group``."""
    sort_key = _SortKey(group, order, rows.drop(_SLICE).columns)
    rows = sort_key.added_to(rows)
    for step in steps:
        rows = _with_window_aggregates(rows, group, sort_key.within_key, step)
    return rows.drop(*sort_key.names)


def _task_count(spark: SparkSession, size: int) -> int:
    """Return the task count: the session's shuffle partitions, or fewer for small inputs.

    Adaptive execution would coalesce partitions by shuffle read size and overload the tasks, since
    the rows are widened and exploded between the shuffle and the sort.
    """
    max_tasks = int(spark.conf.get(_PARTITIONS_SETTING))
    coalesce_enabled = spark.conf.get(_COALESCE_SETTING).lower() == "true"
    return (
        min(max_tasks, size // _MIN_ROWS_PER_TASK + 1)
        if coalesce_enabled
        else max_tasks
    )


def _compute_range_boundaries(
    sort_values: DataFrame, sort_order: list[Column], size: int
) -> dict[int, list[str]]:
    """Map each skewed key's hash to its sorted range boundaries, serialized as JSON.

    The number of boundaries scales with the task count, not the data size, so it is safe to
    collect them and to broadcast the prefix aggregates of the resulting slices.
    """
    sample_size = _BOUNDARIES_PER_TASK * int(
        sort_values.sparkSession.conf.get(_PARTITIONS_SETTING)
    )
    sample = (
        sort_values.filter(pmod(_TIEBREAKER, max(size, 1)) < sample_size)
        .orderBy(*sort_order)
        .limit(2 * sample_size)
    )
    boundaries = defaultdict(list)
    for key, boundary in sample.select(
        _KEY, to_json(struct("*"), _LOSSLESS_JSON_OPTIONS)
    ).collect():
        boundaries[key].append(boundary)
    return {
        key: key_boundaries
        for key, key_boundaries in boundaries.items()
        if len(key_boundaries) >= _MIN_BOUNDARIES
    }


def _filter_unskewed_keys(
    rows: DataFrame, keys: Sequence[str], boundaries: Mapping[int, list[str]]
) -> DataFrame:
    """Return the rows whose keys are not skewed."""
    if not boundaries:
        return rows
    skewed_keys = rows.sparkSession.createDataFrame(
        pa.table({_KEY: list(boundaries), _SLICE: [0] * len(boundaries)})
    )
    hashed = rows.withColumn(_KEY, _key_hash(keys))
    return hashed.join(broadcast(skewed_keys), [_KEY, _SLICE], "left_anti").select(
        *rows.columns
    )


def _slice_skewed_keys(
    rows: DataFrame,
    boundaries: Mapping[int, list[str]],
    is_descending: Mapping[str, bool],
) -> DataFrame:
    """Return the skewed keys' rows, with a slice index counting the boundaries at or before each.

    The boundaries are broadcast as tables. As a literal they would be repeated in every task and
    plan description, which exhausts the heap at a few hundred tasks. Each table is one level of a
    search tree, so a row is joined to only a few of its key's boundaries.
    """
    node_type = ArrayType(rows.select(*is_descending).schema)
    child_index = _search_boundaries(col(_NODE), is_descending)
    max_boundaries = max(map(len, boundaries.values()))
    for power in reversed(range(0, max_boundaries.bit_length(), _BITS_PER_LEVEL)):
        stride = 1 << power
        level = rows.sparkSession.createDataFrame(_build_tree_level(boundaries, stride))
        level = level.withColumn(
            _NODE, from_json(_NODE, node_type, _LOSSLESS_JSON_OPTIONS)
        )
        rows = (
            rows.join(broadcast(level), [_KEY, _SLICE])
            .withColumn(_SLICE, col(_SLICE) + stride * child_index)
            .drop(_NODE)
        )
    return rows


def _build_tree_level(boundaries: Mapping[int, list[str]], stride: int) -> pa.Table:
    """Build one node per key and parent slice, holding every ``stride``-th boundary in it."""
    span = stride << _BITS_PER_LEVEL
    nodes = []
    for key, key_boundaries in boundaries.items():
        for start in range(0, len(key_boundaries) + 1, span):
            node_boundaries = key_boundaries[
                start + stride - 1 : start + span - 1 : stride
            ]
            nodes.append(
                {_KEY: key, _SLICE: start, _NODE: f"[{','.join(node_boundaries)}]"}
            )
    return pa.Table.from_pylist(nodes)


def _search_boundaries(boundaries: Column, is_descending: Mapping[str, bool]) -> Column:
    """Count a node's boundaries that sort at or before the row, using binary search."""

    def is_at_or_before_row(boundary: Column) -> Column:
        def get_operands(name: str) -> tuple[Column, Column]:
            if not is_descending[name]:
                return boundary[name], col(name)
            return tuple(
                struct(isnull(v), v.alias(name)) for v in (col(name), boundary[name])
            )

        left, right = zip(*map(get_operands, is_descending), strict=True)
        return boundary.isNotNull() & (struct(*left) <= struct(*right))

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            is_at_or_before_row(get(boundaries, next_index - 1)), next_index
        ).otherwise(index)

    strides = [1 << power for power in reversed(range(_BITS_PER_LEVEL))]
    return F.aggregate(lit(strides), lit(0), advance)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _with_window_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: list[Column],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order).rowsBetween(*_PRECEDING_FRAME)

    def aggregate_over_window(agg: RunningAggregate) -> Column:
        # Merging with null gives the first row the aggregate's value for an empty frame.
        return agg.merge(agg.aggregate(agg.value).over(window), lit(None))

    return rows.withColumns(
        {name: aggregate_over_window(agg) for name, agg in step.items()}
    )


def _compute_prefix_aggregates(
    rows: DataFrame, keys: Sequence[str], step: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each key and slice, aggregate the key's rows in all preceding slices.

    The window runs only over the slice totals, so it sees at most one row per key and slice.
    """
    window = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(*_PRECEDING_FRAME)
    slice_totals = [agg.aggregate(agg.value).alias(name) for name, agg in step.items()]
    prefix_aggregates = {
        name: agg.aggregate(name).over(window) for name, agg in step.items()
    }
    return rows.groupBy(*keys, _SLICE).agg(*slice_totals).withColumns(prefix_aggregates)


def _merge_prefix_aggregates(
    rows: DataFrame,
    prefix_aggregates: DataFrame,
    keys: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    aliases = {name: f"_carried_{name}" for name in prefix_aggregates.columns}
    join_condition = [
        col(name).eqNullSafe(col(aliases[name])) for name in (*keys, _SLICE)
    ]
    merged = {
        name: agg.merge(col(name), col(aliases[name])) for name, agg in step.items()
    }
    joined = rows.join(
        broadcast(prefix_aggregates.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined.withColumns(merged).drop(*aliases.values())
