"""Match requests to later violations at the same property.

Joining the two tables on the account would produce every request-violation pair, which is
quadratic in the rows of a high-volume property. These operators avoid that. Existence checks need
only an aggregate of the violations. The other operators union both tables into a single timeline
and compute running aggregates over it.

Throughout, a violation follows a request only if it is strictly later, and a row without a
timestamp or an account matches nothing. Timelines are checkpointed with all their columns, so pass
only the columns that are needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from casework.functions.rules import has_account
from casework.functions.times import DAY, time_bucket_index, add_microseconds
from casework.operators.joins import KeySet, lookup_join
from casework.operators.lineage import eager_checkpoint
from casework.operators.ordered import (
    ExplodeSpec,
    Descending,
    RunningAggregate,
    running_count,
    running_max,
    running_min,
    running_sum,
    sweep,
)
from casework.schemas import (
    ACCOUNT,
    REQUEST_ID,
    REQUEST_TIME,
    VIOLATION_ID,
    VIOLATION_TIME,
)

_IS_REQUEST = "_is_request"
_EDGE = "_edge"


@dataclass(frozen=True)
class TimeWindow:
    """The interval ``(start, end]``, in microseconds relative to a request.

    With ``cases`` set, violations that share a timestamp count as one.
    """

    start: int
    end: int
    cases: bool = False


def days_after(days: int, cases: bool = False) -> TimeWindow:
    """Return the window strictly after the request, by at most ``days`` days."""
    return TimeWindow(0, days * DAY, cases)


def days_before(days: int, cases: bool = False) -> TimeWindow:
    """Return the window strictly before the request, by at most ``days`` days."""
    return TimeWindow(-days * DAY - 1, -1, cases)


def with_last_violation(
    rows: DataFrame, violations: DataFrame, keys: Sequence[str] = (ACCOUNT,)
) -> DataFrame:
    """Add ``last_violation_at``, the time of the latest violation with each row's keys."""
    grouped = _filter_matchable(violations).groupBy(*keys)
    return lookup_join(
        rows, grouped.agg(F.max(VIOLATION_TIME).alias("last_violation_at")), *keys
    )


def filter_followed_within(
    requests: DataFrame, violations: DataFrame, days: int
) -> DataFrame:
    """Return the requests followed by a violation within ``days`` days.

    With time buckets of that width, each request is compared with only two violations: the last in
    its own bucket and the first in the next.
    """
    bucket_width = days * DAY
    bucket_offset = col("_ahead")
    bounds = (
        _filter_matchable(violations)
        .withColumn("_ahead", explode(lit([0, 1])))
        .groupBy(
            ACCOUNT,
            (time_bucket_index(VIOLATION_TIME, bucket_width) - bucket_offset).alias(
                "_period"
            ),
        )
        .agg(
            F.max(when(bucket_offset == 0, col(VIOLATION_TIME))).alias("_last"),
            F.min(when(bucket_offset == 1, col(VIOLATION_TIME))).alias("_next"),
        )
    )
    bucketed = requests.withColumn(
        "_period", time_bucket_index(REQUEST_TIME, bucket_width)
    )
    matches_same_bucket = col("_last") > col(REQUEST_TIME)
    matches_next_bucket = col("_next") <= add_microseconds(REQUEST_TIME, bucket_width)
    return (
        lookup_join(bucketed, bounds, ACCOUNT, "_period", how="inner")
        .filter(matches_same_bucket | matches_next_bucket)
        .select(*requests.columns)
    )


def group_by_case(
    violations: DataFrame, key: str = ACCOUNT, extra_keys: Sequence[str] = ()
) -> GroupedData:
    """Group violations by account and timestamp to reduce the number of timeline rows.

    ``extra_keys`` lists additional grouping columns.
    """
    return _filter_matchable(violations, key).groupBy(key, VIOLATION_TIME, *extra_keys)


def aggregate_later_violations(
    requests: DataFrame,
    violations: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str] = (ACCOUNT,),
    edges: Sequence[int] = (),
    also_by: Mapping[str, Mapping[str, RunningAggregate]] | None = None,
) -> DataFrame:
    """Add aggregates of later violations to each request.

    Apart from the keys, the two tables must not share a column name. The time columns may have any
    orderable type, as long as it is the same for both.

    With ``edges`` they must be timestamps. Each violation is then exploded into one row per edge,
    sorted that many microseconds earlier, with the offset in ``_edge`` (null for requests).

    ``also_by`` maps columns to additional aggregates, ordered by that column instead of the time.
    Each column must exist in both tables, and must be non-null in every violation that has a time.
    """
    timeline = _union_events(requests, _filter_matchable(violations, keys[0]))
    order, explode_spec = _latest_first(), None
    if edges:
        order = _latest_first(
            violation_time=add_microseconds(VIOLATION_TIME, -col(_EDGE))
        )
        row_edges = when(col(_IS_REQUEST), lit([None])).otherwise(lit(list(edges)))
        explode_spec = ExplodeSpec(_EDGE, row_edges)
    reordered = [
        ([Descending(column), Descending(_IS_REQUEST)], step)
        for column, step in (also_by or {}).items()
    ]
    aggregated = sweep(
        timeline, keys, order, aggregates, reordered=reordered, copies=explode_spec
    )
    extra_columns = [name for _, step in reordered for name in step]
    return aggregated.filter(_IS_REQUEST).select(
        *requests.columns, *aggregates, *extra_columns
    )


def aggregate_earlier_requests(
    violations: DataFrame,
    requests: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str] = (ACCOUNT,),
) -> DataFrame:
    """Add aggregates of earlier requests to each violation."""
    timeline = _union_events(
        _filter_matchable(requests, keys[0], REQUEST_TIME), violations
    )
    aggregated = sweep(timeline, keys, _earliest_first(), aggregates)
    return aggregated.filter(~col(_IS_REQUEST)).select(*violations.columns, *aggregates)


def count_later_violations(
    requests: DataFrame,
    violations: DataFrame,
    name: str = "violation_count",
    key: str = ACCOUNT,
    also_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the number of later violations to each request.

    ``also_by`` maps columns to the names of additional counts, which compare that column instead of
    the time; see ``aggregate_later_violations``.
    """
    record_count = running_sum("_records")
    extra_counts = {
        column: {alias: record_count} for column, alias in (also_by or {}).items()
    }
    cases = group_by_case(violations, key, list(extra_counts)).agg(
        count("*").alias("_records")
    )
    return aggregate_later_violations(
        requests, cases, {name: record_count}, [key], also_by=extra_counts
    )


def with_next_violation(requests: DataFrame, violations: DataFrame) -> DataFrame:
    """Add the id and time of the next violation to each request, breaking ties by lowest id."""
    cases = group_by_case(violations).agg(F.min(VIOLATION_ID).alias(VIOLATION_ID))
    violation = when(~col(_IS_REQUEST), struct(VIOLATION_TIME, VIOLATION_ID))
    # Aggregate the time separately so that callers who ignore the id do not pay for the struct.
    aggregates = {
        "_first": running_min(violation),
        "_first_at": running_min(VIOLATION_TIME),
    }
    return aggregate_later_violations(requests, cases, aggregates).select(
        *requests.columns,
        f"_first.{VIOLATION_ID}",
        col("_first_at").alias(VIOLATION_TIME),
    )


def count_violations_in_windows(
    requests: DataFrame, violations: DataFrame, spans: Mapping[str, TimeWindow]
) -> DataFrame:
    """Add the number of violations in each named time window around each request.

    A window's count is the violations after its start minus those after its end. Each case is
    exploded into one row per window edge, shifted back by that offset, so one sweep covers them all.
    """
    edges = sorted(
        {edge for window in spans.values() for edge in (window.start, window.end)}
    )
    edge = col(_EDGE)
    cases = group_by_case(violations).agg(count("*").alias("_records"))

    def count_in_window(window: TimeWindow) -> RunningAggregate:
        weight = lit(1) if window.cases else col("_records")
        return running_sum(
            when(edge == window.start, weight).when(edge == window.end, -weight)
        )

    counts = {name: count_in_window(window) for name, window in spans.items()}
    return aggregate_later_violations(requests, cases, counts, edges=edges)


def join_later_violations(
    requests: DataFrame, violations: DataFrame, block_size: int = 1024
) -> DataFrame:
    """Left join each request to all later violations on its account.

    With violations ranked latest first, a request matches exactly the first ``n`` on its account.
    It is joined only to the blocks that contain those, so the work is proportional to the output
    and a skewed account is spread over one join key per block. Violations on accounts with no
    requests are filtered out before the timeline is built.
    """
    requests = eager_checkpoint(requests)
    timeline = _union_events(
        requests, KeySet(requests, ACCOUNT).keep(_filter_matchable(violations))
    )
    later_count = col("_later")
    counts = {"_later": running_count(~col(_IS_REQUEST))}
    aggregated = eager_checkpoint(
        sweep(timeline, [ACCOUNT], _latest_first(VIOLATION_ID), counts)
    )
    ranked_violations = aggregated.filter(~col(_IS_REQUEST)).select(
        *violations.columns,
        later_count.alias("_rank"),
        floor(later_count / block_size).alias("_block"),
    )
    blocks = when(
        later_count > 0, sequence(lit(0), floor((later_count - 1) / block_size))
    )
    request_blocks = aggregated.filter(_IS_REQUEST).select(
        *requests.columns, later_count, explode_outer(blocks).alias("_block")
    )
    return (
        lookup_join(request_blocks, ranked_violations, ACCOUNT, "_block")
        .filter((later_count == 0) | (col("_rank") < later_count))
        .drop("_later", "_rank", "_block")
    )


def one_to_one(requests: DataFrame, violations: DataFrame) -> DataFrame:
    """Match each violation, in time order, to the oldest unmatched request on its account.

    The requests form a FIFO queue. A violation is unmatched when the queue is empty, that is, when
    it raises the surplus of violations over requests to a new maximum. The number of unmatched
    violations is therefore a running maximum, and the n-th matched violation gets the n-th request.
    """
    is_request = col(_IS_REQUEST)
    timeline = _union_events(
        _filter_matchable(requests, time=REQUEST_TIME).select(
            REQUEST_ID, ACCOUNT, REQUEST_TIME
        ),
        _filter_matchable(violations).select(VIOLATION_ID, ACCOUNT, VIOLATION_TIME),
    )
    surplus = when(~is_request, col("_violations") + 1 - col("_requests"))
    unmatched_count = greatest("_highest_lead", lit(0))
    pair_index = when(is_request, col("_requests")).otherwise(
        col("_violations") - unmatched_count
    )
    pair_columns = [REQUEST_ID, VIOLATION_ID, REQUEST_TIME, VIOLATION_TIME]

    def build_pairs(aggregated: DataFrame) -> DataFrame:
        return (
            aggregated.filter(is_request | (surplus <= unmatched_count))
            .groupBy(ACCOUNT, pair_index)
            .agg(*(F.max(name).alias(name) for name in pair_columns))
            .filter(col(VIOLATION_ID).isNotNull())
            .select(REQUEST_ID, VIOLATION_ID, ACCOUNT, REQUEST_TIME, VIOLATION_TIME)
        )

    return sweep(
        timeline,
        [ACCOUNT],
        _earliest_first(REQUEST_ID, VIOLATION_ID),
        {
            "_requests": running_count(is_request),
            "_violations": running_count(~is_request),
        },
        {"_highest_lead": running_max(surplus)},
        per_key=build_pairs,
    )


def _filter_matchable(
    rows: DataFrame, key: str = ACCOUNT, time: str = VIOLATION_TIME
) -> DataFrame:
    return rows.filter(has_account(key) & col(time).isNotNull())


def _union_events(requests: DataFrame, violations: DataFrame) -> DataFrame:
    return requests.withColumn(_IS_REQUEST, lit(True)).unionByName(
        violations.withColumn(_IS_REQUEST, lit(False)), allowMissingColumns=True
    )


def _latest_first(
    *tie_breakers: str, violation_time: Column | str = VIOLATION_TIME
) -> list[Descending | str]:
    """Return a descending time order in which only strictly later violations precede a request."""
    return [
        Descending(coalesce(REQUEST_TIME, violation_time)),
        Descending(_IS_REQUEST),
        *tie_breakers,
    ]


def _earliest_first(*tie_breakers: str) -> list[Column | str]:
    """Return an ascending time order in which only strictly earlier requests precede a violation."""
    return [coalesce(REQUEST_TIME, VIOLATION_TIME), _IS_REQUEST, *tie_breakers]
