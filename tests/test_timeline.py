"""Test the timeline operators' shuffle behavior and compare edge-case results with brute force.

All IDs, addresses, accounts and timestamps in these tests are synthetic.
"""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)
from casework.operators.ordered import ExplodeSpec, running_sum, sweep
from casework.operators.timeline import (
    count_violations_in_windows,
    days_after,
    days_before,
    one_to_one,
)
from casework.schemas import (
    ACCOUNT,
    CODE_VIOLATIONS,
    REQUEST_ID,
    REQUEST_TIME,
    VIOLATION_ID,
)
from tests.compare import assert_results_equal, sorted_rows
from tests.made_up import at
from tests.plans import executed_plans, capture_shuffled_rows

START = at("2025-03-01")
RESOLVED_REQUESTS_DDL = (
    f"{REQUEST_ID} string, {ACCOUNT} string, {REQUEST_TIME} timestamp"
)
TIME_WINDOWS = {
    "before": days_before(7),
    "after": days_after(7),
    "cases": days_after(14, cases=True),
}


@pytest.fixture(scope="module")
def quiet(spark):
    """Build data for 2,000 accounts, each with one request and one violation a day later."""
    requests = [(str(n), str(n), START) for n in range(2_000)]
    violations = [(n, str(n), START + timedelta(1)) for n in range(2_000)]
    return make_dataframes(spark, requests, violations)


@pytest.fixture(scope="module")
def odd_rows():
    """Generate requests and violations skewed to one account, with nulls, ties and duplicates."""
    rng = random.Random(11)
    accounts = [*["busy"] * 100, *[None, ""] * 10, *map(str, range(300))]
    times = [
        START + timedelta(weeks=w, microseconds=m) for w in range(4) for m in (-1, 0, 1)
    ]

    def generate_rows(ids: list) -> list[tuple]:
        rows = [
            tuple(map(rng.choice, (ids, accounts, [None, *times]))) for _ in range(900)
        ]
        return rows + rows[:100]

    return generate_rows([*map(str, range(500))]), generate_rows([*range(500)])


def make_dataframes(spark, requests, violations):
    return (
        spark.createDataFrame(requests, RESOLVED_REQUESTS_DDL),
        spark.createDataFrame(violations, CODE_VIOLATIONS.ddl),
    )


def test_cases_are_not_shuffled_once_per_window_boundary(spark, quiet):
    with capture_shuffled_rows(spark) as shuffle_row_counts:
        counts = sorted_rows(
            count_violations_in_windows(*quiet, TIME_WINDOWS).select(*TIME_WINDOWS)
        )
    assert counts == [(0, 1, 1)] * 2_000
    grouping_rows, timeline_rows = 2_000, 4_000
    assert sum(shuffle_row_counts) == grouping_rows + timeline_rows


def test_sweep_does_not_shuffle_derived_sort_columns(spark, odd_rows):
    with executed_plans(spark) as plans:
        count_violations_in_windows(
            *make_dataframes(spark, *odd_rows), TIME_WINDOWS
        ).collect()
    shuffle_inputs = re.findall(r"\) Exchange\s+(Input .*)", "".join(plans))
    assert shuffle_inputs and not re.search(
        "_order_|_tie|_key", "".join(shuffle_inputs)
    )


def test_sweep_partitions_are_sized_by_exploded_row_count(spark):
    explode_spec = ExplodeSpec("copy", sequence(lit(1), lit(500)))
    result_df = sweep(
        spark.range(1_000),
        ["id"],
        ["copy"],
        {"sum": running_sum("copy")},
        copies=explode_spec,
    )
    task_stats = result_df.groupBy(spark_partition_id()).agg(count("*"), F.max("sum"))
    _, rows_per_task, sums = zip(*task_stats.collect(), strict=True)
    assert sum(rows_per_task) == 500_000 and max(sums) == sum(range(500))
    assert max(rows_per_task) < 100_000


def test_sweep_breaks_ties_by_row_hash(spark, odd_rows):
    df, _ = make_dataframes(spark, *odd_rows)
    window = Window.partitionBy(ACCOUNT).orderBy(REQUEST_TIME, xxhash64(*df.columns))
    assert_results_equal(
        sweep(df, [ACCOUNT], [REQUEST_TIME], {"before": running_sum(lit(1))}),
        df.withColumn("before", row_number().over(window).cast("bigint") - 1),
    )


def test_window_counts_match_brute_force_on_skewed_edge_cases(spark, odd_rows):
    requests, violations = odd_rows
    zero, week = timedelta(0), timedelta(7)

    def get_expected_counts(account, time) -> tuple[int, int, int]:
        deltas = [
            t - time
            for _, a, t in violations
            if account and time and t and a == account
        ]
        return (
            sum(-week <= delta < zero for delta in deltas),
            sum(zero < delta <= week for delta in deltas),
            len({delta for delta in deltas if zero < delta <= 2 * week}),
        )

    expected = [(*request, *get_expected_counts(*request[1:])) for request in requests]
    assert_results_equal(
        count_violations_in_windows(
            *make_dataframes(spark, requests, violations), TIME_WINDOWS
        ),
        spark.createDataFrame(
            expected, f"{RESOLVED_REQUESTS_DDL}, before long, after long, cases long"
        ),
    )


def test_one_to_one_reshuffles_only_hot_keys(spark, quiet, settings):
    hot_key_dfs = make_dataframes(
        spark,
        [(str(n), "busy", START) for n in range(2_000, 2_500)],
        [(n, "busy", START + timedelta(1)) for n in range(2_000, 2_500)],
    )
    requests, violations = (
        left.union(right) for left, right in zip(quiet, hot_key_dfs, strict=True)
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(no_coalesce_conf), capture_shuffled_rows(spark) as shuffle_row_counts:
        pairs = sorted_rows(
            one_to_one(requests, violations).select(VIOLATION_ID, REQUEST_ID)
        )
    assert pairs == [(n, str(n)) for n in range(2_500)]
    timeline_rows = 5_000
    hot_key_rows = 1_000
    subtotal_rows = 500
    assert (
        timeline_rows
        < sum(shuffle_row_counts)
        <= timeline_rows + hot_key_rows + subtotal_rows
    )


def test_one_to_one_matches_brute_force_on_skewed_edge_cases(spark, odd_rows):
    unmatched_requests, violations = (
        sorted(
            (time, record_id, account)
            for record_id, account, time in rows
            if account and time
        )
        for rows in odd_rows
    )
    expected = []
    for time, violation_id, account in violations:
        if oldest := next(
            (row for row in unmatched_requests if row[2] == account and row[0] < time),
            None,
        ):
            unmatched_requests.remove(oldest)
            expected.append((oldest[1], violation_id, account, oldest[0], time))
    pairs = one_to_one(*make_dataframes(spark, *odd_rows))
    assert_results_equal(pairs, spark.createDataFrame(expected, pairs.schema))


@pytest.mark.parametrize("keys", [[ACCOUNT], []])
def test_reordered_step_matches_second_sweep(spark, odd_rows, keys):
    df, _ = make_dataframes(spark, *odd_rows)
    first_step = [REQUEST_TIME], {"place": running_sum(lit(1))}
    second_step = [REQUEST_ID], {"sum": running_sum("place")}
    assert_results_equal(
        sweep(df, keys, *first_step, reordered=[second_step]),
        sweep(sweep(df, keys, *first_step), keys, *second_step),
    )


def test_one_to_one_sorts_by_original_id_columns(spark, odd_rows):
    plan = (
        one_to_one(*make_dataframes(spark, *odd_rows))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    sorts = re.findall(r"Sort \[.*_tie.*", plan)
    assert sorts and all(REQUEST_ID in sort and VIOLATION_ID in sort for sort in sorts)
