"""Test the generic operators against brute-force results on data with a skewed key."""

import itertools
import random
import threading

import pytest
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from casework.operators import lineage, ordered
from casework.operators.components import connected_components
from casework.operators.joins import KeySet
from casework.operators.one_edit import one_edit_join
from casework.operators.ordered import (
    Descending,
    with_row_index,
    page,
    running_max,
    running_sum,
    sweep,
)
from casework.operators.timeline import join_later_violations
from casework.plans.outcomes import get_resolved_requests
from casework.schemas import (
    ACCOUNT,
    REQUEST_ID,
    REQUEST_TIME,
    VIOLATION_ID,
    VIOLATION_TIME,
)
from casework.session import run_concurrently
from casework.sources.warehouse import read_state
from tests.compare import assert_results_equal, sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", None, None, "a", "b", "c"]
    rows = [
        (rng.choice(keys), n, rng.choice([None, *range(-9, 9)])) for n in range(1500)
    ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, n int, value int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_sweep_matches_window_functions(skewed, settings, keys, adaptive):
    window = Window.partitionBy(*keys).orderBy(desc("n"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.withColumn("sum", zeroifnull(F.sum("value").over(window)))
    expected = expected.withColumn("peak", F.max("sum").over(window))
    steps = {"sum": running_sum("value")}, {"peak": running_max("sum")}
    with settings(
        {"spark.sql.adaptive.enabled": adaptive, "spark.sql.shuffle.partitions": "23"}
    ):
        assert_results_equal(sweep(skewed, keys, [Descending("n")], *steps), expected)


def test_sweep_without_hot_key_starts_sums_at_zero(skewed):
    result_df = sweep(
        skewed, ["n"], ["value"], {"sum": running_sum("n"), "peak": running_max("n")}
    )
    assert set(sorted_rows(result_df.select("sum", "peak"))) == {(0, None)}


def test_row_index_is_contiguous_across_partitions(skewed):
    indexed_df = with_row_index(skewed, [desc("n")], "number").select("n", "number")
    assert sorted_rows(indexed_df) == [(n, 1499 - n) for n in range(1500)]


@pytest.mark.parametrize("max_top_rows", [10, 10_000])
def test_pagination_within_and_beyond_top_rows_limit(skewed, monkeypatch, max_top_rows):
    monkeypatch.setattr(ordered, "MAX_TOP_ROWS", max_top_rows)
    page_df = page(skewed, "n", 1490, 20, "place").select("n", "place")
    assert sorted_rows(page_df) == [(n, n + 1) for n in range(1490, 1500)]


@pytest.mark.parametrize("max_top_rows", [10, 10_000])
@pytest.mark.parametrize("tasks", [1, 20])
def test_pagination_over_unsorted_partitions(skewed, monkeypatch, max_top_rows, tasks):
    monkeypatch.setattr(ordered, "MAX_TOP_ROWS", max_top_rows)
    page_df = page(skewed.repartition(tasks), "n", 10, 20, "place").select("n", "place")
    assert sorted_rows(page_df) == [(n, n + 1) for n in range(10, 30)]


@pytest.mark.parametrize("max_bytes", [0, 10_000])
def test_key_set_is_broadcast_only_when_small(skewed, settings, max_bytes):
    keys = KeySet(skewed.filter("key IS NULL OR key < 'c'"), "key", max_bytes)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = keys.keep(skewed)
        assert_results_equal(filtered_df, skewed.filter("key < 'c'"))
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == (max_bytes > 0)


@pytest.mark.parametrize(
    "keys",
    [
        "-10L, 9L, 10L",
        "'', '9', CAST(X'FF' AS STRING)",
        "DATE'0000-12-31', DATE'2025-01-01', DATE'+10000-01-01'",
    ],
)
def test_key_set_range_bounds_are_inclusive(spark, keys):
    df = spark.sql(f"SELECT * FROM posexplode(array({keys})) AS keys (place, key)")
    for positions in ([0, 2], [1], []):
        keys = KeySet(df.filter(col("place").isin(positions)), "key")
        for filtered_df in (keys.keep(df), keys.seek(df)):
            assert (
                sorted(row.place for row in filtered_df.select("place").collect())
                == positions
            )


def test_metrics_are_computed_when_observation_times_out(skewed, monkeypatch):
    released = threading.Event()
    monkeypatch.setattr(lineage, "OBSERVATION_WAIT_SECONDS", 0.1)
    monkeypatch.setattr(
        Observation, "get", property(lambda _: released.wait(60) and {})
    )
    assert lineage.checkpoint_with_metrics(skewed, top=F.max("n"))[1] == {"top": 1499}
    released.set()


def test_join_later_violations_is_independent_of_block_size(spark, awkward_dir):
    requests, cache, violations = read_state(spark, awkward_dir)
    requests = get_resolved_requests(requests, cache)
    join_condition = (requests[ACCOUNT] == violations[ACCOUNT]) & (
        col(VIOLATION_TIME) > col(REQUEST_TIME)
    )
    assert_results_equal(
        join_later_violations(requests, violations, block_size=3).select(
            REQUEST_ID, VIOLATION_ID
        ),
        requests.join(violations, join_condition, "left").select(
            REQUEST_ID, VIOLATION_ID
        ),
    )


def test_connected_components_of_long_chains_and_large_stars(spark, settings):
    names = [f"{number:04d}" for number in random.Random(5).sample(range(1300), 1300)]
    chain = names[:800]
    star = names[800:1290]
    isolated = names[1290:]
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (isolated[0],) * 2,
    ]
    nodes_df = spark.createDataFrame([(name,) for name in names], "node string")
    # Limit each task to a small part of the graph to force many iterations.
    edges_df = spark.createDataFrame(edges * 2, ["node", "other"])
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        result_df = connected_components(nodes_df, edges_df, edges_at_once=100)
    groups = [chain, star, *([name] for name in isolated)]
    assert sorted_rows(result_df) == sorted(
        (n, min(group), len(group)) for group in groups for n in group
    )


def test_one_edit_join_returns_exactly_the_pairs_at_edit_distance_one(spark):
    alphabet = "aA\U0001f3da"
    texts = [
        "".join(t)
        for length in range(5)
        for t in itertools.product(alphabet, repeat=length)
    ]
    texts += [
        "a" * 400 + middle + "A" * 400 for middle in ("", "a", "\U0001f3da", "Aa")
    ]

    def get_single_edits(text):
        splits = [(text[:n], text[n:]) for n in range(len(text) + 1)]
        edits = {
            a + c + b[skip:]
            for a, b in splits
            for c in ("", *alphabet)
            for skip in (0, 1)
        }
        return edits - {text}

    df = spark.createDataFrame([(text,) for text in texts], "left string")
    pairs = one_edit_join(df, "left", df.toDF("right"), "right")
    assert sorted_rows(pairs) == sorted(
        (a, b) for a in texts for b in get_single_edits(a) & set(texts)
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
