"""Check executed query plans for the properties needed to scale to a large cluster."""

import re
from collections import Counter
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from casework.operators import ordered, timeline
from casework.operators.joins import SKEW_FACTOR_SETTING, KeySet, lookup_join
from casework.operators.lineage import CHECKPOINT_SETTING, get_checkpoint_dir
from casework.operators.ordered import running_sum
from casework.operators.timeline import count_later_violations, join_later_violations
from casework.plans.addresses.cache import lookup_addresses
from casework.plans.addresses.resolution import requests_per_address
from casework.plans.reports.summary import request_summary
from casework.plans.runs.end_to_end import run
from casework.schemas import (
    ACCOUNT,
    REQUEST_ID,
    REQUEST_TIME,
    VIOLATION_ID,
    VIOLATION_TIME,
)
from casework.sources import lookups
from casework.sources.warehouse import Warehouse, read_state
from tests.compare import assert_results_equal, run_reference_sql
from tests.plans import UNSCALABLE_OPERATORS, executed_plans


def final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark, settings):
    key = (
        when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string")).alias("key")
    )
    df = spark.range(40_000, numPartitions=8).select(key, xxhash64("id").alias("value"))
    small_cluster_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def get_plan(join_fn) -> str:
        joined = join_fn(df, df.groupBy("key").count())
        return final_plan(joined.groupBy("key").agg(F.max("value"), F.max("count")))

    with settings(small_cluster_conf):
        assert "skew=true" not in get_plan(
            lambda left, right: left.join(right, "key", "left")
        )
        assert "skew=true" in get_plan(
            lambda left, right: lookup_join(left, right, "key")
        )


@pytest.mark.parametrize("instants", [1, 100_000])
def test_single_account_is_distributed_evenly_across_partitions(spark, instants):
    """An equivalent join would compare ten billion pairs in a single task."""
    num_rows = 100_000
    df = spark.range(num_rows).withColumn(ACCOUNT, lit("007"))
    epoch_seconds = col("id") % instants
    requests = df.withColumn(REQUEST_TIME, timestamp_seconds(epoch_seconds))
    violations = df.withColumn(VIOLATION_TIME, timestamp_seconds(epoch_seconds + 1))
    counts = count_later_violations(
        requests.withColumnRenamed("id", REQUEST_ID),
        violations.withColumnRenamed("id", VIOLATION_ID),
    )
    task_stats = counts.groupBy(spark_partition_id()).agg(
        count("*"), F.sum("violation_count")
    )
    _, rows_per_task, pairs_per_task = zip(*task_stats.collect(), strict=True)
    assert sum(pairs_per_task) == (
        num_rows * num_rows if instants == 1 else num_rows * (num_rows + 1) // 2
    )
    assert max(rows_per_task) < 0.4 * num_rows


@pytest.mark.parametrize("keys", [["key"], []])
def test_sweep_plan_size_does_not_grow_with_partition_count(spark, settings, keys):
    df = spark.range(5_000).withColumn("key", col("id") % 3)

    def get_plans(num_partitions: int) -> str:
        with settings({"spark.sql.shuffle.partitions": num_partitions}), executed_plans(
            spark
        ) as plans:
            ordered.sweep(df, keys, ["id"], {"sum": running_sum("id")}).collect()
        return "".join(plans)

    baseline_plans = get_plans(16)
    scaled_plans = get_plans(128)
    assert len(scaled_plans) < 1.2 * len(baseline_plans)
    assert not UNSCALABLE_OPERATORS.search(scaled_plans)


def test_many_range_boundaries_balance_single_key_and_preserve_order(spark, settings):
    num_rows, num_partitions = 60_000, 300
    large_cluster_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(large_cluster_conf):
        result_df = ordered.sweep(
            spark.range(num_rows), [], ["id"], {"before": running_sum(lit(1))}
        )
        rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.id, row.before) for row in rows) == [
        (n, n) for n in range(num_rows)
    ]
    assert (
        max(Counter(row.task for row in rows).values()) < 3 * num_rows / num_partitions
    )


def test_join_later_violations_sweeps_only_accounts_with_requests(spark, monkeypatch):
    df = spark.range(1_000).withColumn(ACCOUNT, (col("id") % 100).cast("string"))
    df = df.withColumn("time", timestamp_seconds("id"))
    requests = df.filter("id IN (0, 99)").toDF(REQUEST_ID, ACCOUNT, REQUEST_TIME)
    monkeypatch.setattr(timeline, "sweep", sweep_spy := Mock(wraps=timeline.sweep))
    assert (
        join_later_violations(
            requests, df.toDF(VIOLATION_ID, ACCOUNT, VIOLATION_TIME)
        ).count()
        == 18
    )
    assert sweep_spy.call_args.args[0].count() == 2 + 20


def test_key_set_range_filter_is_pushed_down_to_scan(spark, city_dir, settings):
    keys = KeySet(spark.range(500, 600).toDF(VIOLATION_ID), VIOLATION_ID)
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        filtered_df = keys.keep(read_state(spark, city_dir).violations)
        plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        f"GreaterThanOrEqual({VIOLATION_ID},500), LessThanOrEqual({VIOLATION_ID},599)"
        in plan
    )


def test_summary_avoids_pairwise_join_and_prunes_id_columns(spark, city_dir):
    plan = final_plan(request_summary(spark, city_dir))
    assert f"partial_max({VIOLATION_TIME}" in plan
    assert not re.search(
        f"Window|NestedLoop|Cartesian|{REQUEST_ID}|{VIOLATION_ID}", plan
    )


def test_run_scans_each_feed_once_and_does_not_shuffle_body_column(
    spark, awkward_dir, settings
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), executed_plans(
        spark
    ) as plans:
        run(spark, awkward_dir)
    for feed in ("request_feed", "violation_feed"):
        assert sum(f"{feed}.parquet" in plan for plan in plans) == 1
    shuffle_inputs = [
        line for plan in plans for line in re.findall(r"\) Exchange\s+(Input .*)", plan)
    ]
    assert shuffle_inputs and not any("body#" in line for line in shuffle_inputs)
    assert (
        sum(
            bool(re.search(r"\) Exchange\s+Input .*_is_request", plan))
            for plan in plans
        )
        == 1
    )


def test_address_lookup_with_key_set_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "KeySet", partial(KeySet, max_bytes=0))
    assert_results_equal(
        lookup_addresses(spark, awkward_dir),
        run_reference_sql(lookup_addresses, awkward_dir),
    )


def test_lookup_join_lowers_skew_factor_unless_explicitly_set(spark, settings):
    def get_skew_factor_after_join() -> str:
        lookup_join(spark.range(1), spark.range(1), "id")
        return spark.conf.get(SKEW_FACTOR_SETTING)

    with settings({SKEW_FACTOR_SETTING: "7"}):
        assert get_skew_factor_after_join() == "7"
        spark.conf.unset(SKEW_FACTOR_SETTING)
        assert get_skew_factor_after_join() == "2"


def test_scratch_and_default_output_are_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in get_checkpoint_dir(spark)
    assert Warehouse(spark).root.startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
