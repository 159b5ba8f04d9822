"""Capture plans and metrics for every query a code block executes, including intermediate ones."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Operators that compare every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with each executed physical plan's description."""
    plans: list[str] = []
    with _capture_executions(spark) as executions:
        yield plans
    plans += [execution.physicalPlanDescription() for execution in executions]


def capture_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture each Parquet scan's row count in a list populated when the ``with`` block exits."""
    return _capture_metric_values(spark, "Scan parquet", "number of output rows")


def capture_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture each shuffle write's row count in a list populated when the ``with`` block exits."""
    return _capture_metric_values(spark, "Exchange", "shuffle records written")


@contextmanager
def _capture_metric_values(
    spark: SparkSession, operator: str, name: str
) -> Iterator[list[int]]:
    counts: list[int] = []
    with _capture_executions(spark) as executions:
        yield counts
    store = _get_status_store(spark)
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution_id in (execution.executionId() for execution in executions):
        metrics_text = store.executionMetrics(execution_id).mkString("|")
        for node in as_list(store.planGraph(execution_id).allNodes()):
            for metric in (
                as_list(node.metrics()) if node.name().startswith(operator) else []
            ):
                if metric.name() == name:
                    matches = re.findall(
                        rf"\b{metric.accumulatorId()} -> ([\d,]+)", metrics_text
                    )
                    counts += [int(digits.replace(",", "")) for digits in matches]


def _get_status_store(spark: SparkSession):
    return spark._jsparkSession.sharedState().statusStore()


@contextmanager
def _capture_executions(spark: SparkSession) -> Iterator[list]:
    store = _get_status_store(spark)

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        history = store.executionsList()
        return 0 if history.isEmpty() else history.last().executionId() + 1

    executions = []
    start_id = get_next_execution_id()
    yield executions
    optional_executions = map(store.execution, range(start_id, get_next_execution_id()))
    executions += [
        execution.get() for execution in optional_executions if execution.isDefined()
    ]
