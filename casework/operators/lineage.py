"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OBSERVATION_WAIT_SECONDS = 30.0

# Directories created in the innermost active ``scratch_scope``, if any.
_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not base_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="casework-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str = "scratch") -> str:
    """Return a ``new_checkpoint_path`` that the enclosing ``scratch_scope``, if any, cleans up."""
    path = new_checkpoint_path(spark, purpose)
    _scratch_dirs.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's checkpoints and scratch directories on exit, including on failure.

    The block must write its results elsewhere, because DataFrames backed by its scratch data
    become unreadable once it exits.
    """
    scratch_paths: list[str] = []
    token = _scratch_dirs.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for path in scratch_paths:
            # Best-effort cleanup: a leftover directory only wastes space, so don't fail the job.
            with suppress(Py4JError):
                hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                    hadoop_path, True
                )


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint eagerly so that later actions see the same rows without recomputing them."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scratch_paths := _scratch_dirs.get(None)) is not None:
        scratch_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


class ObservedMetrics:
    """Aggregate metrics collected as a side effect of an action on ``rows``.

    Spark reports them in a listener event, which a busy application may drop, and omits them if
    the optimizer prunes that part of the plan. In either case a separate job computes them.
    """

    def __init__(self, rows: DataFrame, /, **aggregates: Column) -> None:
        self._unobserved = rows
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    def totals(self, materialized_df: DataFrame | None = None) -> dict[str, Any]:
        """Return the metric values after the action has completed.

        ``materialized_df`` is a copy of the same rows that is cheaper for the fallback job to read.
        """
        metrics: dict[str, Any] = {}

        def wait_for_metrics() -> None:
            with suppress(Py4JError):
                metrics.update(self._observation.get)

        thread = threading.Thread(target=wait_for_metrics, daemon=True)
        thread.start()
        thread.join(OBSERVATION_WAIT_SECONDS)
        rows = self._unobserved if materialized_df is None else materialized_df
        return metrics or rows.agg(*self._aggregates).first().asDict()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return an ``eager_checkpoint`` of the rows and aggregates computed in the same pass."""
    metrics = ObservedMetrics(rows, **aggregates)
    checkpointed_df = eager_checkpoint(metrics.rows)
    return checkpointed_df, metrics.totals(checkpointed_df)


def materialize_to_parquet(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize like ``eager_checkpoint``, but to Parquet so the planner sees the actual size.

    A checkpoint inherits the size estimate of its source plan. That makes Spark shuffle a large
    table to join it to a result that is actually tiny, and in iterative joins the estimates grow
    without bound. Filters on ``partition_cols`` benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
