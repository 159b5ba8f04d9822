"""Streaming jobs over address lookup responses.

Both are streaming aggregations: Spark's state store holds one small row per key, and each
micro-batch writes only the keys that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from casework.functions.rules import percent
from casework.functions.times import utc_hour
from casework.schemas import ACCOUNT, ADDRESS, LOOKUP_RESPONSES, TableSpec
from casework.sources.inputs import stream_input
from casework.sources.lookups import with_lookup_result
from casework.sources.warehouse import Warehouse
from casework.streaming.runner import AVAILABLE_NOW, Pace, run_stream

LIVE_ADDRESS_CACHE = TableSpec(
    "live_address_cache",
    (ADDRESS,),
    {
        ADDRESS: "string",
        "response_id": "bigint",
        ACCOUNT: "string",
        "updated_at": "timestamp",
        "attempts": "bigint",
    },
)

LOOKUP_HEALTH = TableSpec(
    "lookup_health",
    ("hour_start",),
    {
        "hour_start": "timestamp",
        "calls": "bigint",
        "found": "bigint",
        "not_found": "bigint",
        "errors": "bigint",
        "pct_errors": "double",
    },
)

# RocksDB keeps streaming state on the executors' local disks instead of the JVM heap.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_address_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    state_partitions: int | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest lookup result and the number of ``attempts`` for each address.

    State grows with the number of distinct addresses. ``state_partitions`` defaults to the
    session's shuffle partition count and cannot change after the stream's first run.
    """
    cache = (
        _stream_lookup_results(spark, data_dir, pace)
        .groupBy(ADDRESS)
        .agg(
            F.max("response_id").alias("response_id"),
            max_by(ACCOUNT, "response_id").alias(ACCOUNT),
            max_by("fetched_at", "response_id").alias("updated_at"),
            count("*").alias("attempts"),
        )
    )
    conf = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
    if state_partitions:
        conf["spark.sql.shuffle.partitions"] = state_partitions
    return _maintain_aggregate_table(
        cache, Warehouse(spark, output_dir), LIVE_ADDRESS_CACHE, pace, conf
    )


def stream_lookup_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track hourly lookup hits and errors to detect outages before failed lookups are cached."""
    status = col("lookup_status")
    hourly_stats = (
        _stream_lookup_results(spark, data_dir, pace)
        .groupBy(utc_hour("fetched_at").alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if(status == "found").alias("found"),
            count_if(status == "not_found").alias("not_found"),
            count_if(status == "error").alias("errors"),
        )
        .withColumn("pct_errors", percent("errors", "calls"))
    )
    # Partial aggregation leaves one row per hour in each task, so few state partitions are needed.
    conf = {"spark.sql.shuffle.partitions": 4}
    return _maintain_aggregate_table(
        hourly_stats, Warehouse(spark, output_dir), LOOKUP_HEALTH, pace, conf
    )


def _stream_lookup_results(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return with_lookup_result(
        stream_input(spark, data_dir, LOOKUP_RESPONSES, pace.files_per_batch)
    )


def _maintain_aggregate_table(
    aggregate_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    pace: Pace,
    conf: dict,
) -> DataFrame:
    table = warehouse.table(spec)
    run_stream(aggregate_df, warehouse, spec.name, table.upsert, pace, conf)
    return table.read()
