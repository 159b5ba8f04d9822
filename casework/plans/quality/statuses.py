"""Request status history, which is lost in loads that keep only the first version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, stack, struct, when

from casework.operators.ordered import running_count, running_max, sweep
from casework.schemas import ARRIVAL, REQUEST_FEED, REQUEST_ID, TableSpec
from casework.sources.inputs import read_input
from casework.sources.warehouse import Warehouse

STATUS_HISTORY = TableSpec(
    "request_status_history",
    (REQUEST_ID, "version"),
    {
        REQUEST_ID: "string",
        "version": "int",
        "status": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "deliveries": "bigint",
    },
)


def request_status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 status history from each request's repeated deliveries.

    Consecutive deliveries with the same status form a ``version``, valid from its first download
    until the next version's. The current version has a null ``valid_to``.
    """
    table = Warehouse(spark, output_dir).table(STATUS_HISTORY)
    table.replace(
        _collapse_to_versions(_with_versions(read_input(spark, data_dir, REQUEST_FEED)))
    )
    return table.read()


def _with_versions(feed: DataFrame) -> DataFrame:
    """Add the ``previous`` delivery, the ``version`` and a ``starts`` flag for each new version."""
    deliveries = feed.dropna(subset=REQUEST_ID).select(
        REQUEST_ID, ARRIVAL, "fetched_at", "status"
    )
    is_new_version = isnull("previous") | ~col("previous.status").eqNullSafe(
        col("status")
    )
    with_previous = sweep(
        deliveries.distinct(),
        [REQUEST_ID],
        [ARRIVAL],
        {"previous": running_max(struct(ARRIVAL, "status"))},
        {"earlier_starts": running_count(is_new_version)},
    )
    version = (col("earlier_starts") + is_new_version.cast("int")).cast("int")
    return with_previous.withColumns({"starts": is_new_version, "version": version})


def _collapse_to_versions(deliveries: DataFrame) -> DataFrame:
    """Aggregate to one row per version. A version's first delivery also closes the previous one."""
    is_new_version = col("starts")
    version = col("version")
    fetched_at = col("fetched_at")
    current_row = (
        version,
        col("status"),
        when(is_new_version, fetched_at),
        lit(None),
        lit(1),
    )
    closing_row = (
        when(is_new_version, version - 1),
        col("previous.status"),
        lit(None),
        fetched_at,
        lit(0),
    )
    return (
        deliveries.select(REQUEST_ID, stack(lit(2), *current_row, *closing_row))
        .toDF(*STATUS_HISTORY.columns)
        .filter(version > 0)
        .groupBy(REQUEST_ID, "version", "status")
        .agg(
            F.max("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
