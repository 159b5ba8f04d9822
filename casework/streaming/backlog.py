"""Streaming count of open requests per property."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from casework.defaults import AGENCY, YEAR
from casework.functions.rules import has_account, is_open
from casework.operators.joins import KeySet
from casework.schemas import (
    ACCOUNT,
    ADDRESS_CACHE,
    ARRIVAL,
    PREVIOUS_ACCOUNT,
    REQUEST_ID,
    REQUEST_TIME,
    TableSpec,
)
from casework.sources.feeds import REQUESTS
from casework.sources.warehouse import Warehouse, open_stored_table
from casework.streaming.merging import (
    upsert_latest,
    get_affected_accounts,
    with_batch_account,
)
from casework.streaming.runner import AVAILABLE_NOW, Pace, run_stream, stream_feed

CURRENT_REQUESTS = TableSpec(
    "current_requests",
    (REQUEST_ID,),
    {
        REQUEST_ID: "string",
        "status": "string",
        ACCOUNT: "string",
        REQUEST_TIME: "timestamp",
        ARRIVAL: "bigint",
        PREVIOUS_ACCOUNT: "string",
    },
    sought_by=ACCOUNT,
)

OPEN_BACKLOG = TableSpec(
    "open_backlog",
    (ACCOUNT,),
    {ACCOUNT: "string", "open_requests": "bigint", "oldest_open_at": "timestamp"},
)


def stream_open_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    agency: str = AGENCY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the count of open requests per property as requests close and reopen.

    A request's latest delivery determines its status and address. Each micro-batch recomputes the
    counts for its requests' current and previous accounts, and deletes accounts with no open
    requests.
    """
    warehouse = Warehouse(spark, output_dir)
    requests = warehouse.table(CURRENT_REQUESTS)
    backlog = warehouse.table(OPEN_BACKLOG)
    cache = open_stored_table(spark, data_dir, ADDRESS_CACHE)

    def process_batch(batch: DataFrame) -> None:
        accounts = get_affected_accounts(
            upsert_latest(requests, with_batch_account(batch, cache), ARRIVAL)
        )
        affected_keys = KeySet(accounts, ACCOUNT) if backlog.exists() else None
        # Union in the affected accounts so that those with no open requests get a count of 0.
        counts = (
            requests.read(affected_keys)
            .filter(is_open() & has_account())
            .unionByName(accounts, allowMissingColumns=True)
            .groupBy(ACCOUNT)
            .agg(
                count(REQUEST_ID).alias("open_requests"),
                F.min(REQUEST_TIME).alias("oldest_open_at"),
            )
        )
        backlog.upsert(counts, remove=col("open_requests") == 0)

    deliveries = (
        stream_feed(spark, data_dir, REQUESTS, pace)
        .filter(REQUESTS.qualifies(year, agency))
        .select(ARRIVAL, *REQUESTS.stored.columns)
    )
    run_stream(deliveries, warehouse, "open_backlog", process_batch, pace)
    return backlog.read()
