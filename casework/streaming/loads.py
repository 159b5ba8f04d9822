"""Streaming jobs that maintain the request, violation and daily volume tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from casework.defaults import AGENCY, YEAR
from casework.functions.times import parse_timestamp, utc_date
from casework.operators.joins import KeySet, lookup_join
from casework.operators.lineage import eager_checkpoint
from casework.plans.ingestion.loads import quarantine_deliveries
from casework.plans.ingestion.page_loads import quarantine_entries
from casework.schemas import (
    ARRIVAL,
    CODE_VIOLATIONS,
    PREVIOUS_ACCOUNT,
    REQUEST_ID,
    SERVICE_REQUESTS,
    TableSpec,
)
from casework.session import run_concurrently
from casework.sources.feeds import REQUESTS, VIOLATIONS, Feed
from casework.sources.inputs import stream_input
from casework.sources.pages import explode_pages
from casework.sources.warehouse import Warehouse
from casework.streaming.merging import upsert_earliest
from casework.streaming.runner import (
    AVAILABLE_NOW,
    VersionCheckpoint,
    Pace,
    run_stream,
    stream_feed,
    stream_load,
)

# Table specs with the extra bookkeeping columns that streams need. Batch jobs do not see those.
STREAM_TABLE_SPECS = {
    REQUESTS.name: SERVICE_REQUESTS.with_bookkeeping(ARRIVAL),
    VIOLATIONS.name: CODE_VIOLATIONS.with_bookkeeping(ARRIVAL, PREVIOUS_ACCOUNT),
}
PAGED_VIOLATIONS = CODE_VIOLATIONS.with_bookkeeping("page_id", "record_no")

_DAY_AND_AGENCY = {"request_date": "date", "agency_responsible": "string"}
SEEN_DELIVERIES = TableSpec(
    "seen_deliveries",
    (ARRIVAL,),
    {ARRIVAL: "bigint", REQUEST_ID: "string", **_DAY_AND_AGENCY},
    sought_by=REQUEST_ID,
)
DAILY_VOLUME = TableSpec(
    "daily_volume",
    tuple(_DAY_AND_AGENCY),
    {**_DAY_AND_AGENCY, "requests": "bigint", "deliveries": "bigint"},
)


def stream_load_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    agency: str = AGENCY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the request feed into a table, keeping the earliest version of each request."""
    warehouse = Warehouse(spark, output_dir)
    deliveries = stream_load(spark, data_dir, REQUESTS, year, agency, pace)
    run_stream(
        deliveries,
        warehouse,
        "requests",
        partial(load_batch, warehouse, REQUESTS),
        pace,
    )
    return warehouse.table(SERVICE_REQUESTS).read()


def stream_violation_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream violation pages into a table, keeping the earliest record of each violation.

    A failed page is quarantined without blocking other pages, even those from the same download.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = VIOLATIONS

    def process_batch(entries: DataFrame) -> None:
        quarantine_entries(warehouse, feed, entries)
        records = entries.dropna(subset=feed.id).withColumn(
            feed.time, parse_timestamp(feed.time)
        )
        upsert_earliest(
            warehouse.table(PAGED_VIOLATIONS), records, "page_id", "record_no"
        )

    pages = stream_input(spark, data_dir, feed.pages, pace.files_per_batch)
    run_stream(
        explode_pages(pages, feed), warehouse, "violation_pages", process_batch, pace
    )
    return warehouse.table(CODE_VIOLATIONS).read()


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain exact counts of distinct requests and deliveries per day and agency.

    Processed deliveries are stored in a table for deduplication. Each micro-batch looks up only its
    own request IDs there and increments the counts with the new deliveries. If a batch is
    interrupted, the counts for all days are recomputed.
    """
    warehouse = Warehouse(spark, output_dir)
    seen_table = warehouse.table(SEEN_DELIVERIES)
    volume_table = warehouse.table(DAILY_VOLUME)
    checkpoint = VersionCheckpoint(warehouse, "daily_volume", seen_table, volume_table)
    group_cols = DAILY_VOLUME.key

    def aggregate_volume(deliveries: DataFrame, request_id: Column) -> DataFrame:
        counts = count_distinct(request_id).alias("requests"), count("*").alias(
            "deliveries"
        )
        return deliveries.groupBy(*group_cols).agg(*counts)

    def process_batch(batch: DataFrame) -> None:
        if checkpoint.is_current():
            seen_df = seen_table.read(KeySet(batch, REQUEST_ID))
            new_df = eager_checkpoint(
                batch.distinct().join(seen_df, ARRIVAL, "left_anti")
            )
            seen_requests_df = seen_df.select(
                REQUEST_ID, *group_cols, lit(True).alias("is_repeat")
            ).distinct()
            flagged_df = lookup_join(new_df, seen_requests_df, REQUEST_ID, *group_cols)
            increments_df = aggregate_volume(
                flagged_df, when(isnull("is_repeat"), col(REQUEST_ID))
            )
            existing_df = volume_table.read(KeySet(new_df, "request_date"))
            sums = (F.sum(name).alias(name) for name in ("requests", "deliveries"))
            seen_table.append(new_df)
            volume_table.upsert(
                increments_df.unionByName(existing_df).groupBy(*group_cols).agg(*sums)
            )
        else:
            seen_table.insert_absent(batch.distinct())
            volume_table.replace(aggregate_volume(seen_table.read(), col(REQUEST_ID)))
        checkpoint.save()

    deliveries = (
        stream_feed(spark, data_dir, REQUESTS, pace)
        .filter(REQUESTS.qualifies())
        .withColumn("request_date", utc_date(REQUESTS.time))
        .fillna({REQUESTS.agency: ""})
        .select(*SEEN_DELIVERIES.columns)
    )
    run_stream(deliveries, warehouse, "daily_volume", process_batch, pace)
    return volume_table.read()


def load_batch(warehouse: Warehouse, feed: Feed, batch: DataFrame) -> DataFrame:
    """Upsert one feed's qualifying rows from a micro-batch and quarantine its rejected rows.

    Returns the stored rows for the qualifying IDs.
    """
    qualifying_df, rejected_df = feed.split_load(batch)
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_earliest(
            warehouse.table(STREAM_TABLE_SPECS[feed.name]), qualifying_df, ARRIVAL
        ),
        lambda: rejected_df.isEmpty()
        or quarantine_deliveries(warehouse, feed, rejected_df),
    )
    return stored_df
