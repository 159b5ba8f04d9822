"""Parse and load the landed pages of paginated downloads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from casework.functions.times import parse_timestamp
from casework.operators.joins import lookup_join
from casework.operators.lineage import (
    ObservedMetrics,
    eager_checkpoint,
    materialize_to_parquet,
)
from casework.operators.versions import first_version
from casework.plans.ingestion.loads import LoadCounts
from casework.session import run_concurrently
from casework.sources.feeds import REQUESTS, VIOLATIONS, Feed
from casework.sources.inputs import read_input_strict, read_input
from casework.sources.pages import entry_table_spec, explode_pages, get_rejected_entries
from casework.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def decode_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid request pages into one row per record, with its page id and position."""
    return _decode_pages(spark, data_dir, REQUESTS)


def decode_violation_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid violation pages into one row per record, skipping pages with an HTTP error."""
    return _decode_pages(spark, data_dir, VIOLATIONS)


def load_request_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the requests table from landed pages, and return it.

    Each download is loaded up to its first empty or malformed page, regardless of HTTP status.
    Records before that page are kept, and a restarted download adds the rest.
    """
    warehouse = Warehouse(spark, output_dir)
    load_pages(warehouse, REQUESTS, read_input_strict(spark, data_dir, REQUESTS.pages))
    return warehouse.table(REQUESTS.stored).read()


def load_violation_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the violations table from landed pages, and return it.

    Each download is loaded up to its first empty page, malformed page, HTTP error or timeout.
    Records before that page are kept, and a restarted download adds the rest.
    """
    warehouse = Warehouse(spark, output_dir)
    load_pages(
        warehouse, VIOLATIONS, read_input_strict(spark, data_dir, VIOLATIONS.pages)
    )
    return warehouse.table(VIOLATIONS.stored).read()


def load_pages(warehouse: Warehouse, feed: Feed, pages: DataFrame) -> LoadCounts:
    """Quarantine invalid entries and insert the earliest record for each new id.

    Only records before a download's first empty or invalid page are loaded.
    """
    entries = eager_checkpoint(explode_pages(pages, feed))
    observed = ObservedMetrics(
        _filter_before_empty_page(entries).dropna(subset=feed.id), fetched=count("*")
    )
    earliest = first_version(observed.rows, [feed.id], "page_id", "record_no")
    table = warehouse.table(feed.stored)
    inserted_count, _ = run_concurrently(
        warehouse.spark,
        lambda: table.insert_absent(
            earliest.withColumn(feed.time, parse_timestamp(feed.time))
        ),
        lambda: quarantine_entries(warehouse, feed, entries),
    )
    counts = LoadCounts(observed.totals()["fetched"], inserted_count)
    log.info("%s: fetched %d records, added %d", feed.name, *counts)
    return counts


def quarantine_entries(warehouse: Warehouse, feed: Feed, entries: DataFrame) -> None:
    """Idempotently quarantine invalid pages and records without an id."""
    rejected = get_rejected_entries(entries, feed).hint("rebalance")
    quarantined_count = warehouse.quarantine(entry_table_spec(feed)).insert_absent(
        rejected
    )
    log.info("%s: quarantined %d pages and records", feed.name, quarantined_count)


def _filter_before_empty_page(entries: DataFrame) -> DataFrame:
    """Keep the records that precede each download's first page with no records."""
    first_empty_pages = materialize_to_parquet(
        entries.filter(isnull("record_no"))
        .groupBy("download_id")
        .agg(F.min("page_id").alias("stop_page"))
    )
    return lookup_join(entries, first_empty_pages, "download_id").filter(
        isnull("stop_page") | (col("page_id") < col("stop_page"))
    )


def _decode_pages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    entries = explode_pages(read_input(spark, data_dir, feed.pages), feed)
    return entries.dropna(subset="record_no").select(
        "page_id", "record_no", *feed.stored.columns
    )
