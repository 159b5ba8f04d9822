"""Paginated reads of feeds and stored tables, and timestamp normalisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, isnotnull

from casework.defaults import AGENCY, PAGE_SIZE, YEAR
from casework.functions.times import in_year
from casework.operators.ordered import with_row_index, page
from casework.schemas import ARRIVAL, CODE_VIOLATIONS, VIOLATION_ID
from casework.sources.endpoint import PagedEndpoint
from casework.sources.feeds import REQUESTS, TIME_TEXT, VIOLATIONS, Feed, union_feeds
from casework.sources.warehouse import read_stored


def scan_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    agency: str = AGENCY,
    page_size: int = PAGE_SIZE,
    endpoint: PagedEndpoint | None = None,
) -> DataFrame:
    """Read an agency's requests for one year in id order, with their page offset and position.

    The ordering is total, so no row is skipped or repeated between pages. Reads from ``endpoint``
    if given, and otherwise from the feed table.
    """
    return _scan_feed(spark, data_dir, REQUESTS, year, agency, page_size, endpoint)


def scan_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    page_size: int = PAGE_SIZE,
    endpoint: PagedEndpoint | None = None,
) -> DataFrame:
    """Read the violations for one year in id order, with their page offset and position.

    Reads from ``endpoint`` if given, and otherwise from the feed table. Any HTTP error or timeout
    from the endpoint fails the read.
    """
    return _scan_feed(spark, data_dir, VIOLATIONS, year, None, page_size, endpoint)


def ordered_page(
    spark: SparkSession, data_dir: str, *, offset: int = 500, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the stored violations in id order; ``row_no`` is the global row number."""
    violations = read_stored(spark, data_dir, CODE_VIOLATIONS)
    return page(violations, VIOLATION_ID, offset, limit, "row_no")


def event_times(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Parse the mixed-format timestamps of all feed records and flag those within ``year``."""

    def read_event_times(feed: Feed) -> DataFrame:
        records = feed.read(spark, data_dir)
        return records.select(ARRIVAL, col(feed.time).alias("event_time")).distinct()

    times = union_feeds(spark, read_event_times)
    return times.withColumn(
        "in_window", isnotnull("event_time") & in_year("event_time", year)
    )


def _scan_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    year: int,
    agency: str | None,
    page_size: int,
    endpoint: PagedEndpoint | None,
) -> DataFrame:
    if endpoint:
        df = endpoint.deliveries(spark, feed, year, agency, page_size)
        df = df.withColumn("number", col(ARRIVAL))
    else:
        df = feed.read(spark, data_dir).filter(in_year(feed.time, year))
        if feed.agency:
            df = df.filter(col(feed.agency) == agency)
        df = df.withColumn(feed.time, col(TIME_TEXT)).select(
            ARRIVAL, *feed.stored.columns
        )
        df = with_row_index(df.distinct(), [asc_nulls_last(feed.id), ARRIVAL], "number")
    position = col("number") % page_size
    return df.select(
        ARRIVAL,
        (col("number") - position).alias("page_offset"),
        position.cast("int").alias("page_position"),
        *feed.stored.columns,
    )
