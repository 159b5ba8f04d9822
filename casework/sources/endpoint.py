"""Read a feed from a remote endpoint that returns paginated JSON for ``GET <url>?q=<SQL>``."""

import json
import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from casework.defaults import PAGE_SIZE
from casework.operators.lineage import eager_checkpoint, new_checkpoint_path
from casework.schemas import ARRIVAL
from casework.sources.feeds import REQUESTS, Feed
from casework.sources.pages import explode_pages
from casework.sources.transport import Transport, call, http_get

log = logging.getLogger(__name__)

_RESPONSE_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us", "UTC"),
        "page_offset": pa.int64(),
        "page_limit": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_RESPONSE_DDL = "fetched_at timestamp, page_offset bigint, page_limit int, http_status int, body string"


class DownloadError(RuntimeError):
    """Raised when a page is invalid, or an empty page is followed by a non-empty one."""


@dataclass(frozen=True)
class PagedEndpoint:
    """Paginated API client for both feeds. Executors fetch up to ``tasks`` pages in parallel.

    The page count is not known in advance, so pages are fetched in batches of ``pages_per_task``
    per task until a page is empty. Each batch is checkpointed, so it is not refetched after an
    executor loss. The remainder of a partial page is requested again, so no rows are lost if the
    server caps its response size. The ``calls_per_second`` rate limit is shared by all tasks.
    """

    url: str
    request_table: str = "service_requests"
    violation_table: str = "code_violations"
    calls_per_second: float = 2.0
    timeout: float = 60.0
    tasks: int = 4
    pages_per_task: int = 5
    transport: Transport = http_get

    def deliveries(
        self,
        spark: SparkSession,
        feed: Feed,
        year: int,
        agency: str | None = None,
        page_size: int = PAGE_SIZE,
    ) -> DataFrame:
        """Download all batches from ``waves`` and return them as a single DataFrame."""
        download_dir = new_checkpoint_path(spark, "download")
        for batch in self.waves(spark, feed, year, agency, page_size):
            batch.write.mode("append").parquet(download_dir)
        return spark.read.schema(feed.deliveries.ddl).parquet(download_dir)

    def waves(
        self,
        spark: SparkSession,
        feed: Feed,
        year: int,
        agency: str | None = None,
        page_size: int = PAGE_SIZE,
    ) -> Iterator[DataFrame]:
        """Download one year of the feed, yielding batches in the schema of its input table.

        ``arrival_seq`` is a row's zero-based index in the download. Columns that are never stored
        are not requested and are null. Rows preceding an invalid page are yielded before raising.
        """
        query = self.query(feed, year, agency)
        log.debug("%s: %s", feed.name, query)
        for first_page in count(0, self.tasks * self.pages_per_task):
            log.info(
                "%s: downloading from offset %d", feed.name, first_page * page_size
            )
            pages = (
                spark.range(self.tasks, numPartitions=self.tasks)
                .mapInArrow(
                    partial(self._fetch, query, page_size, first_page), _RESPONSE_DDL
                )
                .withColumns({"page_id": col("page_offset"), "download_id": lit(0)})
            )
            exploded = eager_checkpoint(explode_pages(pages, feed))
            records = exploded.filter(col("record_no") < col("page_limit"))
            terminal_pages = exploded.filter(isnull("record_no"))
            end_page = (
                terminal_pages.select("page_offset", "http_status", "fault")
                .sort("page_offset")
                .first()
            )
            if not end_page:
                yield _to_delivery_schema(records, feed, agency)
                continue

            records_before_end = records.filter(
                col("page_offset") < end_page.page_offset
            )
            yield _to_delivery_schema(records_before_end, feed, agency)
            page_label = f"the page of {feed.name} at offset {end_page.page_offset}"
            if end_page.fault:
                raise DownloadError(
                    f"{page_label} is unfit: {end_page.fault}, status {end_page.http_status}"
                )
            if not records.filter(col("page_offset") > end_page.page_offset).isEmpty():
                raise DownloadError(f"{page_label} is empty, but a later one is not")
            return

    def query(self, feed: Feed, year: int, agency: str | None) -> str:
        """Build the download SQL. Without a total ordering, pages could duplicate or skip rows."""
        columns = ", ".join(feed.stored.columns)
        table = self.request_table if feed is REQUESTS else self.violation_table
        predicates = [
            f"{feed.time} >= '{year:04d}-01-01'",
            f"{feed.time} < '{year + 1:04d}-01-01'",
        ]
        if feed.agency and agency is not None:
            escaped_agency = agency.replace("'", "''")
            predicates.append(f"{feed.agency} = '{escaped_agency}'")
        return f"SELECT {columns} FROM {table} WHERE {' AND '.join(predicates)} ORDER BY {columns}"

    def _fetch(
        self,
        query: str,
        page_size: int,
        first_page: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Fetch every ``tasks``-th page of a batch, stopping at the first response without rows.

        Runs on an executor. A response's ``page_limit`` is how many rows its page still needed.
        """
        call_interval = 1 / self.calls_per_second
        (task_index,) = (
            index for batch in batches for index in batch["id"].to_pylist()
        )
        next_call_at = time.monotonic() + (task_index + 1) * call_interval
        for iteration in range(self.pages_per_task):
            offset = (first_page + iteration * self.tasks + task_index) * page_size
            remaining = page_size
            while remaining > 0:
                time.sleep(max(0.0, next_call_at - time.monotonic()))
                next_call_at = time.monotonic() + self.tasks * call_interval
                url = f"{self.url}?q={quote(f'{query} LIMIT {page_size} OFFSET {offset}')}"
                status, body = call(self.transport, url, self.timeout)
                response = [datetime.now(UTC), offset, remaining, status, body]
                yield pa.record_batch([[value] for value in response], _RESPONSE_SCHEMA)
                if not (received := _count_records(body)):
                    return
                offset = offset + received
                remaining = remaining - received


def _to_delivery_schema(
    records: DataFrame, feed: Feed, agency: str | None
) -> DataFrame:
    derived_cols = {ARRIVAL: col("page_offset") + col("record_no")}
    if feed.agency:
        derived_cols[feed.agency] = lit(agency).cast("string")
    records = records.withColumns(derived_cols)
    return records.select(
        *(
            name if name in records.columns else lit(None).cast(dtype).alias(name)
            for name, dtype in feed.deliveries.types.items()
        )
    )


def _count_records(body: str | None) -> int:
    try:
        return len(json.loads(body, parse_int=str)["rows"])
    except (ValueError, TypeError, KeyError):
        return 0
