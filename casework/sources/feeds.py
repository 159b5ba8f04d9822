"""The request and violation feeds, with their validation, filtering and deduplication rules."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from casework import schemas
from casework.functions.times import in_year, parse_timestamp
from casework.operators.parsing import with_expensive_column
from casework.operators.versions import first_version, last_version
from casework.schemas import ARRIVAL, TableSpec
from casework.session import run_concurrently
from casework.sources.inputs import read_input

TIME_TEXT = "time_text"

Result = TypeVar("Result")


@dataclass(frozen=True)
class Feed:
    """A source feed: its id and event time columns, and its raw and warehouse tables."""

    name: str
    id: str
    time: str
    deliveries: TableSpec
    pages: TableSpec
    stored: TableSpec
    # Whether an HTTP error or a timeout invalidates a page regardless of its body.
    checks_status: bool
    agency: str | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's records from the input directory and parse timestamps with ``timed``."""
        return self.timed(read_input(spark, data_dir, self.deliveries))

    def timed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the time column (null if malformed), keeping the raw string in ``time_text``."""
        renamed = raw_df.withColumnRenamed(self.time, TIME_TEXT)
        return with_expensive_column(renamed, self.time, parse_timestamp(TIME_TEXT))

    def rejection(self) -> Column:
        """Return the rejection reason for a parsed record, or null if it is valid."""
        return when(isnull(self.id), "null_id").when(isnull(self.time), "bad_time")

    @property
    def rejected_column(self) -> str:
        """Name of the struct column where ``to_load`` puts rejected records (null if valid)."""
        return f"rejected_{self.name}"

    def to_load(self, parsed_df: DataFrame, year: int, agency: str | None) -> DataFrame:
        """Project qualifying records to the stored schema and keep rejected records in full."""
        is_rejected = self.rejection().isNotNull()
        rejected_struct = when(is_rejected, struct(*parsed_df.columns)).alias(
            self.rejected_column
        )
        filtered = parsed_df.filter(is_rejected | self.qualifies(year, agency))
        return filtered.select(ARRIVAL, *self.stored.columns, rejected_struct)

    def split_load(self, load_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the output of ``to_load`` into this feed's qualifying and rejected records."""
        qualifying = load_df.filter(isnull(self.rejected_column) & isnotnull(self.id))
        rejected = load_df.filter(isnotnull(self.rejected_column))
        return qualifying, rejected.select(f"{self.rejected_column}.*")

    def qualifies(self, year: int | None = None, agency: str | None = None) -> Column:
        """Check that a parsed record has an id and timestamp and matches any given year and agency.

        The result is never null. Violations have no agency, so that filter does not apply to them.
        """
        predicate = isnotnull(self.id) & isnotnull(self.time)
        if year is not None:
            predicate &= in_year(self.time, year)
        if agency is not None and self.agency:
            predicate &= col(self.agency).eqNullSafe(agency)
        return predicate

    def first_versions(
        self, parsed_df: DataFrame, year: int | None = None, agency: str | None = None
    ) -> DataFrame:
        """Deduplicate qualifying records by id, keeping the first to arrive."""
        return first_version(
            parsed_df.filter(self.qualifies(year, agency)), [self.id], ARRIVAL
        )

    def last_versions(
        self, parsed_df: DataFrame, year: int | None = None, agency: str | None = None
    ) -> DataFrame:
        """Deduplicate qualifying records by id, keeping the last to arrive."""
        return last_version(
            parsed_df.filter(self.qualifies(year, agency)), [self.id], ARRIVAL
        )


REQUESTS = Feed(
    name="requests",
    id=schemas.REQUEST_ID,
    time=schemas.REQUEST_TIME,
    deliveries=schemas.REQUEST_FEED,
    pages=schemas.REQUEST_PAGES,
    stored=schemas.SERVICE_REQUESTS,
    checks_status=False,
    agency="agency_responsible",
)

VIOLATIONS = Feed(
    name="violations",
    id=schemas.VIOLATION_ID,
    time=schemas.VIOLATION_TIME,
    deliveries=schemas.VIOLATION_FEED,
    pages=schemas.VIOLATION_PAGES,
    stored=schemas.CODE_VIOLATIONS,
    checks_status=True,
)

FEEDS = (REQUESTS, VIOLATIONS)


def map_feeds(spark: SparkSession, func: Callable[[Feed], Result]) -> list[Result]:
    """Apply ``func`` to the request and violation feeds concurrently."""
    return run_concurrently(spark, *(partial(func, feed) for feed in FEEDS))


def union_feeds(
    spark: SparkSession, build_df: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Union the results of ``build_df`` for both feeds, adding a leading ``feed`` column."""
    requests, violations = map_feeds(
        spark, lambda feed: build_df(feed).select(lit(feed.name).alias("feed"), "*")
    )
    return requests.unionByName(violations, allowMissingColumns=True)
