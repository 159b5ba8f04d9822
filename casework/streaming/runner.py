"""Helpers for running a streaming query over the input directory and processing its batches."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from casework.operators.lineage import eager_checkpoint, scratch_scope
from casework.schemas import ARRIVAL
from casework.session import changed_settings
from casework.sources.feeds import Feed
from casework.sources.inputs import stream_input
from casework.sources.tables import Table
from casework.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes the available files and then stops. With ``every``, such as
    ``"1 minute"``, it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def stamp(self, run_time: datetime) -> datetime:
        """Return the batch timestamp: wall-clock time if ``every`` is set, else ``run_time``."""
        return datetime.now(UTC) if self.every else run_time


AVAILABLE_NOW = Pace()


class VersionCheckpoint:
    """Tracks the table versions at which a stream's derived output was last complete.

    If the versions have changed since, another job wrote to the tables or a batch was interrupted.
    An incremental update for the next batch would then not be enough.
    """

    def __init__(self, warehouse: Warehouse, stream_name: str, *tables: Table) -> None:
        self._note = warehouse.note(stream_name)
        self._tables = tables

    def is_current(self) -> bool:
        """Return whether the table versions are unchanged since the last ``save``."""
        return self._note.read().get("versions") == self._versions()

    def totals(self) -> dict[str, int]:
        """Return the running totals recorded by the last ``save``."""
        return self._note.read()["totals"]

    def save(self, **totals: int) -> None:
        """Record the current table versions and any running totals."""
        self._note.write(versions=self._versions(), totals=totals)

    def _versions(self) -> dict[str, int]:
        return {table.layout.name: table.version() for table in self._tables}


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, pace: Pace
) -> DataFrame:
    """Stream a feed's timestamped rows, requiring only the stored, arrival and agency columns."""
    required_cols = ARRIVAL, feed.agency, *feed.stored.columns
    optional_cols = tuple(
        column for column in feed.deliveries.columns if column not in required_cols
    )
    spec = replace(feed.deliveries, optional=optional_cols)
    return feed.timed(stream_input(spark, data_dir, spec, pace.files_per_batch))


def stream_load(
    spark: SparkSession, data_dir: str, feed: Feed, year: int, agency: str, pace: Pace
) -> DataFrame:
    """Stream a feed with ``Feed.to_load`` applied."""
    timestamped = feed.timed(
        stream_input(spark, data_dir, feed.deliveries, pace.files_per_batch)
    )
    return feed.to_load(timestamped, year, agency)


def run_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
    pace: Pace,
    settings: Mapping[str, object] | None = None,
) -> None:
    """Call ``process_batch`` on each batch of new or updated rows, resuming from the checkpoint.

    Each batch is materialized first to avoid rereading and reparsing its files on every use. That
    copy and all other scratch data are deleted after the batch, so a long-running stream does not
    fill the disk. A query copies the session config at start, so ``settings`` affect only this one.
    """

    def run_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(eager_checkpoint(batch))

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", warehouse.progress_path(name))
        .trigger(**trigger)
    )
    with changed_settings(warehouse.spark, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
