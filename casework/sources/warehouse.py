"""The output directory for tables, quarantined rows, stream checkpoints, models and the report."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from casework.operators.lineage import new_checkpoint_path
from casework.schemas import ADDRESS_CACHE, CODE_VIOLATIONS, SERVICE_REQUESTS, TableSpec
from casework.sources.files import HadoopFiles, StateFile, VersionedFolders
from casework.sources.inputs import input_path
from casework.sources.tables import Table

STATE_TABLES = (SERVICE_REQUESTS, ADDRESS_CACHE, CODE_VIOLATIONS)


class Warehouse:
    """A job's output folder; without ``root``, a new one under ``spark.checkpoint.dir``.

    A table that has not been written yet starts from its namesake in ``seed_dir``, if there is
    one. ``clean`` discards all state, seeds included. It deletes nothing: it opens a new numbered
    state folder, in one step, and every later job goes on from there.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        seed_dir: str | None = None,
        clean: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root or new_checkpoint_path(spark, "output")
        self.report_path = f"{self.root}/report.txt"
        state_folders = VersionedFolders(spark, f"{self.root}/state")
        if clean:
            state_folders.finish(state_folders.next("clean"))
        committed_paths = state_folders.finished()
        self._state = (
            committed_paths[-1] if committed_paths else f"{self.root}/state/initial"
        )
        self._seed_dir = None if committed_paths else seed_dir

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it has been written yet."""
        seed_path = input_path(self._seed_dir, spec) if self._seed_dir else None
        if seed_path and not HadoopFiles(self.spark).exists(seed_path):
            seed_path = None
        return Table(self.spark, f"{self._state}/tables/{spec.name}", spec, seed_path)

    def require(self, *specs: TableSpec) -> None:
        """Raise if any of the tables is missing, since it would otherwise read as empty."""
        missing = [spec.name for spec in specs if not self.table(spec).exists()]
        if missing:
            folder = self._seed_dir or self.root
            raise FileNotFoundError(
                f"{folder} lacks these tables: {', '.join(missing)}"
            )

    def quarantine(self, spec: TableSpec) -> Table:
        """Return the quarantine table for ``spec``, which adds a rejection ``reason`` column."""
        path = f"{self._state}/quarantine/{spec.name}"
        return Table(self.spark, path, spec.plus(reason="string"))

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self._state}/progress/{stream_name}"

    def note(self, job_name: str) -> StateFile:
        """Return the state file in which a job persists metadata between runs."""
        return StateFile(self.spark, f"{self._state}/notes/{job_name}.json")

    def models(self, name: str) -> VersionedFolders:
        """Return the saved versions of a trained model."""
        return VersionedFolders(self.spark, f"{self.root}/models/{name}")


class State(NamedTuple):
    """The three state tables written by previous runs."""

    requests: DataFrame
    cache: DataFrame
    violations: DataFrame


def open_stored_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> Table:
    """Open a warehouse table in ``data_dir``, falling back to the input of the same name."""
    warehouse = Warehouse(spark, data_dir, seed_dir=data_dir)
    warehouse.require(spec)
    return warehouse.table(spec)


def read_stored(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the table returned by ``open_stored_table``."""
    return open_stored_table(spark, data_dir, spec).read()


def read_state(spark: SparkSession, data_dir: str) -> State:
    """Read the stored requests, address cache and violations."""
    return State(*(read_stored(spark, data_dir, spec) for spec in STATE_TABLES))
