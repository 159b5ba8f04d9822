"""LSM-style leveled storage of runs sorted by ``key``, written as bucketed Parquet directories.

Each batch adds a run at level 0. Every ``fan_out`` batches, those runs are compacted into the
single level 1 run; every ``fan_out`` such compactions, into the level 2 run, and so on. Write
amplification and the number of runs per read are therefore logarithmic. Spark is aware of the
bucketing, so it joins and compacts runs without a shuffle.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from casework.sources.files import HadoopFiles, VersionedFolders


class SortedRun(NamedTuple):
    """A committed run directory, named ``<number>-<level>-<buckets>-<batch>``."""

    path: str
    level: int
    buckets: int
    batch: str


class SortedRunStore:
    """Stores sorted runs in one directory. Compacted runs are superseded but never deleted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fan_out: int,
        buckets: int | None,
    ) -> None:
        if fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        self._spark = spark
        self._path = HadoopFiles(spark).qualified(path)
        self._folders = VersionedFolders(spark, self._path)
        self._schema = schema
        self._fan_out = fan_out
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = next((run.buckets for run in self._finished()), buckets)

    def live(self) -> list[SortedRun]:
        """Return the runs not superseded by a compaction, oldest first."""
        runs: list[SortedRun] = []
        for run in self._finished():
            runs = [
                older for older in runs if not run.level or older.level > run.level
            ] + [run]
        return runs

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has already been added."""
        return any(
            run.level == 0 and run.batch == _encode_batch_name(batch_name)
            for run in self._finished()
        )

    def read(self, *runs: SortedRun) -> DataFrame:
        """Read one or more runs as a single bucketed table.

        This avoids a union: Spark 4.1 plans a union of bucketed scans as bucketed but executes it
        as unbucketed, so rows with the same key would not be co-located.
        """
        dir_names = ",".join(run.path.rpartition("/")[2] for run in runs)
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({self._schema}) USING parquet CLUSTERED BY (key)"
                f" SORTED BY (key) INTO {self._buckets} BUCKETS LOCATION {{pattern}}",
                pattern=f"{self._path}/{{{dir_names}}}",
            )
            return self._spark.table(table)

    def add(
        self, batch_name: str, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a new run and compact if due. ``merge_fn`` reduces its input to one row per key."""
        self._write(df.repartition(self._buckets, "key"), 0, batch_name)
        num_batches, level = sum(run.level == 0 for run in self._finished()), 0
        while num_batches % self._fan_out ** (level + 1) == 0:
            level += 1
        if level:
            compacted_df = merge_fn(
                self.read(*(run for run in self.live() if run.level <= level))
            )
            self._write(compacted_df, level, batch_name)

    def _finished(self) -> list[SortedRun]:
        name_parts = {
            path: path.rpartition("/")[2].split("-", 3)
            for path in self._folders.finished()
        }
        return [
            SortedRun(path, int(parts[1]), int(parts[2]), parts[3])
            for path, parts in name_parts.items()
        ]

    def _write(self, df: DataFrame, level: int, batch_name: str) -> None:
        path = self._folders.next(
            f"{level}-{self._buckets}-{_encode_batch_name(batch_name)}"
        )
        writer = df.write.format("parquet").bucketBy(self._buckets, "key").sortBy("key")
        with self._table_name() as table:
            writer.option("path", path).saveAsTable(table)
        self._folders.finish(path)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark only reads bucketing metadata from a catalog.
        """
        table = f"sorted_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _encode_batch_name(batch_name: str) -> str:
    return quote(batch_name, safe="").replace("%", "+")
