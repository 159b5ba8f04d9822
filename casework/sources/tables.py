"""Keyed tables on plain Parquet, which has no ``MERGE`` and cannot safely be overwritten in place.

Every write goes to a new versioned folder and becomes visible when Spark commits it. Writes are
therefore atomic even if a job is interrupted, and their cost scales with the size of the change
rather than the size of the table. There are three kinds of folder:

* ``full`` holds a snapshot of the table and supersedes all earlier folders;
* ``added`` holds appended rows with new keys;
* ``changed`` holds upserts and tombstones, which are merged by key on read.
"""

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from casework.operators.joins import KeySet
from casework.operators.lineage import ObservedMetrics, eager_checkpoint
from casework.operators.versions import last_version, upsert_by_key
from casework.schemas import TableSpec
from casework.sources.files import HadoopFiles, VersionedFolders
from casework.sources.inputs import check_columns, read_checked

# Folder counts that trigger compaction. Change folders cost more to read, so their limit is lower.
MAX_DELTA_FOLDERS = 512
MAX_CHANGE_FOLDERS = 32
# Row limit per Parquet page. A point lookup reads a whole page for each value.
PAGE_ROWS = 1_000

_TOMBSTONE_COLUMN = "_removed"


class Table:
    """A versioned, keyed table. Before its first write, it reads from ``seed_path`` or is empty.

    ``read`` returns a snapshot that later writes do not affect, so it is safe to use as their input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        seed_path: str | None = None,
    ) -> None:
        self.layout = layout
        self._spark = spark
        self._folders = VersionedFolders(spark, path)
        self._seed_path = seed_path

    def exists(self) -> bool:
        """Return whether the table has been written or seeded."""
        return bool(self._seed_path or self._folders.finished())

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(map(VersionedFolders.number, self._folders.finished()), default=0)

    def read(
        self, within: KeySet | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or a given version, optionally filtered to the keys in ``within``."""
        return self._read(self.layout, within, version)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        return self._write("full", rows.select(*self.layout.columns))

    def append(self, rows: DataFrame) -> int:
        """Append rows and return their count. Their keys must not already be in the table."""
        rows = rows.select(*self.layout.columns)
        if self._is_due_for_rewrite():
            return self._rewrite(
                rows, lambda existing_df, new_df: new_df.unionByName(existing_df)
            )
        return self._write("added", rows)

    def insert_absent(self, rows: DataFrame, within: KeySet | None = None) -> int:
        """Insert only the rows with new keys and return the number inserted.

        ``within`` limits the scan for existing keys. It must cover every stored row whose key
        appears in ``rows``.
        """
        return self.append(
            self._absent_from(rows, self.read(within)) if self.exists() else rows
        )

    def upsert(self, rows: DataFrame, remove: Column | None = None) -> int:
        """Upsert one row per key. Rows that match ``remove`` delete their key instead.

        Returns the number of rows updated or inserted.
        """
        is_deleted = lit(False) if remove is None else remove
        rows = rows.select(*self.layout.columns, is_deleted.alias(_TOMBSTONE_COLUMN))
        if not self._is_due_for_rewrite():
            return self._write("changed", rows)
        changes_df = eager_checkpoint(rows) if self.exists() else rows
        return self._rewrite(
            changes_df.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN),
            lambda existing_df, new_df: new_df.unionByName(
                self._absent_from(existing_df, changes_df)
            ),
        )

    def merge(self, rows: DataFrame) -> int:
        """Upsert with a full rewrite to avoid merge-on-read cost. Use when most rows change."""
        new_df = rows.select(*self.layout.columns)
        return self._rewrite(
            new_df, lambda *dfs: upsert_by_key(*dfs, self.layout.key), in_ranges=False
        )

    def _read(
        self,
        layout: TableSpec,
        within: KeySet | None = None,
        version: int | None = None,
    ) -> DataFrame:
        filter_keys: Callable[[DataFrame], DataFrame] = (
            within.seek if within else lambda rows: rows
        )
        base_paths, change_paths = self._current_folders(version)
        rows = filter_keys(self._read_base(base_paths, layout))
        if not change_paths:
            return rows
        changes_df = (
            self._spark.read.schema(f"{layout.ddl}, {_TOMBSTONE_COLUMN} boolean")
            .parquet(*change_paths)
            .withColumn("_folder", col("_metadata.file_path"))
        )
        latest_df = (
            last_version(changes_df, layout.key, "_folder")
            if change_paths[1:]
            else changes_df
        )
        upserts_df = latest_df.filter(~col(_TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            *layout.columns
        )
        return filter_keys(upserts_df).unionByName(self._absent_from(rows, changes_df))

    def _rewrite(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        in_ranges: bool = True,
    ) -> int:
        """Write existing and new rows as one snapshot, preserving every job's bookkeeping columns.

        Compaction range-partitions by key so that key lookups can skip files.
        ``combine`` must build its result from the new DataFrame: in a streaming query, only that
        DataFrame's session collects the observed row count.
        """
        if not self.exists():
            return self._write("full", rows)
        if is_seed := not self._folders.finished():
            check_columns(self._spark, self._seed_path, self.layout)
            existing_df = read_checked(self._spark.read, self._seed_path, self.layout)
        else:
            existing_df = self._read(self.layout.with_bookkeeping())
        metrics = ObservedMetrics(rows, rows=count("*"))
        snapshot_df = combine(
            existing_df, metrics.rows.to(existing_df.schema.toNullable())
        )
        if in_ranges and not is_seed:
            # Checkpoint first: range partitioning scans its input twice and would double-count.
            snapshot_df = eager_checkpoint(snapshot_df).repartitionByRange(
                *self.layout.key
            )
        self._save("full", snapshot_df)
        return metrics.totals()["rows"]

    def _write(self, kind: str, rows: DataFrame) -> int:
        row_count = (
            count_if(~col(_TOMBSTONE_COLUMN)) if kind == "changed" else count("*")
        )
        metrics = ObservedMetrics(rows, rows=row_count)
        self._save(kind, metrics.rows)
        return metrics.totals()["rows"]

    def _save(self, kind: str, rows: DataFrame) -> None:
        if self.layout.sought_by:
            rows = rows.sortWithinPartitions(self.layout.sought_by)
        self._folders.write(
            rows.write.option("parquet.page.row.count.limit", PAGE_ROWS), kind
        )

    def _current_folders(
        self, version: int | None = None
    ) -> tuple[list[str], list[str]]:
        """Return the folders from the last snapshot onward, split at the first change folder."""
        folders = self._folders.finished()
        if version is not None:
            folders = [
                path for path in folders if VersionedFolders.number(path) <= version
            ]
        start = max(
            (i for i, path in enumerate(folders) if path.endswith("-full")), default=0
        )
        base_paths = list(
            takewhile(lambda path: not path.endswith("-changed"), folders[start:])
        )
        return base_paths, folders[start + len(base_paths) :]

    def _is_due_for_rewrite(self) -> bool:
        """Return whether the table has no base snapshot yet or is due for compaction."""
        base_paths, change_paths = self._current_folders()
        if (
            not base_paths
            or len(base_paths) >= MAX_DELTA_FOLDERS
            or len(change_paths) >= MAX_CHANGE_FOLDERS
        ):
            return True
        files = HadoopFiles(self._spark)
        return (
            bool(change_paths) and files.size(change_paths) > files.size(base_paths) / 2
        )

    def _read_base(self, folders: list[str], layout: TableSpec) -> DataFrame:
        if folders or self._seed_path:
            return self._spark.read.schema(layout.ddl).parquet(
                *folders or [self._seed_path]
            )
        columns = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in layout.types.items()
        ]
        return self._spark.range(1).selectExpr(*columns).limit(0)

    def _absent_from(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        return rows.join(
            other_df.select(*self.layout.key), list(self.layout.key), "left_anti"
        )
