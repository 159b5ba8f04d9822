"""File system operations missing from Spark's API, for any Hadoop-compatible file system."""

import json
import logging
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

log = logging.getLogger(__name__)


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on any machine."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def size(self, paths: list[str]) -> int:
        """Return the total size in bytes of the files under the given paths."""
        resolved = map(self._locate, paths)
        return sum(fs.getContentSummary(path).getLength() for fs, path in resolved)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, path: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        fs, destination = self._locate(target)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(
            self._hadoop.Path(path), destination
        ):
            raise OSError(f"cannot move {path} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 text file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file via a temp file and rename, so readers never see a partial write."""
        fs, target = self._locate(path)
        temp_path = self._hadoop.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(temp_path, target, options)

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class StateFile:
    """A small JSON file that persists job state between runs. Each write replaces it entirely."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = HadoopFiles(spark)
        self._path = path

    def read(self) -> dict:
        """Return the saved state, or an empty dict if the file does not exist."""
        exists = self._files.exists(self._path)
        return json.loads(self._files.read_text(self._path)) if exists else {}

    def write(self, **values: object) -> None:
        """Overwrite the saved state with the given values."""
        self._files.write_text(self._path, json.dumps(values))


class VersionedFolders:
    """Write-once subfolders named ``<number>-<label>``, each committed by a ``_SUCCESS`` marker.

    An uncommitted folder left by an interrupted job is ignored and its version number is not
    reused, so nothing ever has to be deleted or overwritten. Assumes a single writer.
    """

    _PATTERN = "[0-9]" * 8 + "-*"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = HadoopFiles(spark)
        self._path = path

    @staticmethod
    def number(folder: str) -> int:
        """Parse the version number from a folder path."""
        return int(folder.rpartition("/")[2].partition("-")[0])

    def finished(self) -> list[str]:
        """Return the paths of the committed folders, oldest first."""
        markers = self._files.matching(f"{self._path}/{self._PATTERN}/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def next(self, label: str) -> str:
        """Return the folder path for the next version."""
        existing = self._files.matching(f"{self._path}/{self._PATTERN}")
        version = self.number(existing[-1]) + 1 if existing else 1
        return f"{self._path}/{version:08d}-{label}"

    def write(self, writer: DataFrameWriter, label: str) -> None:
        """Write Parquet to a new folder, which Spark commits once all tasks succeed."""
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        folder = self.next(label)
        log.debug("writing %s", folder)
        writer.parquet(folder)

    def finish(self, folder: str) -> None:
        """Commit a folder not created by ``write`` by adding its ``_SUCCESS`` marker."""
        self._files.write_text(f"{folder}/_SUCCESS", "")
