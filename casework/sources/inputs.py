"""Readers for input tables, stored in one directory as ``<name>.parquet`` files or folders."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from casework.schemas import TableSpec

_NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"

# A sentinel SQL literal for each data type, chosen so that it never occurs in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\ufdd0absent'",
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "timestamp": "TIMESTAMP '1583-01-02 03:04:05.678901Z'",
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column."""


def input_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{spec.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema."""
    path = input_path(data_dir, spec)
    check_columns(spark, path, spec)
    return spark.read.schema(spec.ddl).parquet(path)


def read_input_strict(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Like ``read_input``, but validate every file's columns. Use for rows that will be stored."""
    path = input_path(data_dir, spec)
    check_columns(spark, path, spec)
    return read_checked(spark.read, path, spec)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    check_columns(spark, input_path(data_dir, spec), spec)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source treats a plain path as a directory; a glob also matches a single file.
    return read_checked(reader, f"{data_dir}/{{{spec.name}.parquet}}", spec)


def read_checked(
    reader: DataFrameReader | DataStreamReader, path: str, spec: TableSpec
) -> DataFrame:
    """Read Parquet, failing at scan time on any row whose file is missing a required column.

    Spark fills a missing column with its default value, so a sentinel default distinguishes it
    from an all-null column.
    """
    schema = StructType.fromDDL(spec.ddl)
    cases = []
    for field in schema:
        if field.name not in spec.optional:
            sentinel = _MISSING_COLUMN_SENTINELS[spec.types[field.name]]
            field.metadata = {"EXISTS_DEFAULT": sentinel}
            error = (
                f"raise_error('a file of {spec.name} lacks the column {field.name}')"
            )
            cases.append(f"WHEN {field.name} = {sentinel} THEN {error}")
    return (
        reader.schema(schema)
        .parquet(path)
        .filter(f"CASE {' '.join(cases)} ELSE true END")
    )


def check_columns(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Fail fast if the first file is missing a required column, rather than read it as nulls."""
    try:
        actual = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() == _NO_FILES_ERROR_CLASS:
            return
        raise
    missing = [
        column for column in spec.columns if column not in (*actual, *spec.optional)
    ]
    if missing:
        raise SchemaError(f"{path} lacks these columns: {', '.join(missing)}")
