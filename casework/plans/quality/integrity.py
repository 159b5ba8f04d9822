"""Integrity checks on the stored tables, since Parquet does not enforce key constraints."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from casework.functions.rules import has_account, total
from casework.schemas import (
    ADDRESS,
    ADDRESS_CACHE,
    CODE_VIOLATIONS,
    REQUEST_TIME,
    SERVICE_REQUESTS,
    VIOLATION_TIME,
    TableSpec,
)
from casework.sources.warehouse import read_stored


def stored_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table that violate its primary key or can never be matched.

    A ``null_key`` or ``repeated_key`` is an error: other jobs assume unique keys and would
    double-count. Loads never produce either, so run this on externally produced tables.
    """
    check_table = partial(_run_table_checks, spark, data_dir)
    results = [
        check_table(
            SERVICE_REQUESTS, no_address=isnull(ADDRESS), no_time=isnull(REQUEST_TIME)
        ),
        check_table(ADDRESS_CACHE, no_account=~has_account()),
        check_table(
            CODE_VIOLATIONS, no_account=~has_account(), no_time=isnull(VIOLATION_TIME)
        ),
    ]
    is_key_error = col("check_name").isin("null_key", "repeated_key") & (
        col("row_count") > 0
    )
    return reduce(DataFrame.unionByName, results).withColumn("is_error", is_key_error)


def _run_table_checks(
    spark: SparkSession, data_dir: str, layout: TableSpec, **faults: Column
) -> DataFrame:
    """Run all of a table's checks in a single scan and return one row per check."""
    (key,) = layout.key
    failure_counts = [
        count_if(condition).alias(name) for name, condition in faults.items()
    ]
    df = read_stored(spark, data_dir, layout)
    counts_by_key = df.groupBy(key).agg(count("*").alias("copies"), *failure_counts)
    rows_per_key = col("copies")
    return counts_by_key.agg(
        lit(layout.name).alias("table_name"),
        total(when(isnull(key), rows_per_key)).alias("null_key"),
        total(when(isnotnull(key), rows_per_key - 1)).alias("repeated_key"),
        *(total(name).alias(name) for name in faults),
    ).unpivot("table_name", None, "check_name", "row_count")
