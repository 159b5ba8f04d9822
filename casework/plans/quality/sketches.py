"""Approximate profiling of the raw feed with fixed-size sketches, avoiding a shuffle by address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from casework.functions.rules import total
from casework.functions.times import utc_month
from casework.schemas import ADDRESS, REQUEST_FEED, REQUEST_ID, REQUEST_TIME
from casework.sources.feeds import REQUESTS
from casework.sources.inputs import read_input

# A theta sketch keeps 2**14 hashes: exact up to that many distinct values, within about 1% beyond.
_LG_NOMINAL_ENTRIES = 14

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 256


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct addresses and requests per month and overall, to size lookups.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect estimates.
    """
    source_cols = {"addresses": ADDRESS, "requests": REQUEST_ID}

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        value_hash = when(isnotnull(column), xxhash64(column))
        return theta_sketch_agg(value_hash, _LG_NOMINAL_ENTRIES)

    merge_aggs = [
        total("row_count").alias("row_count"),
        *(
            theta_union_agg(name, _LG_NOMINAL_ENTRIES).alias(name)
            for name in source_cols
        ),
    ]
    monthly_sketches = (
        REQUESTS.read(spark, data_dir)
        .withColumn("lane", _merge_bucket())
        .groupBy(utc_month(REQUEST_TIME).alias("period"), "lane")
        .agg(
            count("*").alias("row_count"),
            *(build_sketch(c).alias(n) for n, c in source_cols.items()),
        )
        .groupBy("period")
        .agg(*merge_aggs)
    )
    sketches = monthly_sketches.unionByName(
        monthly_sketches.agg(lit("all").alias("period"), *merge_aggs)
    )
    return sketches.withColumns(
        {name: theta_sketch_estimate(name) for name in source_cols}
    )


def frequent_addresses(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter addresses in the feed, such as placeholders and large housing complexes.

    Returns every address that appears in more than ``share`` of the rows, and none below half that.
    """
    # At this size, the frequent-items sketch's error is less than a quarter of the share.
    max_items_tracked = int(16 / share)
    bucket_sketches = (
        read_input(spark, data_dir, REQUEST_FEED)
        .filter(isnotnull(ADDRESS))
        .select(ADDRESS, _merge_bucket().alias("lane"))
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate({ADDRESS}, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant, because the merge fails in a task that receives no sketches.
    merged_sketch = bucket_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")
    estimates = merged_sketch.select(
        inline(top_items).alias(ADDRESS, "estimated_rows"), "total_rows"
    )
    return estimates.filter(col("estimated_rows") > col("total_rows") * share * 0.75)


def _merge_bucket() -> Column:
    return spark_partition_id() % _MERGE_BUCKETS
