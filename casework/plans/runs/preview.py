"""Dry-run the pipeline against the stored state without writing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from casework.defaults import AGENCY, YEAR
from casework.functions.rules import has_account, total
from casework.schemas import ACCOUNT, ADDRESS, ARRIVAL
from casework.sources.feeds import REQUESTS, VIOLATIONS, Feed
from casework.sources.lookups import get_latest_lookup_results, read_responses
from casework.sources.warehouse import read_state


def stage_row_counts(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, agency: str = AGENCY
) -> DataFrame:
    """Report how many rows each stage would fetch, add and write, given the stored state.

    This is a dry run. A real run logs and returns the same six counts.
    """
    requests, cache, violations = read_state(spark, data_dir)

    def count_deliveries(
        feed: Feed, existing: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Return each qualifying id with its ``fetched`` count and an ``added`` flag (1 if new)."""
        return (
            feed.read(spark, data_dir)
            .filter(feed.qualifies(year, agency))
            .groupBy(feed.id)
            .agg(
                count("*").alias("fetched"),
                *(min_by(c, ARRIVAL).alias(c) for c in extra_cols)
            )
            .join(existing.select(feed.id, lit(0).alias("added")), feed.id, "left")
            .fillna({"added": 1})
        )

    incoming = count_deliveries(REQUESTS, requests, ADDRESS).withColumn(
        "held", col("added")
    )
    addresses = (
        incoming.unionByName(requests.select(ADDRESS, lit(1).alias("held")), True)
        .groupBy(ADDRESS)
        .agg(*(F.sum(name).alias(name) for name in ("fetched", "added", "held")))
        .join(cache.select(ADDRESS, has_account().alias("cached_hit")), ADDRESS, "left")
        .join(
            get_latest_lookup_results(read_responses(spark, data_dir)), ADDRESS, "left"
        )
    )
    is_pending = isnotnull(ADDRESS) & isnull("cached_hit") & (col("held") > 0)
    is_resolvable = coalesce("cached_hit", has_account(ACCOUNT))
    request_stages = addresses.agg(
        total("fetched").alias("requests_fetched"),
        total("added").alias("requests_added"),
        count_if(is_pending).alias("addresses_processed"),
        total(when(is_resolvable, col("held"))).alias("counts_written"),
    )
    violation_stages = count_deliveries(VIOLATIONS, violations).agg(
        total("fetched").alias("violations_fetched"),
        total("added").alias("violations_added"),
    )
    return request_stages.unpivot([], None, "stage", "row_count").unionByName(
        violation_stages.unpivot([], None, "stage", "row_count")
    )
