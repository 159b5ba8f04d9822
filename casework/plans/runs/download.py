"""Load the warehouse from the feed endpoint and lookup service, committing and reporting in steps.

Input tables can replace either service. Rereading them needs no API calls, so all of their steps
are computed and committed at once.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
)

from casework.defaults import AGENCY, PAGE_SIZE, RUN_TIME, YEAR
from casework.functions.rules import audit_columns, has_account
from casework.functions.times import in_year
from casework.operators.lineage import new_checkpoint_path, materialize_to_parquet
from casework.operators.ordered import with_row_index, running_sum, sweep
from casework.plans.addresses.cache import find_uncached_addresses
from casework.plans.ingestion.loads import store_deliveries
from casework.schemas import ADDRESS, ADDRESS_CACHE, ARRIVAL, SERVICE_REQUESTS
from casework.sources.endpoint import PagedEndpoint
from casework.sources.feeds import FEEDS, Feed, map_feeds
from casework.sources.inputs import read_input_strict
from casework.sources.lookups import LookupService, lookup_service
from casework.sources.warehouse import Warehouse


def resumable_download(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = YEAR,
    agency: str = AGENCY,
    page_size: int = PAGE_SIZE,
    lookup_batch_size: int = 300,
    run_time: datetime = RUN_TIME,
    endpoint: PagedEndpoint | None = None,
    lookup: LookupService | None = None,
) -> DataFrame:
    """Download both feeds and resolve new addresses incrementally, returning per-step metrics.

    A step is a page of rows ordered by id, or a batch of addresses in lexicographic order. Each
    reports the rows ``fetched``, ``added`` and ``unusable`` (missing an id or an account), and the
    table's resulting row count. An interrupted run keeps its commits; a restart adds only the rest.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)

    def download_feed(feed: Feed) -> DataFrame:
        existing = warehouse.table(feed.stored).read()
        fetched_ids_path = new_checkpoint_path(spark, "served")
        for batch in _fetch_numbered_batches(
            spark, endpoint or data_dir, feed, year, agency, page_size
        ):
            load_df = feed.to_load(batch.drop("number"), year, agency)
            store_deliveries(warehouse, feed, load_df, is_wave=endpoint is not None)
            batch.select(feed.id, "number").write.mode("append").parquet(
                fetched_ids_path
            )
        fetched_ids = spark.read.parquet(fetched_ids_path)
        first_seen = (
            fetched_ids.dropna().groupBy(feed.id).agg(F.min("number").alias("number"))
        )
        added = first_seen.join(existing, feed.id, "left_anti")
        return _build_stage_report(
            feed.name, fetched_ids, isnull(feed.id), added, page_size, existing.count()
        )

    # Download from the endpoint sequentially; concurrent feeds would run at twice its rate limit.
    reports = (
        list(map(download_feed, FEEDS)) if endpoint else map_feeds(spark, download_feed)
    )
    service = lookup_service(spark, data_dir, lookup)
    reports.append(_resolve_addresses(warehouse, service, lookup_batch_size, run_time))
    return reduce(DataFrame.unionByName, reports)


def _fetch_numbered_batches(
    spark: SparkSession,
    source: str | PagedEndpoint,
    feed: Feed,
    year: int,
    agency: str,
    page_size: int,
) -> Iterator[DataFrame]:
    """Yield batches with parsed timestamps and each row's index in the download as ``number``."""
    if isinstance(source, PagedEndpoint):
        for batch in source.waves(spark, feed, year, agency, page_size):
            yield feed.timed(batch).withColumn("number", col(ARRIVAL))
        return
    df = feed.timed(read_input_strict(spark, source, feed.deliveries)).filter(
        in_year(feed.time, year)
    )
    if feed.agency:
        df = df.filter(col(feed.agency) == agency)
    yield with_row_index(df.distinct(), [asc_nulls_last(feed.id), ARRIVAL], "number")


def _resolve_addresses(
    warehouse: Warehouse, service: LookupService, batch_size: int, run_time: datetime
) -> DataFrame:
    cache = warehouse.table(ADDRESS_CACHE)
    existing = cache.read()
    pending = find_uncached_addresses(
        warehouse.table(SERVICE_REQUESTS).read(), existing
    )
    pending = materialize_to_parquet(with_row_index(pending, [ADDRESS], "number"))
    pending_count = pending.count()
    commit_size = batch_size if service.batch_size else max(pending_count, 1)
    for offset in range(0, pending_count, commit_size):
        batch = pending.filter(col("number").between(offset, offset + commit_size - 1))
        cache.append(
            service.answers(batch.select(ADDRESS)).withColumns(audit_columns(run_time))
        )
    results = pending.join(cache.read(), ADDRESS)
    return _build_stage_report(
        "addresses", results, ~has_account(), pending, batch_size, existing.count()
    )


def _build_stage_report(
    stage: str,
    fetched: DataFrame,
    is_unusable: Column,
    added: DataFrame,
    step_size: int,
    initial_count: int,
) -> DataFrame:
    """Build per-step metrics from fetched and added row indexes and the initial table row count."""
    flagged = fetched.select("number", is_unusable.alias("is_unusable")).unionByName(
        added.select("number", lit(True).alias("is_added")), allowMissingColumns=True
    )
    steps = flagged.groupBy(expr(f"number div {step_size} + 1").alias("step_no")).agg(
        count("is_unusable").alias("fetched"),
        count("is_added").alias("added"),
        count_if("is_unusable").alias("unusable"),
    )
    stored_rows = initial_count + col("added_before") + col("added")
    return sweep(steps, [], ["step_no"], {"added_before": running_sum("added")}).select(
        lit(stage).alias("stage"), *steps.columns, stored_rows.alias("stored_rows")
    )
