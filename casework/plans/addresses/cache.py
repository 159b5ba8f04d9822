"""Find the addresses that need a lookup and write the results to the cache."""

import logging
import math
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, xxhash64

from casework.defaults import LOOKUP_URL, RUN_TIME
from casework.functions.addresses import lookup_url
from casework.functions.rules import audit_columns, has_account
from casework.operators.joins import KeySet
from casework.operators.lineage import checkpoint_with_metrics, materialize_to_parquet
from casework.operators.ordered import page
from casework.schemas import ADDRESS, ADDRESS_CACHE, SERVICE_REQUESTS
from casework.sources.lookups import (
    LookupService,
    get_latest_lookup_results,
    lookup_service,
    read_responses,
)
from casework.sources.tables import Table
from casework.sources.warehouse import Warehouse, read_stored

log = logging.getLogger(__name__)


def pending_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct request addresses that have never been looked up.

    A cached failure counts as looked up. Addresses match exactly, and ``''`` counts as an address.
    """
    requests = read_stored(spark, data_dir, SERVICE_REQUESTS)
    return find_uncached_addresses(
        requests, read_stored(spark, data_dir, ADDRESS_CACHE)
    )


def pending_batch(spark: SparkSession, data_dir: str, *, size: int = 1000) -> DataFrame:
    """Return the first ``size`` pending addresses in lexicographic order, to cap calls per run."""
    batch = page(pending_addresses(spark, data_dir), ADDRESS, 0, size, "batch_position")
    return batch.withColumn("batch_position", col("batch_position").cast("int"))


def lookup_urls(
    spark: SparkSession, data_dir: str, *, base_url: str = LOOKUP_URL
) -> DataFrame:
    """Build the percent-encoded lookup URL of every pending address."""
    return pending_addresses(spark, data_dir).withColumn(
        "url", lookup_url(base_url, ADDRESS)
    )


def lookup_addresses(
    spark: SparkSession, data_dir: str, *, lookup: LookupService | None = None
) -> DataFrame:
    """Resolve the pending addresses without caching them, to preview what a refresh would add."""
    return lookup_service(spark, data_dir, lookup).answers(
        pending_addresses(spark, data_dir)
    )


def refresh_address_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    lookup: LookupService | None = None,
) -> DataFrame:
    """Look up every request address that is not cached yet, and return the cache.

    Misses and errors are cached like hits, so no address is looked up twice. If given, the live
    ``lookup`` service is used instead of the responses table.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    warehouse.require(SERVICE_REQUESTS)
    cache = warehouse.table(ADDRESS_CACHE)
    requests = warehouse.table(SERVICE_REQUESTS).read()
    resolve_new_addresses(
        cache, requests, lookup_service(spark, data_dir, lookup), run_time
    )
    return cache.read()


def upsert_address_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert each address's latest response into the cache, and return the cache.

    The last write wins, even if a failure overwrites a valid account.
    """
    cache = Warehouse(spark, output_dir, seed_dir=data_dir).table(ADDRESS_CACHE)
    results = get_latest_lookup_results(read_responses(spark, data_dir))
    merged_count = cache.upsert(results.withColumns(audit_columns(run_time)))
    log.info("addresses: merged %d", merged_count)
    return cache.read()


def retry_failed_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    lookup: LookupService | None = None,
) -> DataFrame:
    """Retry the cached failures, and upsert those that now resolve into the cache.

    Timeouts and errors were cached like misses, so some failures are transient. Returns the
    current state of the retried rows, with a ``recovered`` flag.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    warehouse.require(ADDRESS_CACHE)
    cache = warehouse.table(ADDRESS_CACHE)
    service = lookup_service(spark, data_dir, lookup)
    failed = cache.read().filter(~has_account()).select(ADDRESS)
    for batch in _split_into_batches(failed, service.batch_size):
        hits = service.answers(batch).filter(has_account())
        recovered_count = cache.upsert(hits.withColumns(audit_columns(run_time)))
        log.info("addresses: recovered %d", recovered_count)
    return (
        cache.read()
        .join(failed, ADDRESS, "left_semi")
        .withColumn("recovered", has_account())
    )


def find_uncached_addresses(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the distinct request addresses that are not in the cache."""
    addresses = requests.select(ADDRESS).filter(isnotnull(ADDRESS)).distinct()
    return addresses.join(cache, ADDRESS, "left_anti")


def resolve_new_addresses(
    cache: Table,
    requests: DataFrame,
    service: LookupService,
    run_time: datetime,
    key_filter: KeySet | None = None,
) -> int:
    """Look up and cache the requests' uncached addresses, and return the number processed.

    Each batch is written before the next is looked up, so a restart repeats at most one batch. For
    a few requests, pass their addresses as ``key_filter`` to avoid shuffling the rest of the cache.
    """
    processed_count = 0
    for batch in _split_into_batches(
        find_uncached_addresses(requests, cache.read(key_filter)), service.batch_size
    ):
        processed_count += cache.append(
            service.answers(batch).withColumns(audit_columns(run_time))
        )
        log.info("addresses: processed %d", processed_count)
    return processed_count


def _split_into_batches(addresses: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Hash-partition addresses into batches of about ``size``, or one batch if ``size`` is None."""
    if size is None:
        yield addresses
        return
    addresses, metrics = checkpoint_with_metrics(addresses, rows=count("*"))
    num_batches = max(1, math.ceil(metrics["rows"] / size))
    batched = addresses.withColumn("batch", pmod(xxhash64(ADDRESS), lit(num_batches)))
    batched = materialize_to_parquet(batched.repartition("batch"), "batch")
    for batch_id in range(num_batches):
        yield batched.filter(col("batch") == batch_id).drop("batch")
