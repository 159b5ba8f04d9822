"""Live and recorded address lookup services, and parsing of their responses.

A response lists candidates, best first: ``{"features": [{"properties": {"opa_account_num": ...``.
The *lookup result* is the first candidate's account: null if that is an explicit JSON null, and
``''`` if the call failed or the account is missing.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    is_variant_null,
    isnotnull,
    lit,
    transform,
    when,
)

from casework.functions.addresses import lookup_url
from casework.functions.json_values import json_text
from casework.functions.rules import has_account
from casework.operators.joins import KeySet
from casework.operators.lineage import eager_checkpoint
from casework.operators.parsing import DOCUMENT, document_value, with_document
from casework.operators.versions import last_version
from casework.schemas import ACCOUNT, ADDRESS, LOOKUP_RESPONSES
from casework.sources.inputs import read_input
from casework.sources.transport import Transport, call, http_get


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded lookup responses from the input directory."""
    return read_input(spark, data_dir, LOOKUP_RESPONSES)


def with_lookup_result(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the lookup result and ``lookup_status`` (found, not_found or error)."""
    http_status = col("http_status")
    value = col("_value")
    account = when(~is_variant_null(value), coalesce(json_text(value), lit("")))
    lookup_status = (
        when(has_account(), "found")
        .when(isnotnull(DOCUMENT) | (http_status == 404), "not_found")
        .otherwise("error")
    )
    first_account = document_value(f"features[0].properties.{ACCOUNT}", "variant")
    return (
        _parse_responses(responses)
        .withColumn("_value", first_account)
        .withColumn(ACCOUNT, account)
        .withColumn("lookup_status", lookup_status)
        .drop("_value", DOCUMENT)
    )


def with_candidates(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``candidates``, the distinct accounts in the response."""
    features = document_value(
        "features", f"array<struct<properties struct<{ACCOUNT} variant>>>"
    )
    accounts = transform(
        features, lambda feature: json_text(feature["properties"][ACCOUNT])
    )
    candidates = array_distinct(
        F.filter(accounts, lambda account: has_account(account))
    )
    return (
        _parse_responses(responses).withColumn("candidates", candidates).drop(DOCUMENT)
    )


def get_latest_lookup_results(responses: DataFrame) -> DataFrame:
    """Return the latest lookup result for each address that has a response."""
    results = with_lookup_result(responses).select(ADDRESS, ACCOUNT, "response_id")
    return last_version(results, [ADDRESS], "response_id").drop("response_id")


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse the JSON bodies of successful responses."""
    return with_document(responses, when(col("http_status") < 400, col("body"))).drop(
        "body"
    )


class LookupService(Protocol):
    """Interface for resolving addresses to accounts."""

    # Number of addresses to look up between writes, or None if lookups are free to repeat.
    batch_size: int | None

    def answers(self, addresses: DataFrame) -> DataFrame:
        """Return one row per address with its lookup result. Addresses must be distinct."""


@dataclass(frozen=True)
class RecordedLookups:
    """Lookup service backed by recorded responses. An address without one counts as not found."""

    responses: DataFrame
    batch_size: int | None = None

    def answers(self, addresses: DataFrame) -> DataFrame:
        # Avoid shuffling response bodies. For a small key set, parse only the matching responses.
        keys = KeySet(addresses, ADDRESS)
        responses = keys.keep(self.responses) if keys.is_small else self.responses
        latest = get_latest_lookup_results(responses).withColumn("responded", lit(True))
        account = when(col("responded"), col(ACCOUNT)).otherwise("")
        return keys.values.join(latest, ADDRESS, "left").select(
            ADDRESS, account.alias(ACCOUNT)
        )


@dataclass(frozen=True)
class LiveLookups:
    """Lookup service that calls ``GET <base_url><address>``.

    At most ``max_calls`` requests run concurrently, spread across ``tasks`` Spark tasks. A failed
    request yields ``''``.
    """

    base_url: str
    timeout: float = 10.0
    max_calls: int = 300
    tasks: int = 10
    batch_size: int | None = 3_000
    transport: Transport = http_get

    def answers(self, addresses: DataFrame) -> DataFrame:
        responses = (
            addresses.select(ADDRESS, lookup_url(self.base_url, ADDRESS).alias("url"))
            .repartition(min(self.tasks, self.max_calls), ADDRESS)
            .mapInArrow(self._fetch, f"{ADDRESS} string, http_status int, body string")
        )
        # Checkpoint eagerly so that downstream actions do not call the service again.
        return eager_checkpoint(with_lookup_result(responses).select(ADDRESS, ACCOUNT))

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch a partition's URLs on an executor, using this task's share of ``max_calls``."""
        with ThreadPoolExecutor(max(1, self.max_calls // self.tasks)) as pool:
            for batch in batches:
                urls = batch["url"].to_pylist()
                results = list(
                    pool.map(lambda url: call(self.transport, url, self.timeout), urls)
                )
                statuses = pa.array([status for status, _ in results], pa.int32())
                bodies = pa.array([body for _, body in results], pa.string())
                yield pa.record_batch(
                    {ADDRESS: batch[ADDRESS], "http_status": statuses, "body": bodies}
                )


def lookup_service(
    spark: SparkSession, data_dir: str, live: LookupService | None
) -> LookupService:
    """Return the live service if given, or fall back to the recorded responses in ``data_dir``."""
    return live or RecordedLookups(read_responses(spark, data_dir))
