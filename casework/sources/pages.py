"""Parsing of raw responses from a paginated download, whose bodies are ``{"rows": [...]}``.

A page is valid if ``rows`` is an array of objects that each contain all of the feed's fields (JSON
null is allowed). A single record with a missing field invalidates the whole page, because it
indicates schema drift at the source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    greatest,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from casework.functions.json_values import json_integer, json_text
from casework.operators.parsing import (
    DOCUMENT,
    document_value,
    with_expensive_column,
    with_document,
)
from casework.schemas import TableSpec
from casework.sources.feeds import Feed

_FIELD_READERS = {"string": json_text, "bigint": json_integer}


def with_page_fault(pages: DataFrame, feed: Feed, check_status: bool) -> DataFrame:
    """Add a ``fault`` column with the reason a page is invalid, or null if it is valid."""
    fields = ", ".join(f"{name}: variant" for name in feed.stored.columns)
    records = document_value("rows", f"array<struct<{fields}>>")

    def has_missing_field(record: Column) -> Column:
        return greatest(*(isnull(record[name]) for name in feed.stored.columns))

    fault = (
        when(isnull(DOCUMENT), "invalid_json")
        .when(isnull("_records"), "no_rows")
        .when(exists("_records", has_missing_field), "bad_record")
    )
    if check_status:
        status = col("http_status")
        http_fault = when(status.isNull(), "no_response").when(
            status >= 400, "http_error"
        )
        fault = http_fault.otherwise(fault)
    parsed = with_document(pages, col("body")).withColumn("_records", records)
    return with_expensive_column(parsed, "fault", fault).drop(DOCUMENT)


def entry_table_spec(feed: Feed) -> TableSpec:
    """Return the table spec for the output of ``explode_pages``, excluding ``fault``."""
    fields = {name: feed.deliveries.types[name] for name in feed.stored.columns}
    return feed.pages.plus(record_no="int", **fields)


def explode_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Explode each valid page into one row per record.

    An invalid or empty page yields a single row with a null ``record_no``. Only invalid pages have
    a ``fault`` and keep their body. Timestamps are left as strings.
    """
    is_valid = isnull("fault")
    entries = (
        with_page_fault(pages, feed, feed.checks_status)
        .withColumn("body", when(~is_valid, col("body")))
        .select(
            *feed.pages.columns,
            "fault",
            posexplode_outer(when(is_valid, col("_records"))).alias(
                "record_no", "_record"
            ),
        )
    )
    fields = {
        name: _FIELD_READERS[feed.deliveries.types[name]](col(f"_record.{name}"))
        for name in feed.stored.columns
    }
    return entries.withColumns(fields).drop("_record")


def get_rejected_entries(entries: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid pages and records with a null ID, each with its rejection ``reason``."""
    has_null_id = isnotnull("record_no") & isnull(feed.id)
    reason = coalesce("fault", when(has_null_id, "null_id"))
    return entries.withColumn("reason", reason).dropna(subset="reason")
