"""Data quality checks on landed pages: failures, missing pages and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from casework.functions.json_values import json_type
from casework.operators.lineage import eager_checkpoint
from casework.operators.parsing import document_value, with_document
from casework.sources.feeds import REQUESTS, VIOLATIONS, Feed, union_feeds
from casework.sources.inputs import read_input
from casework.sources.pages import explode_pages, with_page_fault


def page_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages that failed or violate the schema, with the reason, so they can be refetched."""

    def validate_pages(feed: Feed) -> DataFrame:
        pages = with_page_fault(
            read_input(spark, data_dir, feed.pages), feed, check_status=True
        )
        return pages.select(
            "page_id", "download_id", "page_offset", col("fault").alias("reason")
        )

    return union_feeds(spark, validate_pages).dropna(subset="reason")


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request download for duplicate records and missing pages.

    A complete download has a valid page at offset 0 and another after each non-empty page.
    ``resume_offset`` is the first such offset with no valid page, or null if there is none.
    """
    return _audit_feed_downloads(spark, data_dir, REQUESTS)


def violation_download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each violation download for duplicate records and missing pages.

    Same as ``download_audit``, but for the violations feed, where an HTTP error or a timeout also
    invalidates a page.
    """
    return _audit_feed_downloads(spark, data_dir, VIOLATIONS)


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of page records to detect schema drift in the source.

    ``expected`` flags the fields that loads read, and ``first_page_id`` is the first page on which
    each field and type combination appeared.
    """

    def profile_fields(feed: Feed) -> DataFrame:
        records = document_value("rows", "array<map<string, variant>>")
        return (
            with_document(read_input(spark, data_dir, feed.pages), col("body"))
            .select("page_id", explode(records).alias("record"))
            .select("page_id", explode("record").alias("field_name", "value"))
            .groupBy("field_name", json_type(col("value")).alias("json_type"))
            .agg(count("*").alias("records"), F.min("page_id").alias("first_page_id"))
            .withColumn("expected", col("field_name").isin(feed.stored.columns))
        )

    return union_feeds(spark, profile_fields)


def _audit_feed_downloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    entries = explode_pages(read_input(spark, data_dir, feed.pages), feed)
    entries = eager_checkpoint(
        entries.select(
            "download_id", "page_offset", "page_limit", "fault", "record_no", feed.id
        )
    )
    is_first_page_row = zeroifnull("record_no") == 0
    is_valid = isnull("fault")
    totals = entries.groupBy("download_id").agg(
        count_if(is_first_page_row).alias("page_count"),
        count_if(is_first_page_row & is_valid).alias("sound_pages"),
        count(feed.id).alias("records"),
        (count(feed.id) - count_distinct(feed.id)).alias("repeated_records"),
    )

    pages = entries.filter(is_first_page_row)
    next_offset = when(isnotnull("record_no"), col("page_offset") + col("page_limit"))
    expected_offsets = explode(array_compact(array(lit(0), next_offset))).alias(
        "page_offset"
    )
    valid_pages = pages.filter(is_valid).select("download_id", "page_offset").distinct()
    resume_offsets = (
        pages.select("download_id", expected_offsets)
        .distinct()
        .join(
            valid_pages.withColumn("landed", lit(True)),
            ["download_id", "page_offset"],
            "left",
        )
        .groupBy("download_id")
        .agg(F.min(when(isnull("landed"), col("page_offset"))).alias("resume_offset"))
    )
    return totals.join(resume_offsets, "download_id")
