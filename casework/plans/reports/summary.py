"""Compute the summary metrics and render them as a text report."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_number,
    format_string,
    lit,
    posexplode,
    rtrim,
    split,
)

from casework.defaults import RUN_TIME
from casework.functions.times import as_utc
from casework.plans.outcomes import summarize_outcomes, with_outcome
from casework.sources.files import HadoopFiles
from casework.sources.warehouse import Warehouse, read_state

log = logging.getLogger(__name__)

# Report template. The placeholders are the run time, then each count with its percentage.
REPORT_LINES = (
    "311 Service Requests Report",
    "Generated: %s",
    "=" * 50,
    "",
    "Total Service Requests: %s",
    "",
    "Service Requests with Code Violations: %s (%s%%)",
    "",
    "Service Requests with Status 'Open': %s (%s%%)",
)


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, the percentage with a later violation and the percentage open."""
    return summarize_outcomes(with_outcome(*read_state(spark, data_dir)))


def report_text(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite ``report.txt`` with the current summary and return its lines."""
    warehouse = Warehouse(spark, output_dir)
    save_report(warehouse, request_summary(spark, data_dir), run_time)
    lines = split(rtrim("value", lit("\n")), "\n")
    return (
        spark.read.text(warehouse.report_path, wholetext=True)
        .select(posexplode(lines).alias("place", "line"))
        .select((col("place") + 1).alias("line_no"), "line")
    )


def save_report(warehouse: Warehouse, summary: DataFrame, run_time: datetime) -> None:
    """Render a single-row summary and overwrite the report file with it."""
    text = summary.select(render_report(run_time)).first()[0]
    HadoopFiles(warehouse.spark).write_text(warehouse.report_path, text)
    log.info("report: saved to %s", warehouse.report_path)


def render_report(run_time: datetime) -> Column:
    """Return an expression that formats a summary row as the report text.

    Uses ``format_number`` because it rounds half to even, unlike a ``%.1f`` format specifier.
    """
    return format_string(
        "".join(f"{line}\n" for line in REPORT_LINES),
        lit(f"{as_utc(run_time):%Y-%m-%d %H:%M:%S}"),
        format_number("total_requests", 0),
        format_number("requests_with_violations", 0),
        format_number("pct_with_violations", 1),
        format_number("open_requests", 0),
        format_number("pct_open", 1),
    )
