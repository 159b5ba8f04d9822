"""Daily counts of opened and closed requests, derived from the source's status change log."""

from calendar import isleap
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from casework.defaults import YEAR
from casework.functions.rules import is_open, percent
from casework.functions.times import utc_date, year_start
from casework.operators.joins import lookup_join
from casework.operators.ordered import running_max, sweep
from casework.schemas import REQUEST_ID, REQUEST_TIME, SERVICE_REQUESTS, STATUS_CHANGES
from casework.sources.inputs import read_input
from casework.sources.warehouse import read_stored

_EVENTS = ("filed", "left_open", "reopened")


def daily_case_flow(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Replay the status log to compute daily filings, closures, reopenings and the open rate.

    Only the first-seen status is stored, so it cannot give point-in-time open counts. Here a
    request starts open when filed, and status changes from then on are applied in order of
    timestamp and change id. Returns one row per day of the year, with end-of-day totals.
    """
    year_end = year_start(year + 1)
    requests = read_stored(spark, data_dir, SERVICE_REQUESTS).filter(
        col(REQUEST_TIME) < year_end
    )
    status_changes = read_input(spark, data_dir, STATUS_CHANGES).filter(
        col("changed_at") < year_end
    )
    filings = requests.select(
        col(REQUEST_TIME).alias("time"), lit("filed").alias("event")
    )
    events = filings.unionByName(_get_status_transitions(status_changes, requests))

    first_day = lit(date(year, 1, 1))
    # Clamp events before the year to day -1, so the window only processes a year's worth of rows.
    day_offset = greatest(datediff(utc_date("time"), first_day), lit(-1))
    date_spine = spark.range(365 + isleap(year), numPartitions=1).selectExpr(
        "int(id) AS day"
    )
    cumulative_window = Window.orderBy("day")
    return (
        events.select(day_offset.alias("day"), "event")
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(*(count_if(col("event") == name).alias(name) for name in _EVENTS))
        .select(
            date_add(first_day, "day").alias("flow_date"),
            *_EVENTS,
            F.sum("filed").over(cumulative_window).alias("total_requests"),
            F.sum(expr("filed + reopened - left_open"))
            .over(cumulative_window)
            .alias("open_requests"),
        )
        .filter(col("flow_date") >= first_day)
        .withColumn("pct_open", percent("open_requests", "total_requests"))
    )


def _get_status_transitions(
    status_changes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ``time`` and ``event`` of each transition into or out of the open state."""
    order_cols = ["changed_at", "change_id"]
    applicable_changes = (
        lookup_join(
            status_changes,
            requests.select(REQUEST_ID, REQUEST_TIME),
            REQUEST_ID,
            how="inner",
        )
        .filter(col("changed_at") >= col(REQUEST_TIME))
        .select(REQUEST_ID, *order_cols, is_open().alias("opens"))
    )
    with_previous = sweep(
        applicable_changes,
        [REQUEST_ID],
        order_cols,
        {"last": running_max(struct(*order_cols, "opens"))},
    )
    event = when(col("opens"), "reopened").otherwise("left_open")
    return with_previous.filter(
        col("opens") != coalesce("last.opens", lit(True))
    ).select(col("changed_at").alias("time"), event.alias("event"))
