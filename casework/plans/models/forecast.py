"""Forecast daily requests per ZIP code, to plan inspection staffing.

A forecast is the product of the ZIP code's weekly level, the weekday's share of the week and the
citywide trend. A single ZIP code has too few requests to estimate a trend or distinguish spikes
from noise, so both are derived from citywide daily totals.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    explode,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from casework.defaults import AGENCY
from casework.functions.rules import total
from casework.functions.times import utc_date
from casework.operators.lineage import eager_checkpoint
from casework.schemas import REQUEST_TIME
from casework.sources.feeds import REQUESTS

# Exponential decay factor per week of age, used when estimating a ZIP code's level.
WEEKLY_DECAY = 0.8
# Weekly request volume at which a ZIP code's weekday pattern is shrunk halfway to the city's.
CITY_PRIOR_WEIGHT = 100
# Days far above the centred rolling median over this many weeks are spikes, with near-zero weight.
SEASON_WEEKS = 13
SPIKE_WEIGHT = 0.001


class CityPattern(NamedTuple):
    """Citywide parameters. Days are offsets from the forecast start; weekdays are days mod 7."""

    # Contribution of one request to the weekly level, for days -1, -2 and so on.
    weights: list[float]
    weekday_shares: list[float]
    daily_growth: float


def forecast_daily_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    agency: str = AGENCY,
    first_day: date = date(2025, 11, 3),
    weeks: int = 4,
) -> DataFrame:
    """Forecast daily requests per ZIP code from ``first_day``, alongside the ``actual`` counts.

    The model is fitted on all earlier days since the year's first request, with recent days
    weighted most. Only ZIP codes seen before ``first_day`` are forecast.
    """
    requests = REQUESTS.first_versions(
        REQUESTS.read(spark, data_dir), first_day.year, agency
    )
    day, count = col("day"), col("count")
    daily_counts = eager_checkpoint(
        requests.fillna({"zipcode": ""})
        .groupBy(
            "zipcode", datediff(utc_date(REQUEST_TIME), lit(first_day)).alias("day")
        )
        .count()
    )
    # Safe to collect: at most one row per day of the year, regardless of request volume.
    daily_totals = dict(
        daily_counts.where(day < 0).groupBy("day").sum("count").collect()
    )
    history_days = range(min(daily_totals, default=-1), 0)
    city_pattern = _fit_city_pattern(
        pd.Series(daily_totals, index=history_days, dtype=float).fillna(0)
    )

    weight = get(lit(city_pattern.weights), -day - 1)
    weekday_levels = [
        total(when(pmod(day, lit(7)) == n, weight * count)) for n in range(7)
    ]
    zipcode_stats = daily_counts.groupBy("zipcode").agg(
        F.min(day).alias("first_seen"),
        total(weight * count).alias("level"),
        array(*weekday_levels).alias("by_weekday"),
        map_from_entries(collect_list(when(day >= 0, struct(day, count)))).alias(
            "actuals"
        ),
    )
    smoothed_level = (
        col("by_weekday")[day % 7]
        + CITY_PRIOR_WEIGHT * lit(city_pattern.weekday_shares)[day % 7]
    )
    weekday_share = smoothed_level / (col("level") + CITY_PRIOR_WEIGHT)
    return (
        zipcode_stats.where(col("first_seen") < 0)
        .withColumn("day", explode(sequence(lit(0), lit(7 * weeks - 1))))
        .select(
            "zipcode",
            date_add(lit(first_day), day).alias("request_date"),
            (col("level") * weekday_share * exp(city_pattern.daily_growth * day)).alias(
                "forecast"
            ),
            zeroifnull(try_element_at("actuals", day)).alias("actual"),
        )
    )


def _fit_city_pattern(daily_totals: pd.Series) -> CityPattern:
    """Estimate day weights, weekday seasonality and trend from citywide daily request totals."""
    days = daily_totals.index.to_series()
    weekday = days % 7
    rolling_window = daily_totals.groupby(weekday).rolling(
        SEASON_WEEKS, min_periods=1, center=True
    )
    baseline = rolling_window.median().droplevel(0).sort_index()
    is_inlier = daily_totals <= 1.3 * baseline + 3 * np.sqrt(baseline + 1)
    recency_weights = np.where(is_inlier, 1, SPIKE_WEIGHT) * WEEKLY_DECAY ** (-days / 7)

    growth_rates = np.log1p(daily_totals).diff(28).dropna() / 28
    daily_growth = 0.0
    if len(growth_rates):
        weighted_median = np.quantile(
            growth_rates,
            0.5,
            weights=recency_weights[growth_rates.index],
            method="inverted_cdf",
        )
        daily_growth = float(weighted_median)

    weights = recency_weights / (recency_weights * np.exp(daily_growth * days)).groupby(
        weekday
    ).transform("sum")
    weekday_levels = (weights * daily_totals).groupby(weekday).sum().reindex(
        range(7), fill_value=0
    ) + 0.1
    return CityPattern(
        weights.tolist()[::-1],
        (weekday_levels / weekday_levels.sum()).tolist(),
        daily_growth,
    )
