"""Forecasts each segment's new postings per day.

Small segments are too noisy to estimate weekly seasonality or trend individually. Both are fitted
on the whole market, and the market forecast is allocated to segments by their recent share.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.base import collection_literal, date_literal, utc_now
from vacancymill.operators.staging import materialize_with_metrics
from vacancymill.plans.gold import CATEGORY_KEYS, count_arrivals_by_day

HORIZON_DAYS = 14

# Days with more than twice, or less than half, their weekday's median are excluded as outliers.
_OUTLIER_FACTOR = 2

_SHARE_HALF_LIFE_DAYS = 28

# Shrinks the trend towards zero until there are about four weeks of history.
_TREND_PRIOR = 1_700


def _forecast_market(history: DataFrame, horizon_days: int) -> list[float]:
    """Forecast total daily postings using one level per weekday and a shared growth rate.

    ``offset`` in ``history`` is in days relative to the first forecast date. Days with no postings
    are outages and are treated as missing.
    """
    weekday_median = F.median("level").over(Window.partitionBy("weekday"))
    weekday_stats = (
        history.groupBy("offset")
        .agg(F.ln(F.sum("new_postings")).alias("level"))
        .withColumn("weekday", F.pmod("offset", 7))
        .withColumn("deviation", F.abs(F.col("level") - weekday_median))
        .where(F.col("deviation") <= math.log(_OUTLIER_FACTOR))
        .groupBy("weekday")
        .agg(
            F.avg("level").alias("level"),
            F.avg("offset").alias("offset"),
            F.regr_sxy("level", "offset").alias("covariation"),
            F.regr_sxx("level", "offset").alias("variation"),
        )
        .collect()
    )
    growth_rate = sum(day.covariation for day in weekday_stats) / (
        sum(day.variation for day in weekday_stats) + _TREND_PRIOR
    )
    intercepts = {
        day.weekday: day.level - growth_rate * day.offset for day in weekday_stats
    }
    return [
        math.exp(intercepts.get(offset % 7, -math.inf) + growth_rate * offset)
        for offset in range(horizon_days)
    ]


def forecast(
    arrivals: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each segment's daily ``forecast`` from ``start_date``, using earlier arrivals."""
    offset = F.date_diff("ingest_date", date_literal(start_date))
    history = arrivals.withColumn("offset", offset).where(
        "offset < 0 AND category IS NOT NULL"
    )
    recency_weight = F.pow(F.lit(2.0), F.col("offset") / _SHARE_HALF_LIFE_DAYS)
    segments = history.groupBy(CATEGORY_KEYS).agg(
        F.sum(F.col("new_postings") * recency_weight).alias("weight")
    )
    share = F.coalesce(
        F.try_divide("weight", segments.agg(F.sum("weight")).scalar()), F.lit(0.0)
    )

    market_forecast = collection_literal(
        _forecast_market(history, horizon_days), "array<double>"
    )
    return segments.select(
        "*", F.posexplode(market_forecast).alias("offset", "market")
    ).select(
        *CATEGORY_KEYS,
        F.date_add(date_literal(start_date), "offset").alias("forecast_date"),
        (share * F.col("market")).alias("forecast"),
    )


def backtest(bronze: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon_days`` days from earlier data and join the ``actual`` counts."""
    arrivals, metrics = materialize_with_metrics(
        count_arrivals_by_day(bronze), last=F.max("ingest_date")
    )
    start_date = (metrics["last"] or utc_now().date()) - timedelta(horizon_days - 1)
    join_keys = [*CATEGORY_KEYS, "forecast_date"]
    actuals = arrivals.withColumnsRenamed(
        {"ingest_date": "forecast_date", "new_postings": "actual"}
    )
    comparison = forecast(arrivals, start_date, horizon_days).join(
        actuals, join_keys, "left"
    )
    return comparison.fillna({"actual": 0}).select(*join_keys, "actual", "forecast")
