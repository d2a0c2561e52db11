"""Short-term visit forecasts for busy articles from their hourly series.

Readership follows the clock, so each busy article's next hours are
forecast from a seasonal profile: the median of its visits at the same UTC
hour of day over the trailing days.  On held-out hours of the stored week
this beats carrying the last hour forward, the trailing 24-hour mean and a
mean profile (tests/test_approx.py).  Hours without visits count as zero, so
the series is densified per article over the input's hour range first.

Everything is ``groupBy``/join work per article; the dense series has one
row per busy article and hour, bounded by the time range, not by visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_hour():
    return F.make_interval(hours=F.lit(1))


def _hour_of_day(ts):
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def dense_hourly_series(
    summaries: DataFrame, min_share: float = 0.005, days: int = 7, until: Column | None = None
) -> DataFrame:
    """Hourly visits (zeros filled) of articles with at least ``min_share`` of all visits.

    Columns: document_id, window_start, visits.  The hours are the trailing
    ``days`` days up to the last creation hour.  Hours after ``until`` (when
    the last message arrived) come from wrong clocks and are ignored, so one
    stray date neither stretches the series nor moves its end.
    """
    if until is not None:
        summaries = summaries.where(F.col("window_start") <= until)
    last = summaries.select(F.max("window_start")).scalar()
    summaries = summaries.where(F.col("window_start") > last - F.make_interval(days=F.lit(days)))
    bounds = summaries.select(
        F.struct(
            F.min("window_start").alias("first"), F.max("window_start").alias("last"), F.sum("visits").alias("total")
        )
    ).scalar()
    busy = (
        summaries.groupBy("document_id")
        .agg(F.sum("visits").alias("_v"))
        .withColumn("_b", bounds)
        .where(F.col("_v") >= F.lit(min_share) * F.col("_b.total"))
    )
    grid = busy.select(
        "document_id", F.explode(F.sequence(F.col("_b.first"), F.col("_b.last"), _one_hour())).alias("window_start")
    )
    return grid.join(summaries.select("document_id", "window_start", "visits"), ["document_id", "window_start"], "left").select(
        "document_id", "window_start", F.coalesce("visits", F.lit(0)).cast("long").alias("visits")
    )


def seasonal_forecast(series: DataFrame, horizon: int = 6, days: int = 7) -> DataFrame:
    """Forecast ``horizon`` hours past the series end for each article.

    ``series`` is a dense hourly series (document_id, window_start, visits).
    The forecast for an hour is the median of the article's visits at the
    same UTC hour of day over the trailing ``days`` days: the median keeps a
    single spike (a story going viral for an afternoon) from lifting every
    later forecast.  Output: document_id, forecast_hour, horizon,
    visits_forecast, days_observed.
    """
    end = series.select(F.max("window_start")).scalar()
    recent = series.where(F.col("window_start") > end - F.make_interval(days=F.lit(days)))
    profile = recent.groupBy("document_id", _hour_of_day(F.col("window_start")).alias("hod")).agg(
        F.median("visits").alias("visits_forecast"), F.count(F.lit(1)).alias("days_observed")
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ahead = (
        series.select("document_id")
        .distinct()
        .select("document_id", steps)
        .withColumn("forecast_hour", end + F.make_interval(hours=F.col("horizon")))
        .withColumn("hod", _hour_of_day(F.col("forecast_hour")))
    )
    return ahead.join(profile, ["document_id", "hod"], "left").select(
        "document_id",
        "forecast_hour",
        "horizon",
        F.coalesce(F.col("visits_forecast").cast("double"), F.lit(0.0)).alias("visits_forecast"),
        F.coalesce("days_observed", F.lit(0)).alias("days_observed"),
    )
