"""Approximate queries stay within their stated error; forecasts beat simple baselines."""

from __future__ import annotations

import pytest
from tables import data_dir
from pyspark.sql import functions as F

from dwell.operators import forecast
from dwell.plans import queries

ROOT = data_dir("sf0.01")


@pytest.fixture(scope="module")
def states(spark):
    df = queries.visit_states(spark, ROOT)
    return spark.createDataFrame(df.collect(), df.schema)


def test_document_uniques_within_five_percent(spark, states):
    from dwell.operators.approx import approx_document_uniques
    from dwell.operators.summaries import document_summaries

    est = approx_document_uniques(states)
    exact = document_summaries(states)
    rows = est.join(exact, ["document_id", "window_start"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.uniques_estimate is not None and r.uniques is not None
        assert abs(r.uniques_estimate - r.uniques) <= max(1, 0.05 * r.uniques)
        assert r.uniques_estimate <= r.visits


def test_daily_site_uniques_within_two_percent(spark, states):
    from dwell.functions.columns import utc_date
    from dwell.operators.approx import approx_daily_site_uniques

    est = approx_daily_site_uniques(states)
    exact = states.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")
    )
    for r in est.join(exact, "day").collect():
        assert abs(r.uniques_estimate - r.u) <= max(1, 0.02 * r.u)
        assert r.visits == r.n


def test_percentiles_within_rank_error(spark, states):
    from dwell.operators.approx import approx_engaged_percentiles

    values = {}
    for r in states.select("document_id", "engaged_seconds").collect():
        values.setdefault(r.document_id, []).append(r.engaged_seconds)
    for r in approx_engaged_percentiles(states).collect():
        vs = values[r.document_id]
        assert r.visits == len(vs)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            below = sum(x < v for x in vs) / len(vs)
            at_or_below = sum(x <= v for x in vs) / len(vs)
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_top_documents_heavy_hitters(spark, states):
    from dwell.operators.approx import approx_top_documents

    n = states.count()
    counts = {r.document_id: r["count"] for r in states.groupBy("document_id").count().collect()}
    got = {r.document_id: r.visits_estimate for r in approx_top_documents(states).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[d] >= 0.005 * n and abs(got[d] - counts[d]) <= 0.001 * n for d in got)


def test_forecast_beats_naive_on_held_out_hours(spark):
    """Hold out six hours at several points of the week and compare mean absolute errors."""
    summaries = queries.document_summaries(spark, data_dir("sf0.1"))
    series = forecast.dense_hourly_series(summaries)
    series = spark.createDataFrame(series.collect(), series.schema)
    end = series.agg(F.max("window_start")).first()[0]
    errors = {"seasonal": [], "last": [], "mean24": []}
    for back in (30, 24, 18, 12, 6):
        cut_at = F.lit(end) - F.make_interval(hours=F.lit(back))
        cut = series.where(F.col("window_start") <= cut_at)
        held = series.where((F.col("window_start") > cut_at) & (F.col("window_start") <= cut_at + F.expr("INTERVAL 6 HOURS")))
        pred = forecast.seasonal_forecast(cut, horizon=6).select(
            "document_id", F.col("forecast_hour").alias("window_start"), "visits_forecast"
        )
        last_at = cut.agg(F.max("window_start")).first()[0]
        last = cut.where(F.col("window_start") == F.lit(last_at)).select("document_id", F.col("visits").alias("last"))
        mean24 = (
            cut.where(F.col("window_start") > F.lit(last_at) - F.expr("INTERVAL 24 HOURS"))
            .groupBy("document_id")
            .agg(F.avg("visits").alias("mean24"))
        )
        rows = held.join(pred, ["document_id", "window_start"]).join(last, "document_id").join(mean24, "document_id")
        for r in rows.collect():
            errors["seasonal"].append(abs(r.visits_forecast - r.visits))
            errors["last"].append(abs(r.last - r.visits))
            errors["mean24"].append(abs(r.mean24 - r.visits))
    mae = {k: sum(v) / len(v) for k, v in errors.items()}
    assert len(errors["seasonal"]) > 30
    assert mae["seasonal"] < mae["last"] and mae["seasonal"] < mae["mean24"], mae


def test_odd_dates_neither_stretch_nor_move_the_series(spark):
    hours = ["1970-01-01 00:00", "2026-03-02 10:00", "2026-03-02 12:00", "2999-01-01 00:00"]
    rows = spark.createDataFrame([("d", h, 5) for h in hours], "document_id string, h string, visits long")
    summaries = rows.select("document_id", F.to_timestamp("h").alias("window_start"), "visits")
    series = forecast.dense_hourly_series(summaries, until=F.to_timestamp(F.lit("2026-03-02 13:30")))
    assert [(r.window_start.hour, r.visits) for r in series.orderBy("window_start").collect()] == [(10, 5), (11, 0), (12, 5)]
