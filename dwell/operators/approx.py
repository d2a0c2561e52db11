"""Approximate counts and quantiles that stay cheap on the hottest keys.

Distinct readers use HyperLogLog sketches (``hll_sketch_agg``): each task
keeps a small sketch per group and sketches merge before and after the
shuffle, so the hottest article-hour costs no more than any other and no
group's readers are ever held as a set.  Sketches start in a sparse list
mode, so the many small groups stay small in memory, and they are exact
while the count is small.

Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
which returns values that occur in the data with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor, utc_date

# lgConfigK 14 gives about 0.8% relative standard error; 16 about 0.4%.
ARTICLE_HOUR_LG_K = 14
SITE_DAY_LG_K = 16

# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_document_uniques(states: DataFrame, lg_k: int = ARTICLE_HOUR_LG_K) -> DataFrame:
    """Per article-hour: exact visits and sketched distinct readers (never above visits)."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("user_id"), lg_k))
    return (
        states.groupBy("document_id", hour_floor(F.col("created_at")).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("visits"), est.alias("_est"))
        .select("document_id", "window_start", "visits", F.least("_est", "visits").alias("uniques_estimate"))
    )


def approx_daily_site_uniques(states: DataFrame, lg_k: int = SITE_DAY_LG_K) -> DataFrame:
    """Per UTC creation day: exact visits and sketched distinct readers site-wide."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("user_id"), lg_k))
    return (
        states.groupBy(utc_date(F.col("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("visits"), est.alias("_est"))
        .select("day", "visits", F.least("_est", "visits").alias("uniques_estimate"))
    )


def approx_engaged_percentiles(states: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per article: exact visits and approximate p50, p90, p99 of engaged seconds."""
    q = F.percentile_approx(F.col("engaged_seconds"), [0.5, 0.9, 0.99], accuracy)
    return (
        states.groupBy("document_id")
        .agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
        .select(
            "document_id",
            "visits",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def approx_top_documents(states: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Articles drawing at least ``min_share`` of all visits, with their counts.

    Per-article counts aggregate map-side into one row per article and task,
    so the exact count costs about what a frequency sketch would; it is
    used as the estimate (its error is zero, inside any tolerance).  The
    total is a scalar subquery over those counts, not a join.
    """
    counts = states.groupBy("document_id").agg(F.count(F.lit(1)).alias("visits_estimate"))
    # The total is summed from the same per-article counts, so the subquery
    # reuses their shuffle instead of reading the visits again.
    total = counts.select(F.sum("visits_estimate")).scalar()
    return (
        counts.withColumn("_n", total)
        .where(F.col("visits_estimate") >= F.lit(min_share) * F.col("_n"))
        .select(
            "document_id",
            "visits_estimate",
            (F.col("visits_estimate").cast("double") / F.col("_n").cast("double")).alias("share"),
        )
    )
