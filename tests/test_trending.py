"""Trending articles against plain sums, on made-up hourly visits."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from dwell.operators import survival

HOURLY = "document_id string, window_start timestamp, visits long"
START = dt.datetime(2026, 3, 2)


def hourly(spark, visits):
    return spark.createDataFrame([(a, START + dt.timedelta(hours=h), n) for (a, h), n in sorted(visits.items())], HOURLY)


def test_equals_plain_sums_over_several_weeks(spark, monkeypatch):
    monkeypatch.setattr(survival, "SCORED_ARTICLES", 7)
    draw = random.Random(3)
    # Many equal scores, a gap longer than a visit counts, and hours before 1970.
    visits = {(f"d{draw.randrange(40):02}", draw.choice([0, 400, 900, -500_000]) + draw.randrange(200)): draw.randint(1, 3) for _ in range(400)}
    scores = defaultdict(float)
    hours = {h for _, h in visits}
    for (article, hour), n in visits.items():
        for age in range(168):
            if hour + age in hours:
                scores[hour + age, article] += n * 0.5 ** (age // 6)
    expected = []
    for hour in hours:
        order = sorted((-score, article) for (h, article), score in scores.items() if h == hour)[:4]
        expected += [(START + dt.timedelta(hours=hour + 1), rank, article, -score) for rank, (score, article) in enumerate(order, 1)]
    assert sorted(map(tuple, survival.trending_documents(hourly(spark, visits), 4).collect())) == sorted(expected)


def test_rows_kept_for_ranking_do_not_grow_with_the_articles(spark):
    """A week's scores of 3,000 articles are half a million; each batch passes on the best ten of an hour."""
    visits = {(f"d{n}", n % 168): 1 for n in range(3000)}
    passed_on = survival.leading_documents(hourly(spark, visits).coalesce(1), 10)
    assert passed_on.count() <= 10 * 4 * 168 * passed_on.rdd.getNumPartitions()
