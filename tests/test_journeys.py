"""Moves between articles and their long-run shares, against plain Python on made-up visits."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from dwell.plans import journeys

STATE = "visit_id string, created_at timestamp, user_id string, document_id string"


def test_equals_a_dense_solution(spark):
    draw = random.Random(2)
    start = dt.datetime(2026, 3, 2)
    visits = [(f"v{n}", start + dt.timedelta(minutes=draw.randrange(0, 2000, 10)), f"u{draw.randint(1, 9)}", f"d{draw.randint(1, 12):02}") for n in range(150)]
    # An article that nobody leaves, and one that nobody reaches from another.
    visits += [("w1", start + dt.timedelta(days=9), "u1", "dead end"), ("w2", start, "alone", "alone")]
    ordered = sorted(visits, key=lambda v: (v[2], v[1], v[0]))
    steps = Counter((a[3], b[3]) for a, b in zip(ordered, ordered[1:], strict=False) if a[2] == b[2] and a[3] != b[3])
    articles = sorted({v[3] for v in visits})
    chances = np.array([[steps[a, b] for b in articles] for a in articles], float)
    chances[chances.sum(axis=1) == 0] = 1
    chances = 0.85 * chances / chances.sum(axis=1, keepdims=True) + 0.15 / len(articles)
    chances[[articles.index("dead end"), articles.index("alone")]] = 1 / len(articles)
    shares = np.linalg.matrix_power(chances, 200)[0]
    rows = {r.document_id: r for r in journeys.next_documents(spark.createDataFrame(visits, STATE)).collect()}
    assert sorted(rows) == articles
    for article, share in zip(articles, shares, strict=True):
        leaving = sorted((-n, b) for (a, b), n in steps.items() if a == article)
        row = rows[article]
        assert row.moves == -sum(n for n, _ in leaving)
        assert (row.next_document_id, row.next_moves) == ((leaving[0][1], -leaving[0][0]) if leaving else (None, 0))
        assert row.long_run_share == pytest.approx(share, rel=0.001)


def test_no_visits(spark):
    assert journeys.next_documents(spark.createDataFrame([], STATE)).isEmpty()


def test_what_every_step_moves_holds_no_ids(spark, monkeypatch):
    tables, stored = {}, journeys._stored
    monkeypatch.setattr(journeys, "_stored", lambda df, name: tables.setdefault(name, df.dtypes) and stored(df, name))
    articles = spark.createDataFrame([("a",), ("b",)], "document_id string")
    shares = journeys.long_run_shares(articles, spark.createDataFrame([("a", "b", 1)], "from_id string, to_id string, n long"))
    assert {r.document_id for r in shares.collect()} == {"a", "b"}
    assert all(kind != "string" for name in ("chances", "shares") for _, kind in tables[name])
