"""Backfills, daily runs and store merges equal one full computation."""

from __future__ import annotations

import datetime as dt

from compare import diff_rows, duck_connection, duck_rows, spark_rows
from pyspark.sql import functions as F
from tables import data_dir
from dwell.plans.published import PublishedSummaries

ROOT = data_dir("sf0.001")


def check(df, sql, root=ROOT):
    columns, expected = duck_rows(duck_connection(root), sql)
    assert df.columns == list(columns)
    problems = diff_rows(spark_rows(df), expected)
    assert not problems, "\n".join(problems)


def test_published_store_rewrites_changed_days_only(spark, scratch):
    columns = "document_id string, window_start timestamp, window_end timestamp, visits long, uniques long, engaged_hours double, completion long"

    def row(article, day, visits):
        start = dt.datetime(2026, 3, day, 10)
        return article, start, start + dt.timedelta(minutes=59), visits, 1, 0.5, 0

    old, new = dt.datetime(2026, 3, 8), F.lit("2026-03-09 00:00:00").cast("timestamp")
    held = [(*row("a", 1, 1), old), (*row("a", 2, 1), old), (*row("b", 2, 7), old), (*row("a", 3, 1), old), (*row("a", 4, 1), old)]
    # The copy on the fourth day is a leftover to remove.
    store = PublishedSummaries(spark, scratch).initialize().load(spark.createDataFrame([*held, held[4]], columns + ", written_at timestamp"))
    folders = dict(zip((1, 2, 3, 4), store.folders("summaries"), strict=True))
    computed = spark.createDataFrame([row("a", 2, 5), row("a", 3, 1), row("c", 5, 2)], columns)
    assert [d.day for d in store.merge(computed, new)] == [2, 4, 5]
    got = {(r.document_id, r.window_start.day): (r.visits, r.written_at.day) for r in store.summaries().collect()}
    assert got == {("a", 1): (1, 8), ("a", 2): (5, 9), ("b", 2): (7, 8), ("a", 3): (1, 8), ("a", 4): (1, 8), ("c", 5): (2, 9)}
    assert store.summaries().count() == len(got)
    assert {folders[1], folders[3]} < set(store.folders("summaries")) and folders[2] not in store.folders("summaries")
    assert store.merge(computed, new) == []
