"""Properties of the summary job on the stored tables.

The junk lines and orphan updates added here are made up for the tests.
"""

from __future__ import annotations

from builders import update
from compare import spark_rows
from tables import data_dir
from pyspark.sql import functions as F

from dwell.plans.pipeline import VisitPipeline
from dwell.sources import tables

ROOT = data_dir("sf0.001")


def summaries_of(lines):
    return sorted(spark_rows(VisitPipeline(lines).summaries))


def test_order_partitioning_and_repeats_change_nothing(spark):
    lines = tables.read_log_table(spark, ROOT)
    base = summaries_of(lines)
    shuffled = lines.repartition(7, F.rand(seed=3))
    assert summaries_of(shuffled) == base
    # Every line delivered again later: same text, new arrival ids after all others.
    again = lines.unionByName(lines.withColumn("line_id", F.col("line_id") + 10**12))
    assert summaries_of(again) == base


def test_junk_and_orphans_change_nothing(spark):
    lines = tables.read_log_table(spark, ROOT)
    base = summaries_of(lines)
    junk = ["", "<html>", "null", "{", '{"messageType":"VisitCreate"}']
    orphans = [update(f"v{900000 + i}", "2026-03-04T10:00:00Z", 10, 0.5) for i in range(5)]
    extra = spark.createDataFrame(
        [(10**13 + i, "junk.jsonl", i + 1, None, v) for i, v in enumerate(junk + orphans)],
        tables.LOG_LINES_SCHEMA,
    )
    assert summaries_of(lines.unionByName(extra)) == base


def test_accepted_plus_rejected_equals_input_and_uniques_bounded(spark):
    lines = tables.read_log_table(spark, ROOT)
    p = VisitPipeline(lines)
    assert p.messages.count() + p.rejected.count() == lines.count()
    assert p.summaries.where("uniques > visits OR uniques < 1").count() == 0
    states = p.states
    assert states.count() == p.summaries.agg(F.sum("visits")).first()[0]
