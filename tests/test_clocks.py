"""A clock offset and drift planted in made-up message times are found again."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dwell.operators import clocks


def test_planted_offset_and_drift(spark):
    draw = random.Random(3)
    start = dt.datetime(2026, 3, 2)
    rows = []
    for collector, offset, drift in (("c1", 0, 0), ("c2", 0, 0), ("c3", 0, 0), ("c4", 90, 24)):
        for _ in range(4000):
            sent = start + dt.timedelta(seconds=draw.uniform(0, 2 * 86400))
            days = (sent - start).total_seconds() / 86400
            late = draw.expovariate(1 / 2) if draw.random() < 0.95 else draw.uniform(0, 3600)
            rows.append((f"{collector}/f.jsonl", sent + dt.timedelta(seconds=late + offset + drift * days), sent, None))
    messages = spark.createDataFrame(rows, "file_name string, received_at timestamp, created_at timestamp, updated_at timestamp")
    found = {r.collector: r for r in clocks.collector_clock_skew(clocks.message_delays(messages)).collect()}
    assert found["c4"].offset_seconds == pytest.approx(90 + 24, abs=3)
    assert found["c4"].drift_seconds_per_day == pytest.approx(24, abs=2)
    assert all(abs(found[c].offset_seconds) < 2 and found[c].messages == 4000 for c in ("c1", "c2", "c3"))


def test_a_collector_alone_has_no_offset(spark):
    at = dt.datetime(2026, 3, 2)
    messages = spark.createDataFrame([("c1/f", at, at, None)], "file_name string, received_at timestamp, created_at timestamp, updated_at timestamp")
    assert [tuple(r) for r in clocks.collector_clock_skew(clocks.message_delays(messages)).collect()] == [("c1", 1, 0, None, None)]
