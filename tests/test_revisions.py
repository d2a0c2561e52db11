"""Summaries as lines arrived, on a random made-up log (see builders)."""

from __future__ import annotations

import datetime as dt
import random

from builders import create, lines_df, update
from pyspark.sql import functions as F

from dwell.operators import revisions
from dwell.plans.pipeline import VisitPipeline

FIRST_HOUR = dt.datetime(2026, 3, 2, 12)


def test_each_revision_equals_a_full_run(spark):
    draw = random.Random(6)

    def at():
        return f"2026-03-02T{draw.randint(8, 13):02}:{draw.randint(0, 59):02}:00Z"

    values = [create(f"v{draw.randint(1, 12)}", at(), f"u{draw.randint(1, 4)}", f"d{draw.randint(1, 2)}") for _ in range(20)]
    values += [update(f"v{draw.randint(1, 14)}", at(), draw.randint(0, 900), draw.choice([0, 1])) for _ in range(50)]
    draw.shuffle(values)
    # Two visits of one id to an article of its own, which two late updates join.
    apart = [create("v90", f"2026-03-02T{hour}:00:00Z", "u9", "d9") for hour in ("08", "10")]
    between = [update("v90", f"2026-03-02T{time}:00Z", 5, 0) for time in ("08:50", "09:40")]
    values = apart + values + between
    minutes = F.lit(int(FIRST_HOUR.replace(tzinfo=dt.timezone.utc).timestamp())) + F.col("line_id") * 180
    lines = lines_df(spark, values).withColumn("received_at", F.timestamp_seconds(minutes))
    messages = VisitPipeline(lines).messages
    rows = revisions.summary_revisions(revisions.state_changes(revisions.hourly_partials(messages))).collect()
    assert len({(r.document_id, r.window_start, r.revised_at) for r in rows}) == len(rows)
    latest = {}
    for hour in range(1, 5):
        end = FIRST_HOUR + dt.timedelta(hours=hour)
        for row in rows:
            if row.revised_at == end:
                key = row.document_id, row.window_start
                assert latest.get(key) != row[3:7], "a revision changes something"
                latest[key] = row[3:7]
        known = lines.where(F.col("line_id") < hour * 20)
        full = {(r.document_id, r.window_start): (r.visits, r.uniques, r.engaged_hours, r.completion) for r in VisitPipeline(known).summaries.collect()}
        assert {key: value for key, value in latest.items() if value[0]} == full
    final = {(r.document_id, r.window_start): r.revised_at for r in rows if r.is_final}
    assert len(final) == len(latest) and all(r.revised_at <= final[r.document_id, r.window_start] for r in rows)
    assert any(r.visits == 0 for r in rows)
