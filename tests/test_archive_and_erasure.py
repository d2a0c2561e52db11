"""The message archive and the erasure of readers, on made-up log lines (see builders)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from builders import create, lines_df, update, uuid_of
from pyspark.sql import functions as F

from dwell.plans.archive import MessageArchive, arrivals
from dwell.plans.erasure import without_inactive_readers
from dwell.plans.pipeline import VisitPipeline

OLD, NEW = "2026-03-03T", "2026-03-06T"
CUTOFF = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def kept(spark, values):
    return [r.value for r in without_inactive_readers(lines_df(spark, values), CUTOFF).orderBy("line_id").collect()]


# Reader u1 was last seen before the cutoff, u2 came back after it.
OPENED = [create("v1", OLD + "10:00:00Z", "u1"), create("v2", OLD + "10:00:00Z", "u2")]
BACK = create("v3", NEW + "10:00:00Z", "u2")


def test_creates_of_inactive_readers_go_even_if_escaped(spark):
    escaped = create("v4", OLD + "11:00:00Z", "u1").replace(uuid_of("u1"), "\\u0030" + uuid_of("u1")[1:])
    assert json.loads(escaped)["visit"]["userId"] == uuid_of("u1")
    assert kept(spark, [*OPENED, BACK, escaped]) == [OPENED[1], BACK]


def test_ids_anywhere_in_a_text_go_with_it(spark):
    name = uuid_of("u1")
    gone = [f"broken {name.upper()} line", json.dumps({"client": name}), f"ab{name}cd"]
    stays = ["", "", name[:-1], f"broken {uuid_of('u2')} line"]
    assert kept(spark, [*OPENED, BACK, *gone, *stays]) == [OPENED[1], BACK, *stays]


def test_updates_go_if_only_inactive_readers_opened_the_visit(spark):
    shared = [create("v5", OLD + "12:00:00Z", "u1"), create("v5", OLD + "12:00:00Z", "u2")]
    updates = [update(v, OLD + "12:10:00Z", 5, 0.5) for v in ("v1", "v2", "v5", "v9")]
    assert kept(spark, [*OPENED, BACK, *shared, *updates]) == [OPENED[1], BACK, shared[1], *updates[1:]]


def test_erasure_plans_no_cross_join(spark):
    plan = without_inactive_readers(lines_df(spark, OPENED), CUTOFF)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.fixture
def batches(spark):
    spaced = create("v1", OLD + "10:05:00Z").replace(": ", " :  ").replace("T10:05:00Z", "T12:05:00+02:00")
    first = [create("v1", OLD + "10:05:00Z"), update("v1", OLD + "10:20:00Z", 60, None), update("v1", OLD + "10:20:00Z", 90, 1), "junk"]
    second = [spaced, update("v1", OLD + "10:20:00Z", "60", None), create("v2", NEW + "10:05:00Z", "u2")]
    received = F.timestamp_seconds(F.lit(1_772_900_000) + F.col("line_id"))
    lines = lines_df(spark, first + second).withColumn("received_at", received)
    return lines.where(F.col("line_id") < len(first)), lines.where(F.col("line_id") >= len(first)), lines


def test_archive_holds_each_message_once(spark, scratch, batches):
    first, second, lines = batches
    archive = MessageArchive(spark, scratch).initialize()
    assert archive.add_lines(first, "first") and archive.add_lines(second, "second")
    rows = archive.messages().orderBy("first_line_id").collect()
    before = str(rows)
    assert [(r.copies, r.first_line_id, r.last_line_id) for r in rows] == [(2, 0, 4), (2, 1, 5), (1, 2, 2), (1, 6, 6)]
    assert [r.value for r in archive.quarantine().collect()] == ["junk"]
    # The repeated update is the last to arrive, as it is in the log itself.
    summaries = VisitPipeline(messages=arrivals(archive.messages())).summaries
    assert sorted(summaries.collect()) == sorted(VisitPipeline(lines.select("line_id", "value")).summaries.collect())
    assert not archive.add_lines(second, "second")
    assert str(archive.messages().orderBy("first_line_id").collect()) == before
