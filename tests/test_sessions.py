"""Session, visit-state and summary rules on small hand-made logs."""

from __future__ import annotations

import pytest
from builders import create, lines_df, update, uuid_of

from dwell.plans.pipeline import VisitPipeline

DAY = "2026-03-02T"


def summary(spark, values):
    rows = VisitPipeline(lines_df(spark, values)).summaries.collect()
    return {
        (r.document_id, r.window_start.strftime("%H:%M")): (r.visits, r.uniques, r.engaged_hours, r.completion)
        for r in rows
    }


def at(t: str) -> str:
    return f"{DAY}{t}Z"


def d1(hour: str) -> tuple[str, str]:
    return (uuid_of("d1"), hour)


def test_two_articles_over_two_hours(spark):
    values = [
        # Read to the end of the hour, not quite to the end of the article.
        create("v7", at("06:02:11"), "u4", "d5"),
        update("v7", at("06:40:00"), 1260, 0.95),
        # Created just before the hour: its updates come too late for the session.
        create("v8", at("06:59:59.999"), "u4", "d5"),
        update("v8", at("07:19:00"), 900, 3),
        # Two updates, the later one counts, read twice over.
        update("v9", at("07:45:00"), 1800, 2),
        create("v9", at("07:00:00"), "u5", "d5"),
        update("v9", at("07:10:00"), 2400, 1),
        # Carried past the hour by an update in between.
        create("v10", at("07:30:00"), "u5", "d6"),
        update("v10", at("07:50:00"), 600, 0.5),
        update("v10", at("08:40:00"), 2700, 1.2),
    ]
    assert summary(spark, values) == {
        (uuid_of("d5"), "06:00"): (2, 1, 0.35, 0),
        (uuid_of("d5"), "07:00"): (1, 1, 0.5, 2),
        (uuid_of("d6"), "07:00"): (1, 1, 0.75, 1),
    }


def test_updates_without_a_create_give_no_row(spark):
    assert summary(spark, [update("v9", at("14:03:00"), 60, 1.5), update("v9", at("14:09:00"), 90, 2)]) == {}


CASES = {
    "exact": ([create("v1", at("10:30:00")), update("v1", at("10:59:00"), 360, 1)], {d1("10:00"): (1, 1, 0.1, 1)}),
    "over": ([create("v1", at("10:30:00")), update("v1", at("10:59:00.001"), 360, 1)], {d1("10:00"): (1, 1, 0.0, 0)}),
    "subms": (
        [create("v1", at("10:30:00")), update("v1", at("10:59:00.000500"), 360, 1)],
        {d1("10:00"): (1, 1, 0.1, 1)},
    ),
    "cross": (
        [create("v1", at("10:58:00")), update("v1", at("11:01:00"), 360, 1), update("v1", at("11:02:00"), 720, 1)],
        {d1("10:00"): (1, 1, 0.0, 0)},
    ),
    "chain": (
        [
            create("v1", at("10:05:00")),
            update("v1", at("10:50:00"), 360, 0.1),
            update("v1", at("11:40:00"), 720, 0.5),
            update("v1", at("12:30:00"), 1800, 1),
        ],
        {d1("10:00"): (1, 1, 0.5, 1)},
    ),
    "early": ([update("v1", at("09:30:00"), 360, 1), create("v1", at("10:45:00"))], {d1("10:00"): (1, 1, 0.1, 1)}),
    "ooo": (
        [update("v1", at("10:20:00"), 360, 0.5), update("v1", at("10:10:00"), 720, 1), create("v1", at("10:05:00"))],
        {d1("10:00"): (1, 1, 0.1, 0)},
    ),
    "tie": (
        [create("v1", at("10:05:00")), update("v1", at("10:10:00"), 720, 1), update("v1", at("10:10:00"), 360, 0.5)],
        {d1("10:00"): (1, 1, 0.1, 0)},
    ),
    "dupc": (
        [create("v1", at("10:20:00")), create("v1", at("10:05:00"), "u2", "d2")],
        {d1("10:00"): (1, 1, 0.0, 0)},
    ),
    "reuse": (
        [create("v1", at("10:05:00")), create("v1", at("11:05:00"))],
        {d1("10:00"): (1, 1, 0.0, 0), d1("11:00"): (1, 1, 0.0, 0)},
    ),
    "bridge": (
        [create("v1", at("10:05:00")), update("v1", at("10:30:00"), 360, 1), create("v1", at("11:05:00"))],
        {d1("10:00"): (1, 1, 0.1, 1)},
    ),
    "trunc": (
        [
            create("v1", at("10:05:00")),
            update("v1", at("10:06:00"), 25, 0.99),
            create("v2", at("10:05:00")),
            update("v2", at("10:06:00"), 0, 2.5),
        ],
        {d1("10:00"): (2, 1, 25 / 3600, 2)},
    ),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_session_edge_cases(spark, case):
    values, expected = CASES[case]
    assert summary(spark, values) == expected


def test_negative_and_huge_completion_saturate(spark):
    from dwell.operators.sessions import build_sessions, visit_states

    values = [
        create("v1", at("10:05:00")),
        update("v1", at("10:06:00"), 5, -1.5),
        create("v2", at("10:05:00")),
        update("v2", at("10:06:00"), 5, 1e12),
        create("v3", at("10:05:00")),
        update("v3", at("10:06:00"), 5, None),
    ]
    p = VisitPipeline(lines_df(spark, values))
    got = {r.visit_id: r.completion for r in visit_states(build_sessions(p.messages)).collect()}
    assert got == {uuid_of("v1"): -1, uuid_of("v2"): 2147483647, uuid_of("v3"): 0}


def test_merging_stored_sessions_equals_one_pass(spark):
    """Sessions merged from two halves equal sessions of all messages at once."""
    from dwell.operators.sessions import merge_sessions, session_partials

    values = [v for case in CASES.values() for v in case[0]]
    msgs = VisitPipeline(lines_df(spark, values)).messages
    first, second = msgs.where("line_id % 2 = 0"), msgs.where("line_id % 2 = 1")
    halves = merge_sessions(session_partials(first)).unionByName(merge_sessions(session_partials(second)))
    merged = merge_sessions(halves)
    whole = merge_sessions(session_partials(msgs))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_hot_visit_split_gives_same_sessions(spark):
    """One visit id with thousands of messages over many hours: the bucketed first level changes nothing."""
    from pyspark.sql import functions as F

    from dwell.operators.sessions import build_sessions

    # Made up for the test: one hot visit with an update every 3 minutes for 20 hours,
    # a 2-hour silence, then more updates, plus creates scattered in between.
    n = 6000
    base = spark.range(n).select(
        F.col("id").alias("line_id"),
        F.lit("VisitUpdate").alias("message_type"),
        F.lit(uuid_of("v1")).alias("visit_id"),
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("document_id"),
        F.lit(None).cast("timestamp").alias("created_at"),
        (F.col("id") % 997).cast("int").alias("engaged_seconds"),
        ((F.col("id") % 7) / 5.0).alias("completion"),
        F.timestamp_seconds(
            F.lit(1772445600) + F.col("id") * 12 + F.when(F.col("id") >= 4000, F.lit(7200)).otherwise(F.lit(0))
        ).alias("updated_at"),
    )
    creates = spark.range(0, n, 500).select(
        (F.col("id") + n).alias("line_id"),
        F.lit("VisitCreate").alias("message_type"),
        F.lit(uuid_of("v1")).alias("visit_id"),
        F.lit(uuid_of("u1")).alias("user_id"),
        F.lit(uuid_of("d1")).alias("document_id"),
        F.timestamp_seconds(F.lit(1772445600) + F.col("id") * 12).alias("created_at"),
        F.lit(None).cast("int").alias("engaged_seconds"),
        F.lit(None).cast("double").alias("completion"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    msgs = base.unionByName(creates).repartition(8)
    one = sorted(map(tuple, build_sessions(msgs, split_hours=None).collect()))
    split = sorted(map(tuple, build_sessions(msgs, split_hours=1).collect()))
    assert one == split
    assert len(one) >= 2
