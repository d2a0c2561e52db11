"""The log for outsiders, on made-up lines (see builders) and keys."""

from __future__ import annotations

import hashlib
import hmac
import json

from builders import create, lines_df, update, uuid_of
from pyspark.sql import functions as F

from dwell.plans.pipeline import VisitPipeline
from dwell.plans.sharing import write_shareable_log

DAY = "2026-03-02T"
VALUES = [
    create("v1", DAY + "10:05:00.123456Z", "u1"),
    create("v1", DAY + "10:05:00.123456Z", "u1").replace(uuid_of("u1"), uuid_of("u1").upper()),
    update("v1", DAY + "12:20:00+02:00", "25", 1),
    update("v2", DAY + "10:30:00Z", 5, None),
    create("v2", DAY + "10:01:00Z", "u2"),
    update("v2", DAY + "10:50:00Z", -3, 0.00001),
    f"broken line of {uuid_of('u1')}",
]


def test_summaries_stay_and_ids_go(spark, scratch):
    lines = lines_df(spark, VALUES).withColumn("received_at", F.timestamp_seconds(F.col("line_id")))
    key = b"a key made up for this test"
    shared = write_shareable_log(lines, key, f"{scratch}/one").orderBy("line_id")
    rows = shared.collect()
    assert [r.line_id for r in rows] == [0, 1, 2, 3, 4, 5]
    assert not any(uuid_of(i) in r.value.lower() for r in rows for i in ("v1", "v2", "u1", "u2"))
    code = hmac.new(key, uuid_of("u1").encode(), hashlib.sha256).hexdigest()
    assert {json.loads(r.value)["visit"]["userId"].replace("-", "") for r in rows[:2]} == {code[:32]}
    assert sorted(VisitPipeline(shared).summaries.collect()) == sorted(VisitPipeline(lines).summaries.collect())
    kept = ("message_type", "document_id", "created_at", "engaged_seconds", "completion", "updated_at")
    before, after = (str(VisitPipeline(log).messages.orderBy("line_id").select(*kept).collect()) for log in (lines, shared))
    assert before == after
    assert sorted(r.value for r in spark.read.text(f"{scratch}/one/text").collect()) == sorted(r.value for r in rows)
    again = write_shareable_log(lines, key, f"{scratch}/two").orderBy("line_id").collect()
    other = write_shareable_log(lines, key[::-1], f"{scratch}/three").orderBy("line_id").collect()
    assert again == rows and all(a.value != b.value for a, b in zip(other, rows, strict=True))
