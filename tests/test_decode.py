"""Decoding rules, one changed thing per line.

Every line here is made up for the test: deliberately broken or oddly
formatted JSON around invented ids.
"""

from __future__ import annotations

import json
import math

import pytest
from builders import lines_df, uuid_of

from dwell.operators.decode import decode_lines

VID = uuid_of("v1")
UID = uuid_of("u1")
DID = uuid_of("d1")

GOOD_CREATE = {"messageType": "VisitCreate", "visit": {"id": VID, "userId": UID, "documentId": DID,
                                                       "createdAt": "2026-03-04T07:12:31.508Z"}}
GOOD_UPDATE = {"messageType": "VisitUpdate", "visit": {"id": VID, "engagedTime": 25, "completion": 0.4,
                                                       "updatedAt": "2026-03-04T07:40:02.017Z"}}


def with_visit(base, **changes):
    out = json.loads(json.dumps(base))
    for k, v in changes.items():
        if v is ...:
            out["visit"].pop(k)
        else:
            out["visit"][k] = v
    return json.dumps(out)


GOOD_C = json.dumps(GOOD_CREATE)
GOOD_U = json.dumps(GOOD_UPDATE)

REJECTS = {
    "": "malformed_json",
    "   ": "malformed_json",
    GOOD_C[:-1]: "malformed_json",
    GOOD_C.replace('"', "'"): "malformed_json",
    GOOD_U.replace("0.4", "NaN"): "malformed_json",
    GOOD_C + " trailing": "malformed_json",
    GOOD_C + GOOD_C: "malformed_json",
    GOOD_C + "," + GOOD_C: "malformed_json",
    "[" + GOOD_C + "]": "malformed_json",
    "null": "malformed_json",
    '"text"': "malformed_json",
    GOOD_C + "],[0": "malformed_json",
    GOOD_C + ",0]x": "malformed_json",
    json.dumps({"visit": GOOD_CREATE["visit"]}): "missing_message_type",
    json.dumps({"messageType": None, "visit": GOOD_CREATE["visit"]}): "missing_message_type",
    json.dumps({"MessageType": "VisitCreate", "visit": GOOD_CREATE["visit"]}): "missing_message_type",
    json.dumps({"messageType": "Other", "visit": GOOD_CREATE["visit"]}): "invalid_message_type",
    json.dumps({"messageType": "visitcreate", "visit": GOOD_CREATE["visit"]}): "invalid_message_type",
    json.dumps({"messageType": 5, "visit": GOOD_CREATE["visit"]}): "invalid_message_type",
    json.dumps({"messageType": "VisitCreate"}): "missing_visit",
    json.dumps({"messageType": "VisitCreate", "visit": None}): "missing_visit",
    json.dumps({"messageType": "VisitCreate", "visit": json.dumps(GOOD_CREATE["visit"])}): "missing_visit",
    json.dumps({"messageType": "VisitCreate", "visit": [1, 2]}): "missing_visit",
    json.dumps({"visit": "x", "messageType": "VisitUpdate"}): "missing_visit",
    with_visit(GOOD_CREATE, id=...): "invalid_field:id",
    with_visit(GOOD_CREATE, id="not-a-uuid"): "invalid_field:id",
    with_visit(GOOD_CREATE, id=VID + "\n"): "invalid_field:id",
    with_visit(GOOD_CREATE, userId=...): "invalid_field:userId",
    with_visit(GOOD_CREATE, documentId=5): "invalid_field:documentId",
    with_visit(GOOD_CREATE, createdAt="2026-03-04"): "invalid_field:createdAt",
    with_visit(GOOD_CREATE, createdAt="2026-03-04T07:12:31.508"): "invalid_field:createdAt",
    with_visit(GOOD_CREATE, createdAt="2026-02-30T07:12:31Z"): "invalid_field:createdAt",
    with_visit(GOOD_CREATE, createdAt="2026-03-04T24:00:00Z"): "invalid_field:createdAt",
    with_visit(GOOD_UPDATE, engagedTime=25.5): "invalid_field:engagedTime",
    with_visit(GOOD_UPDATE, engagedTime=2147483648): "invalid_field:engagedTime",
    with_visit(GOOD_UPDATE, engagedTime="abc"): "invalid_field:engagedTime",
    with_visit(GOOD_UPDATE, completion=...): "invalid_field:completion",
    with_visit(GOOD_UPDATE, completion="NaN"): "invalid_field:completion",
    with_visit(GOOD_UPDATE, completion=True): "invalid_field:completion",
    with_visit(GOOD_UPDATE, updatedAt=...): "invalid_field:updatedAt",
    with_visit(GOOD_UPDATE, id="x", engagedTime=None): "invalid_field:id",
}

ACCEPTS = {
    GOOD_C: ("VisitCreate", None, None),
    GOOD_U: ("VisitUpdate", 25, 0.4),
    GOOD_U + "\r": ("VisitUpdate", 25, 0.4),
    "  " + GOOD_U + " \t": ("VisitUpdate", 25, 0.4),
    with_visit(GOOD_UPDATE, engagedTime=25.0): ("VisitUpdate", 25, 0.4),
    GOOD_U.replace('"engagedTime": 25', '"engagedTime": 2.5e1'): ("VisitUpdate", 25, 0.4),
    with_visit(GOOD_UPDATE, engagedTime="25"): ("VisitUpdate", 25, 0.4),
    with_visit(GOOD_UPDATE, engagedTime=-3): ("VisitUpdate", -3, 0.4),
    with_visit(GOOD_UPDATE, completion="0.4"): ("VisitUpdate", 25, 0.4),
    with_visit(GOOD_UPDATE, completion=1): ("VisitUpdate", 25, 1.0),
    with_visit(GOOD_UPDATE, completion=None): ("VisitUpdate", 25, float("nan")),
    with_visit(GOOD_UPDATE, completion=2.5): ("VisitUpdate", 25, 2.5),
    with_visit(GOOD_UPDATE, extra={"a": [1, 2]}): ("VisitUpdate", 25, 0.4),
    json.dumps({"visit": GOOD_UPDATE["visit"], "messageType": "VisitUpdate"}): ("VisitUpdate", 25, 0.4),
    GOOD_U.replace('"completion": 0.4', '"completion": 0.9, "completion": 0.4'): ("VisitUpdate", 25, 0.4),
    with_visit(GOOD_CREATE, id=VID.upper()): ("VisitCreate", None, None),
}


@pytest.fixture(scope="module")
def decoded(spark):
    values = list(REJECTS) + list(ACCEPTS)
    rows = decode_lines(lines_df(spark, values)).collect()
    return {r.value: r for r in rows}


@pytest.mark.parametrize("value", list(REJECTS), ids=range(len(REJECTS)))
def test_rejects(decoded, value):
    row = decoded[value]
    assert row.reason == REJECTS[value]
    assert row.message_type is None and row.visit_id is None


@pytest.mark.parametrize("value", list(ACCEPTS), ids=range(len(ACCEPTS)))
def test_accepts(decoded, value):
    row = decoded[value]
    kind, seconds, completion = ACCEPTS[value]
    assert row.reason is None
    assert row.message_type == kind
    assert row.visit_id == VID
    if kind == "VisitUpdate":
        assert row.engaged_seconds == seconds
        assert (math.isnan(row.completion) and math.isnan(completion)) or row.completion == completion
        assert row.user_id is None and row.created_at is None
    else:
        assert (row.user_id, row.document_id) == (UID, DID)
        assert row.engaged_seconds is None and row.updated_at is None


def test_instants_keep_milliseconds_and_offsets(spark):
    values = [
        with_visit(GOOD_CREATE, createdAt="2026-03-04T21:07:03.081Z"),
        with_visit(GOOD_CREATE, createdAt="2026-03-05T02:37:03.081+05:30"),
        with_visit(GOOD_CREATE, createdAt="2026-03-04T13:07:03.081442-08:00"),
    ]
    rows = decode_lines(lines_df(spark, values)).orderBy("line_id").collect()
    got = [r.created_at.isoformat() for r in rows]
    assert got == ["2026-03-04T21:07:03.081000", "2026-03-04T21:07:03.081000", "2026-03-04T21:07:03.081442"]


def test_the_last_of_a_repeated_visit_counts(spark):
    without = with_visit(GOOD_UPDATE, completion=...)
    null = with_visit(GOOD_UPDATE, completion=None)
    twice = lambda first, second: first[:-1] + ", " + second[second.index('"visit"') :]
    rows = decode_lines(lines_df(spark, [twice(null, without), twice(without, null)])).orderBy("line_id").collect()
    assert [r.reason for r in rows] == ["invalid_field:completion", None]


def test_accepted_plus_rejected_is_input(spark):
    values = list(REJECTS) + list(ACCEPTS)
    df = decode_lines(lines_df(spark, values))
    assert df.count() == len(values)
    assert df.where("reason IS NULL").count() == len(ACCEPTS)
