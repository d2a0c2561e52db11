"""Small hand-made visit logs for tests.

All ids, readers and articles here are made up for the tests; ids are
symbolic (v1, u1, d1) turned into UUIDs.
"""

from __future__ import annotations

import json


def uuid_of(tag: str) -> str:
    """A stable UUID for a symbolic id such as v1, u2 or d3."""
    kinds = {"v": 1, "u": 2, "d": 3}
    return f"{kinds[tag[0]]:08x}-0000-4000-8000-{int(tag[1:]):012x}"


def create(visit: str, at: str, user: str = "u1", doc: str = "d1") -> str:
    payload = {"id": uuid_of(visit), "userId": uuid_of(user), "documentId": uuid_of(doc), "createdAt": at}
    return json.dumps({"messageType": "VisitCreate", "visit": payload})


def update(visit: str, at: str, seconds, completion) -> str:
    payload = {"id": uuid_of(visit), "engagedTime": seconds, "completion": completion, "updatedAt": at}
    return json.dumps({"messageType": "VisitUpdate", "visit": payload})


def lines_df(spark, values: list[str]):
    """A log table with line_id = position, one file, received in order."""
    rows = [(i, "f.jsonl", i + 1, values[i]) for i in range(len(values))]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
