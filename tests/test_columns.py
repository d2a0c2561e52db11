"""Column expressions against plain Python arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from dwell.functions.columns import hours_text, pack_uuid, truncate_completion, unpack_uuid


def expected_hours_text(seconds: int) -> str:
    q = (Decimal(abs(seconds)) / Decimal(3600)).quantize(Decimal(1).scaleb(-18), rounding=ROUND_HALF_UP)
    text = format(q, "f").rstrip("0").rstrip(".")
    return ("-" if seconds < 0 else "") + text


def test_hours_text_is_exact(spark):
    values = [0, 1, 25, 900, 1800, 3600, 5399, 7 * 3600 + 1, -25, -3600, 2**40 + 7, 123456789012]
    rows = spark.createDataFrame([(v,) for v in values], "s long").select("s", hours_text(F.col("s")).alias("t"))
    got = {r.s: r.t for r in rows.collect()}
    assert got == {v: expected_hours_text(v) for v in values}
    assert got[25] == "0.006944444444444444"
    assert got[900] == "0.25" and got[0] == "0"


def test_truncate_completion(spark):
    values = [0.99, 1.0, 2.5, -1.5, float("nan"), 1e12, -1e12, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c double")
    got = [r.t for r in rows.orderBy("i").select(truncate_completion(F.col("c")).alias("t")).collect()]
    assert got == [0, 1, 2, -1, 0, 2147483647, -2147483648, 0]


def test_packed_uuids_read_back_and_sort_as_their_text(spark):
    values = ["0a000000-0000-4000-8000-00000000000f", "9f3c21de-7f38-4256-b801-413a75f66544", "ffffffff-ffff-ffff-ffff-ffffffffffff"]
    rows = spark.createDataFrame([(v,) for v in [None, *reversed(values)]], "id string").select(pack_uuid(F.col("id")).alias("p"))
    got = rows.orderBy("p").select(F.length("p").alias("n"), unpack_uuid(F.col("p")).alias("id")).collect()
    assert [tuple(r) for r in got] == [(None, None), *((16, v) for v in values)]
