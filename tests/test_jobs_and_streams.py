"""The batch job, the log-folder reader and the streaming jobs on small log folders.

The log lines are made up for the tests (see builders).
"""

from __future__ import annotations

import os

import pytest
from builders import create, update, uuid_of
from compare import spark_rows

from dwell.operators.summaries import summary_lines
from dwell.plans.jobs import main, run_hourly_summary_job
from dwell.plans.pipeline import VisitPipeline
from dwell.sources.logs import read_log_folder, read_log_folder_whole_files
from dwell.sources.scratch import local_path
from dwell.streaming.summary import start_stream_rejects

DAY = "2026-03-02T"
ARRIVAL = "struct<file_name: string, line_no: int>"

FILES = {
    "collector-1/2026-03-02/10/events-000.jsonl": [
        create("v1", DAY + "10:05:00Z", "u1", "d1"),
        update("v1", DAY + "10:20:00Z", 300, 0.5),
        "",
        "not json",
        create("v2", DAY + "10:07:00Z", "u2", "d1") + "\r",
    ],
    "collector-2/2026-03-02/11/events-000.jsonl": [
        update("v1", DAY + "11:10:00Z", 900, 1),
        create("v3", DAY + "11:30:00Z", "u1", "d2"),
        "{'single': 'quotes'}",
        update("v9", DAY + "11:31:00Z", 10, 0.1),
    ],
    "collector-1/2026-03-02/12/events-001.jsonl": [
        update("v3", DAY + "12:20:00Z", 60, 0.25),
        "x" * 5000,
    ],
}


def write_files(root: str, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        path = os.path.join(local_path(root), name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def expected_lines():
    return sorted((name, i + 1, v) for name, lines in FILES.items() for i, v in enumerate(lines))


def as_table(spark):
    rows = [(i, name, no, v) for i, (name, no, v) in enumerate(expected_lines())]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")


@pytest.mark.parametrize("reader", [read_log_folder, read_log_folder_whole_files])
def test_log_folder_reads_every_line_verbatim(spark, scratch, reader):
    write_files(scratch, FILES)
    got = sorted(tuple(r) for r in reader(spark, scratch).collect())
    assert got == expected_lines()


def test_log_folder_numbers_lines_across_splits(spark, scratch):
    many = {"big/file.jsonl": [f"line {i} " + "y" * 200 for i in range(3000)]}
    write_files(scratch, many)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_log_folder(spark, scratch)
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, v) for i, v in enumerate(many["big/file.jsonl"])]


def test_batch_job_writes_summaries_quarantine_and_text(spark, scratch):
    write_files(f"{scratch}/in", FILES)
    paths = run_hourly_summary_job(spark, f"{scratch}/in", f"{scratch}/out")
    got = spark_rows(spark.read.parquet(paths["summaries"]))
    want = spark_rows(VisitPipeline(as_table(spark)).summaries)
    assert sorted(got) == sorted(want)
    reasons = sorted(r.reason for r in spark.read.parquet(paths["quarantine"]).collect())
    assert reasons == ["malformed_json"] * 4
    text = sorted(r.value for r in spark.read.text(paths["lines"]).collect())
    assert text[0].startswith(uuid_of("d1") + ",2026-03-02T10:00:00Z,2026-03-02T10:59:00Z,2,2,")
    again = run_hourly_summary_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(spark_rows(spark.read.parquet(again["summaries"]))) == sorted(got)


def test_batch_job_command_line_rejects_missing_input(spark, scratch, capsys):
    code = main([f"{scratch}/does-not-exist", f"{scratch}/out"])
    assert code == 2
    assert "input folder" in capsys.readouterr().err


def test_stream_rejects_once_each(spark, scratch):
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/quarantine", f"{scratch}/ckpt"
    for name in FILES:
        write_files(inbox, {name: FILES[name]})
        q = start_stream_rejects(spark, inbox, out, ckpt)
        q.awaitTermination()
    values = sorted(r.value for r in spark.read.parquet(out).collect())
    assert values == sorted(["", "not json", "{'single': 'quotes'}", "x" * 5000])


def test_watermarked_stream_closes_old_visits_exactly(spark, scratch):
    """Closed visits match the batch numbers for their hours, and a message dated 2999 closes none of them early."""
    from dwell.streaming.summary import read_watermarked_summary, start_future_messages, start_watermarked_summary

    early = {
        "c/2026-03-02/10/a.jsonl": [
            create("v1", DAY + "10:05:00Z", "u1", "d1"),
            update("v1", DAY + "10:20:00Z", 300, 0.5),
            create("v2", DAY + "10:07:00Z", "u2", "d1"),
            update("v2", DAY + "10:50:00Z", 120, 1),
            create("v6", "2999-01-01T00:00:00Z", "u6", "d6"),
        ],
        "c/2026-03-02/11/a.jsonl": [create("v3", DAY + "11:30:00Z", "u1", "d2")],
    }
    # A much later line moves the watermark past the early visits.
    late = {"c/2026-03-02/20/a.jsonl": [create("v5", DAY + "12:10:00Z", "u5", "d5"), create("v4", DAY + "20:00:00Z", "u4", "d4")]}
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ckpt"
    for files in (early, late):
        write_files(inbox, files)
        q = start_watermarked_summary(spark, inbox, out, ckpt, lateness="1 hour")
        q.awaitTermination()
    got = {(r.document_id, r.window_start.hour): (r.visits, r.uniques_estimate, r.engaged_hours, r.completion)
           for r in read_watermarked_summary(spark, out).collect()}
    assert got[(uuid_of("d1"), 10)] == (2, 2, 420 / 3600, 1)
    assert got[(uuid_of("d2"), 11)] == (1, 1, 0.0, 0)
    assert got[(uuid_of("d5"), 12)] == (1, 1, 0.0, 0)
    assert (uuid_of("d4"), 20) not in got
    start_future_messages(spark, inbox, f"{scratch}/future", f"{scratch}/future-ckpt").awaitTermination()
    assert [r.document_id for r in spark.read.parquet(f"{scratch}/future").collect()] == [uuid_of("d6")]


def test_watermarked_stream_moves_typed_messages_to_find_their_arrival(spark, scratch):
    """The arrival index decides between updates of one instant, and its join moves no text of the lines."""
    from dwell.streaming.summary import read_watermarked_summary, start_watermarked_summary

    files = {
        "c/a.jsonl": [create("v1", DAY + "10:05:00Z", "u1", "d1"), update("v1", DAY + "10:20:00Z", 300, 1)],
        "c/b.jsonl": [update("v1", DAY + "10:20:00Z", 60, 0.5), create("v2", DAY + "20:00:00Z", "u2", "d2"), "not json"],
    }
    # The first file's update arrived last.
    index = [("c/a.jsonl", 1, 0), ("c/b.jsonl", 1, 1), ("c/a.jsonl", 2, 2), ("c/b.jsonl", 2, 3), ("c/b.jsonl", 3, 4)]
    spark.createDataFrame(index, "file_name string, line_no int, line_id long").write.parquet(f"{scratch}/index")
    write_files(f"{scratch}/inbox", files)
    q = start_watermarked_summary(spark, f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ckpt", "1 hour", f"{scratch}/index")
    q.awaitTermination()
    got = [(r.document_id, r.visits, r.engaged_hours, r.completion) for r in read_watermarked_summary(spark, f"{scratch}/table").collect()]
    assert got == [(uuid_of("d1"), 1, 300 / 3600, 1)]
    plan = q._jsq.streamingQuery().lastExecution().analyzed()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    moved = {a.name(): a.dataType().typeName() for a in map(plan.left().output().apply, range(plan.left().output().size()))}
    assert "value" not in moved
    assert [moved[c] for c in ("visit_id", "user_id", "document_id")] == ["binary"] * 3
