"""Whole jobs: read inputs, set bad rows aside, write summary tables and text.

``run_hourly_summary_job`` is the batch job over a folder of log files; run it
from the command line with ``python -m dwell.plans.jobs INPUT OUTPUT`` (or
through ``spark-submit``).  ``run_typed_feed_job`` does the same for the
already-typed message feed.

Each job parses its input once: every line is decoded and written to a
staging table partitioned by whether it was accepted, so the quarantine and
the summaries both come from that single pass.  Each run writes into a
fresh ``run-<id>`` folder under the output folder and never removes
anything there, so running a job twice on the same input gives two
identical sets of tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dwell.operators import decode as dec
from dwell.operators import summaries as summ
from dwell.operators import typed_feed
from dwell.plans.pipeline import VisitPipeline
from dwell.sources.logs import number_lines, scan_log_folder, with_arrival_order
from dwell.sources.scratch import new_work_dir

SUMMARIES = "summaries"
QUARANTINE = "quarantine"
LINES = "lines"


def _stage(df: DataFrame, path: str, partition: str) -> DataFrame:
    df.write.partitionBy(partition).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(output_dir: str) -> str:
    """A fresh folder for one run: ``<output_dir>/run-<UTC time>-<random>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{output_dir.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def _path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system Spark would read it with."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def scan_log_input(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines of a log folder or file, to be numbered after decoding."""
    if not _path_exists(spark, input_dir):
        raise FileNotFoundError(f"input folder not found: {input_dir}")
    try:
        return scan_log_folder(spark, input_dir)
    except AnalysisException as exc:
        raise FileNotFoundError(f"input folder not found or unreadable: {input_dir}") from exc


def run_hourly_summary_job(
    spark: SparkSession, input_dir: str, output_dir: str, arrival_index: str | None = None
) -> dict[str, str]:
    """Log folder in; summaries, quarantine and summary text lines out.

    Writes ``summaries`` (Parquet), ``quarantine`` (Parquet: file_name,
    line_no, line_id, value, reason) and ``lines`` (text) into a fresh run
    folder under ``output_dir``.  Returns the three paths.

    With ``arrival_index`` (a table of ``file_name, line_no, line_id`` written by
    the collectors) ties follow ``line_id``; without it, ``(file_name, line_no)``.
    """
    lines = scan_log_input(spark, input_dir)
    out = new_run_dir(output_dir)
    # One decode pass; the raw text is kept only for rejected lines, so numbering
    # the lines afterwards moves no other text.
    scanned = _stage(
        dec.decode_lines(lines)
        .withColumn("_accepted", F.col("reason").isNull())
        .withColumn("value", F.when(~F.col("_accepted"), F.col("value"))),
        f"{out}/_staging/decoded",
        "_accepted",
    )
    decoded = with_arrival_order(number_lines(scanned, input_dir), arrival_index)
    decoded.where(~F.col("_accepted")).select("file_name", "line_no", "line_id", "value", "reason").write.parquet(f"{out}/{QUARANTINE}")
    messages = decoded.where(F.col("_accepted")).select("line_id", *dec.MESSAGE_COLUMNS)
    states = VisitPipeline(messages=messages).states
    totals_path = f"{out}/_staging/totals"
    summ.hourly_totals(states).write.parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    totals.select(*summ.SUMMARY_COLUMNS[:5], (F.col("engaged_seconds") / F.lit(3600.0)).alias("engaged_hours"),
                  "completion").write.parquet(f"{out}/{SUMMARIES}")
    summ.summary_lines(totals).write.text(f"{out}/{LINES}")
    return {k: f"{out}/{k}" for k in (SUMMARIES, QUARANTINE, LINES)}


def run_typed_feed_job(spark: SparkSession, feed: DataFrame, output_dir: str) -> dict[str, str]:
    """Typed feed in; quarantine of invalid rows and hourly summaries out (in a fresh run folder)."""
    out = new_run_dir(output_dir)
    checked = _stage(
        typed_feed.with_feed_reason(feed).withColumn("_valid", F.col("reason").isNull()),
        f"{out}/_staging/checked",
        "_valid",
    )
    checked.where(~F.col("_valid")).drop("_valid").write.parquet(f"{out}/{QUARANTINE}")
    messages = typed_feed.feed_messages(checked.where(F.col("_valid")).drop("_valid", "reason"))
    VisitPipeline(messages=messages, arrival="seq").summaries.write.parquet(f"{out}/{SUMMARIES}")
    return {k: f"{out}/{k}" for k in (SUMMARIES, QUARANTINE)}


def typed_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the typed-feed job on ``<root>/visit_messages.parquet`` into a fresh folder."""
    from dwell.sources.tables import read_typed_feed

    paths = run_typed_feed_job(spark, read_typed_feed(spark, root), new_work_dir(spark, "typed-feed-job"))
    return spark.read.parquet(paths[SUMMARIES])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Hourly article summaries from a folder of visit logs.")
    parser.add_argument("input", help="folder of log files (read recursively)")
    parser.add_argument("output", help="folder that receives one run-<id>/ folder per run")
    parser.add_argument("--arrival-index", help="table of file_name, line_no, line_id giving arrival order")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("dwell-hourly-summaries").getOrCreate()
    try:
        paths = run_hourly_summary_job(spark, args.input, args.output, args.arrival_index)
    except FileNotFoundError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    for name, path in paths.items():
        print(f"{name}: {path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
