"""Erasing readers from a stored log.

Ids are found by taking everything shaped like an id out of each line and
joining those with the readers to erase, so the cost doesn't grow with their
number, and an id in a broken line or an extra field is found like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.operators import decode as dec
from dwell.sources import tables
from dwell.sources.scratch import new_work_dir

#: Readers who have not come back since then are erased.
CUTOFF = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)

# Looking ahead finds ids that overlap, too.
_ANY_ID = r"(?i)(?=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))"


def inactive_readers(creates: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """(user_id): readers all of whose creates date from before ``cutoff``."""
    return creates.groupBy("user_id").agg(F.max("created_at").alias("last")).where(F.col("last") < F.lit(cutoff)).select("user_id")


def erased_lines(lines: DataFrame, messages: DataFrame, readers: DataFrame) -> DataFrame:
    """(line_id) of the lines to erase so that nothing names ``readers`` any more.

    These are lines that hold such a reader's id anywhere in their text, whether
    they decode or not; creates by such a reader, even if the text spells the id
    with escapes; and updates of visits that only such readers opened.
    """
    named = lines.select("line_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit(_ANY_ID), F.lit(1)))).alias("user_id"))
    creates = messages.where(F.col("message_type") == dec.CREATE)
    by_them = named.union(creates.select("line_id", "user_id")).join(readers, "user_id", "left_semi").select("line_id")
    opened = creates.select("visit_id", "user_id").distinct().join(readers.withColumn("goes", F.lit(True)), "user_id", "left")
    theirs = opened.groupBy("visit_id").agg(F.every(F.coalesce("goes", F.lit(False))).alias("all_go")).where("all_go")
    updates = messages.where(F.col("message_type") == dec.UPDATE).join(theirs, "visit_id", "left_semi").select("line_id")
    return by_them.union(updates).distinct()


def without_inactive_readers(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The lines of a log that may stay, unchanged, when readers last seen before ``cutoff`` are erased."""
    path = new_work_dir(lines.sparkSession, "erasure-messages")
    dec.decode_messages(lines).select("line_id", "message_type", "visit_id", "user_id", "created_at").write.parquet(path)
    messages = lines.sparkSession.read.parquet(path)
    readers = inactive_readers(messages.where(F.col("message_type") == dec.CREATE), cutoff)
    return lines.join(erased_lines(lines, messages, readers), "line_id", "left_anti")


def erase_inactive_readers(spark: SparkSession, root: str) -> DataFrame:
    """Write the log and its backfill anew without inactive readers; returns the new log."""
    lines = tables.read_log_table(spark, root).union(tables.read_log_table(spark, root, tables.BACKFILL_TABLE))
    path = new_work_dir(spark, "erased-log")
    without_inactive_readers(lines, CUTOFF).select(*lines.columns).write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)
