"""Readers' sittings: visits to any articles without a long break in between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A longer break ends a sitting.
BREAK_MINUTES = 59


def reader_sittings(sessions: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """One row per sitting: when it was, what was read in it, and where it began and ended.

    A visit lasts until its latest update.  A sitting goes on while each visit
    begins at most the break after all earlier ones have ended.
    """
    created, updated = F.col("first_create.created_at"), F.col("latest_update.updated_at")
    visits = sessions.where(F.col("first_create").isNotNull()).select(
        F.lower("first_create.user_id").alias("user_id"),
        created.alias("began"),
        F.greatest(created, updated).alias("ended"),
        F.struct(created.alias("created_at"), "visit_id", F.col("first_create.document_id").alias("document_id")).alias("visit"),
        F.coalesce(F.col("latest_update.engaged_seconds").cast("long"), F.lit(0)).alias("engaged_seconds"),
    )
    lasted = ((F.unix_micros("ended") - F.unix_micros("began")).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    sitting = F.session_window("began", F.make_interval(mins=F.lit(break_minutes), secs=lasted))
    return (
        visits.groupBy("user_id", sitting)
        .agg(
            F.min("began").alias("sitting_start"),
            F.max("ended").alias("sitting_end"),
            F.count(F.lit(1)).alias("visits"),
            F.size(F.collect_set("visit.document_id")).cast("long").alias("documents"),
            F.sum("engaged_seconds").alias("engaged_seconds"),
            F.min("visit").alias("first"),
            F.max("visit").alias("last"),
        )
        .select(
            "user_id", "sitting_start", "sitting_end", "visits", "documents", "engaged_seconds",
            F.col("first.document_id").alias("entry_document_id"), F.col("last.document_id").alias("exit_document_id"),
        )
    )
