"""Session-level diagnostics: where visits lose data or depend on arrival order.

All of these start from the sessions of :mod:`dwell.operators.sessions`.
Questions about individual messages (which update regressed, which updates
came before their create) label each message with its session first; the
others read the per-session aggregates directly, so they cost one extra
aggregation over sessions and no extra pass over messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor
from dwell.operators.decode import CREATE, UPDATE
from dwell.operators.sessions import GAP_MINUTES, label_messages, session_end


def orphan_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions with updates but no create: they never reach a summary."""
    return sessions.where(F.col("creates") == 0).select(
        "visit_id",
        F.col("start").alias("session_start"),
        session_end(gap_minutes).alias("session_end"),
        "updates",
        "max_engaged_seconds",
    )


def dropped_updates(sessions: DataFrame) -> DataFrame:
    """Visit ids that count in summaries yet lost updates to an orphan session."""
    counted = F.col("creates") > 0
    return (
        sessions.groupBy("visit_id")
        .agg(
            F.count(F.when(counted, 1)).alias("counted_sessions"),
            F.count(F.when(~counted, 1)).alias("orphan_sessions"),
            F.sum(F.when(~counted, F.col("updates"))).alias("lost_updates"),
            F.max(F.when(~counted, F.col("max_engaged_seconds"))).alias("lost_max_engaged_seconds"),
        )
        .where((F.col("counted_sessions") > 0) & (F.col("orphan_sessions") > 0))
    )


def split_visit_ids(sessions: DataFrame) -> DataFrame:
    """Visit ids whose messages fall into two or more sessions."""
    return (
        sessions.groupBy("visit_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("creates") > 0, 1)).alias("sessions_with_create"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
        )
        .where(F.col("sessions") >= 2)
    )


def conflicting_creates(messages: DataFrame, sessions: DataFrame, arrival: str = "line_id") -> DataFrame:
    """Sessions whose creates disagree on reader or article.

    Only sessions holding two or more creates can conflict, so creates are
    labeled against that (small) subset; the kept reader and article are
    those of the create that arrived first, read from the same labeled rows
    so that sessions are computed once.
    """
    candidates = sessions.where(F.col("creates") >= 2)
    creates = messages.where(F.col("message_type") == CREATE)
    labeled = label_messages(creates, candidates)
    first = F.min(F.struct(F.col(arrival), F.col("user_id"), F.col("document_id")))
    return (
        labeled.groupBy("visit_id", "session_start")
        .agg(
            F.count(F.lit(1)).alias("creates"),
            F.count_distinct(F.lower("user_id")).alias("users"),
            F.count_distinct(F.lower("document_id")).alias("documents"),
            first.alias("_first"),
        )
        .where((F.col("users") >= 2) | (F.col("documents") >= 2))
        .select(
            "visit_id",
            "session_start",
            "creates",
            "users",
            "documents",
            F.col("_first.user_id").alias("kept_user_id"),
            F.col("_first.document_id").alias("kept_document_id"),
        )
    )


def update_ties(messages: DataFrame, sessions: DataFrame, arrival: str = "line_id") -> DataFrame:
    """Sessions whose latest instant carries two or more different snapshots.

    Updates with the same ``updated_at`` share an event time and therefore a
    session, so they are matched to the session's latest instant by an
    equi-join on ``(visit_id, updated_at)``.  The kept snapshot is the one
    that arrived last among them (what the latest update is).
    """
    latest = sessions.where(F.col("updates") >= 2).select(
        "visit_id", F.col("start").alias("session_start"), F.col("latest_update.updated_at").alias("updated_at")
    )
    updates = messages.where(F.col("message_type") == UPDATE).select(
        "visit_id", "updated_at", arrival, "engaged_seconds", "completion"
    )
    at_latest = updates.join(latest, ["visit_id", "updated_at"])
    pairs = at_latest.groupBy("visit_id", "session_start", "updated_at", "engaged_seconds", "completion").agg(
        F.max(arrival).alias("_last")
    )
    kept = F.max(F.struct(F.col("_last"), F.col("engaged_seconds"), F.col("completion")))
    return (
        pairs.groupBy("visit_id", "session_start", "updated_at")
        .agg(F.count(F.lit(1)).alias("candidates"), kept.alias("_kept"))
        .where(F.col("candidates") >= 2)
        .select(
            "visit_id",
            "session_start",
            "updated_at",
            "candidates",
            F.col("_kept.engaged_seconds").alias("kept_engaged_seconds"),
            F.col("_kept.completion").alias("kept_completion"),
        )
    )


def engaged_time_regressions(messages: DataFrame, sessions: DataFrame, arrival: str = "line_id") -> DataFrame:
    """Update snapshots whose engaged seconds drop below the previous snapshot."""
    updates = messages.where(F.col("message_type") == UPDATE)
    labeled = label_messages(updates, sessions.where(F.col("updates") >= 2))
    w = Window.partitionBy("visit_id", "session_start").orderBy("updated_at", arrival)
    prev = F.lag("engaged_seconds").over(w)
    return (
        labeled.select(
            "visit_id",
            "session_start",
            arrival,
            "updated_at",
            prev.alias("previous_engaged_seconds"),
            "engaged_seconds",
        )
        .where(F.col("engaged_seconds") < F.col("previous_engaged_seconds"))
    )


def updates_before_create(messages: DataFrame, sessions: DataFrame, arrival: str = "line_id") -> DataFrame:
    """Sessions with a create and updates stamped before that create."""
    both = sessions.where((F.col("creates") > 0) & (F.col("updates") > 0))
    updates = messages.where(F.col("message_type") == UPDATE)
    labeled = label_messages(updates, both, carry={"_create_at": F.col("first_create.created_at")})
    early = labeled.where(F.col("updated_at") < F.col("_create_at"))
    return early.groupBy("visit_id", "session_start", F.col("_create_at").alias("created_at")).agg(
        F.min("updated_at").alias("earliest_update_at"),
        F.count(F.lit(1)).alias("early_updates"),
    )


def visits_without_updates(sessions: DataFrame) -> DataFrame:
    """Per article and creation hour: visits, and those whose session has no update."""
    fc = F.col("first_create")
    return (
        sessions.where(fc.isNotNull())
        .select(
            fc["document_id"].alias("document_id"),
            hour_floor(fc["created_at"]).alias("window_start"),
            (F.col("updates") == 0).alias("_bare"),
        )
        .groupBy("document_id", "window_start")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(F.col("_bare"), 1)).alias("without_update"),
        )
    )
