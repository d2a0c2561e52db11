"""Rebuild visits from typed messages: event time, sessions, visit states.

A visit is not "every message with this id": messages of one visit id are
cut into sessions wherever two consecutive event times are more than the gap
(59 minutes) apart, and each session with a create becomes one visit state.
A create's event time is the start of its UTC hour, an update's is its
``updated_at`` floored to the millisecond, so a create at 10:58 opens a
session that closes at 10:59 unless an update keeps it open.

Sessions are built with Spark's ``session_window`` grouping, which sorts
each visit's rows and merges overlapping windows; the partial aggregate
before the shuffle collapses rows that share a visit id and instant (such as
repeated lines).  The same operator merges *partial sessions*: a stored
session ``[start, last]`` is a row at ``start`` whose window is widened by
``last - start``, so stored sessions and new messages merge exactly as if all
raw messages were sessionized again.  Incremental jobs rely on that.

Ties are broken by an arrival column (``line_id`` for log lines, ``seq``
for the typed feed, or any orderable column): the first create to arrive
defines the visit, and among updates with the greatest ``updated_at`` the
last to arrive wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor, milli_floor, truncate_completion
from dwell.operators.decode import CREATE, UPDATE

GAP_MINUTES = 59

PARTIAL_COLUMNS = (
    "visit_id",
    "start",
    "last",
    "creates",
    "updates",
    "first_create",
    "latest_update",
    "max_engaged_seconds",
)


def event_time(message_type: Column | None = None) -> Column:
    """The session event time of a message (see module docstring)."""
    mt = F.col("message_type") if message_type is None else message_type
    return F.when(mt == CREATE, hour_floor(F.col("created_at"))).otherwise(milli_floor(F.col("updated_at")))


def event_times(messages: DataFrame, arrival: str = "line_id") -> DataFrame:
    """``arrival, message_type, visit_id, event_time`` for every message."""
    return messages.select(arrival, "message_type", "visit_id", event_time().alias("event_time"))


def message_facts(messages: DataFrame, arrival: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per message: the values sessions aggregate.

    ``first_create`` is ``struct(arrival, created_at, user_id, document_id)``
    and ``latest_update`` is ``struct(updated_at, arrival, engaged_seconds,
    completion)``; their struct order makes ``min``/``max`` pick the first
    create and the latest update.  ``keep`` columns are passed through.
    """
    is_create = F.col("message_type") == CREATE
    is_update = F.col("message_type") == UPDATE
    return messages.select(
        "visit_id",
        *keep,
        is_create.cast("long").alias("creates"),
        is_update.cast("long").alias("updates"),
        F.when(
            is_create,
            F.struct(
                F.col(arrival).alias("arrival"),
                F.col("created_at"),
                F.col("user_id"),
                F.col("document_id"),
            ),
        ).alias("first_create"),
        F.when(
            is_update,
            F.struct(
                F.col("updated_at"),
                F.col(arrival).alias("arrival"),
                F.col("engaged_seconds"),
                F.col("completion"),
            ),
        ).alias("latest_update"),
        F.when(is_update, F.col("engaged_seconds")).alias("max_engaged_seconds"),
    )


def session_aggregates() -> list[Column]:
    """Aggregates that merge partial sessions (or message facts) into sessions."""
    return [
        F.sum("creates").alias("creates"),
        F.sum("updates").alias("updates"),
        F.min("first_create").alias("first_create"),
        F.max("latest_update").alias("latest_update"),
        F.max("max_engaged_seconds").alias("max_engaged_seconds"),
    ]


def session_partials(messages: DataFrame, arrival: str = "line_id") -> DataFrame:
    """Turn each typed message into a one-message partial session (:data:`PARTIAL_COLUMNS`)."""
    facts = message_facts(messages.withColumn("_t", event_time()), arrival, keep=("_t",))
    return facts.select(
        "visit_id", F.col("_t").alias("start"), F.col("_t").alias("last"), *PARTIAL_COLUMNS[3:]
    )


def merge_sessions(partials: DataFrame, gap_minutes: int = GAP_MINUTES, extra_keys: tuple = ()) -> DataFrame:
    """Merge partial sessions of each visit id whose spans lie within the gap.

    Input and output have :data:`PARTIAL_COLUMNS`; ``start`` and ``last`` are
    the smallest and largest event time of a session.  Two partials merge when
    one starts at most ``gap_minutes`` after the other's last event (exactly
    the gap still merges).  Merging is associative, so the input may mix raw
    messages and previously merged sessions.  ``extra_keys`` (columns) split
    the merge further, for a first level of :func:`build_sessions`.
    """
    span_secs = (
        (F.unix_micros("last") - F.unix_micros("start")).cast("decimal(20,0)") / F.lit(1_000_000)
    ).cast("decimal(20,6)")
    gap = F.make_interval(mins=F.lit(gap_minutes), secs=span_secs)
    return (
        partials.groupBy("visit_id", *extra_keys, F.session_window("start", gap))
        .agg(F.min("start").alias("start"), F.max("last").alias("last"), *session_aggregates())
        .select(*PARTIAL_COLUMNS)
    )


# Width of the time buckets in which a visit's messages are first sessionized.
SPLIT_HOURS = 6


def build_sessions(
    messages: DataFrame,
    arrival: str = "line_id",
    gap_minutes: int = GAP_MINUTES,
    split_hours: int | None = SPLIT_HOURS,
) -> DataFrame:
    """Sessions of typed messages, with :data:`PARTIAL_COLUMNS`.

    With ``split_hours``, messages are first sessionized per visit id *and*
    time bucket of that many hours, then the partial sessions are merged per
    visit id.  Merging is associative, so the result is the same; the first
    level spreads a visit id with an outsized share of messages over many
    tasks, and the second level only sees a few partial sessions per bucket.
    """
    partials = session_partials(messages, arrival)
    if split_hours:
        bucket = F.floor(F.unix_micros("start") / F.lit(split_hours * 3_600_000_000))
        partials = merge_sessions(partials, gap_minutes, extra_keys=(bucket.alias("_bucket"),))
    return merge_sessions(partials, gap_minutes)


def session_end(gap_minutes: int = GAP_MINUTES) -> Column:
    return F.col("last") + F.make_interval(mins=F.lit(gap_minutes))


def visit_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``visit_id, session_start, session_end, creates, updates`` per session."""
    return sessions.select(
        "visit_id",
        F.col("start").alias("session_start"),
        session_end(gap_minutes).alias("session_end"),
        "creates",
        "updates",
    )


def first_create(sessions: DataFrame, arrival: str = "line_id") -> DataFrame:
    """The create that defines each session's visit (first to arrive)."""
    fc = F.col("first_create")
    return sessions.where(fc.isNotNull()).select(
        "visit_id",
        F.col("start").alias("session_start"),
        fc["arrival"].alias(arrival),
        fc["user_id"].alias("user_id"),
        fc["document_id"].alias("document_id"),
        fc["created_at"].alias("created_at"),
    )


def latest_update(sessions: DataFrame, arrival: str = "line_id") -> DataFrame:
    """The update whose values become each session's engagement."""
    lu = F.col("latest_update")
    return sessions.where(lu.isNotNull()).select(
        "visit_id",
        F.col("start").alias("session_start"),
        lu["arrival"].alias(arrival),
        lu["engaged_seconds"].alias("engaged_seconds"),
        lu["completion"].alias("completion"),
        lu["updated_at"].alias("updated_at"),
    )


def visit_states(sessions: DataFrame) -> DataFrame:
    """One visit per session with a create.

    Identity from the first create; ``engaged_seconds`` (bigint) and
    ``completion`` (int, truncated toward zero, NaN as 0, saturated at the
    int limits) from the latest update, or 0 and 0 without one.
    """
    fc = F.col("first_create")
    lu = F.col("latest_update")
    return sessions.where(fc.isNotNull()).select(
        "visit_id",
        fc["created_at"].alias("created_at"),
        fc["user_id"].alias("user_id"),
        fc["document_id"].alias("document_id"),
        F.coalesce(lu["engaged_seconds"].cast("long"), F.lit(0).cast("long")).alias("engaged_seconds"),
        F.when(lu.isNull(), F.lit(0)).otherwise(truncate_completion(lu["completion"])).alias("completion"),
    )


def states_from_messages(messages: DataFrame, arrival: str = "line_id") -> DataFrame:
    """Typed messages straight to visit states."""
    return visit_states(build_sessions(messages, arrival))


def label_messages(messages: DataFrame, sessions: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Attach ``session_start`` to each message: the session holding it.

    An equi-join on ``visit_id`` with a range condition on the event time; a
    visit id has few sessions (they are at least the gap apart), so the
    range check touches only a handful of rows per message.  ``carry`` names
    further session columns to attach (name -> column of ``sessions``).
    """
    msgs = messages.withColumn("event_time", event_time())
    extra = [col.alias(name) for name, col in (carry or {}).items()]
    sess = sessions.select(
        F.col("visit_id").alias("_sid"), F.col("start").alias("session_start"), F.col("last").alias("_last"), *extra
    )
    cond = (
        (msgs["visit_id"] == sess["_sid"])
        & (msgs["event_time"] >= sess["session_start"])
        & (msgs["event_time"] <= sess["_last"])
    )
    return msgs.join(sess, cond, "inner").drop("_sid", "_last")
