"""What the hourly summaries said at the end of each hour in which lines were received.

A visit is rebuilt for each hour that brought lines for it, from the partial
sessions of that and all earlier hours; merging sessions is associative, so
none of its messages is read again.  Each rebuilt visit counts from its hour
until the next one that brought lines.  The differences at those moments are
added up for each article-hour, and their running sums are the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor, seconds_to_hours
from dwell.operators import sessions as ses

COUNTS = ("visits", "engaged_seconds", "completion")


def hourly_partials(messages: DataFrame, arrival: str = "line_id") -> DataFrame:
    """Partial sessions of each visit id and receive hour; ``visit_id`` holds both, as (id, heard)."""
    received = messages.withColumn("visit_id", F.struct(F.col("visit_id").alias("id"), hour_floor(F.col("received_at")).alias("heard")))
    return ses.merge_sessions(ses.session_partials(received, arrival))


def state_changes(partials: DataFrame) -> DataFrame:
    """Visits as they begin (sign 1) and cease (sign -1) to count, ``at`` the start of a receive hour.

    ``partials`` come from :func:`hourly_partials`; they are read twice and should be stored.
    """
    hours = partials.select("visit_id.*").distinct()
    hours = hours.withColumn("until", F.lead("heard").over(Window.partitionBy("id").orderBy("heard")))
    hours = hours.select(F.col("id").alias("of"), F.col("heard").alias("since"), "until")
    known = partials.join(hours, (F.col("visit_id.id") == F.col("of")) & (F.col("visit_id.heard") <= F.col("since")))
    rebuilt = ses.visit_states(ses.merge_sessions(known.withColumn("visit_id", F.struct("of", "since", "until"))))
    moments = F.array(
        F.struct(F.col("visit_id.since").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("visit_id.until").alias("at"), F.lit(-1).alias("sign")),
    )
    return (
        rebuilt.withColumn("window_start", hour_floor(F.col("created_at")))
        .select("document_id", "window_start", F.lower("user_id").alias("user_id"), *COUNTS[1:], F.inline(moments))
        .where(F.col("at").isNotNull())
    )


def summary_revisions(changes: DataFrame) -> DataFrame:
    """One row for each article-hour and receive hour after which its summary differed from before."""
    hour = ("document_id", "window_start")
    by_reader = changes.groupBy(*hour, "user_id", "at").agg(
        F.sum("sign").alias("visits"), *(F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS[1:])
    )
    # A reader counts while at least one of their visits does.
    after = F.sum("visits").over(Window.partitionBy(*hour, "user_id").orderBy("at"))
    joined = (after > 0).cast("int") - (after - F.col("visits") > 0).cast("int")
    values = (*COUNTS, "uniques")
    steps = by_reader.withColumn("uniques", joined).groupBy(*hour, "at").agg(*(F.sum(c).alias(c) for c in values))
    changed = steps.where(F.greatest(*(F.abs(c) for c in values)) > 0)
    in_order = Window.partitionBy(*hour).orderBy("at")
    return changed.select(
        *hour,
        (F.col("at") + F.expr("INTERVAL 1 HOUR")).alias("revised_at"),
        *(F.sum(c).over(in_order).cast("long").alias(c) for c in ("visits", "uniques")),
        seconds_to_hours(F.sum("engaged_seconds").over(in_order)).alias("engaged_hours"),
        F.sum("completion").over(in_order).cast("long").alias("completion"),
        F.lead("at").over(in_order).isNull().alias("is_final"),
    )
