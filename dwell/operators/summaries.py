"""Roll visit states up into hourly article summaries.

Every visit is credited to the UTC hour in which it was created, however long
it ran; ``window_end`` is only a label, ``window_start`` plus 59 minutes.
Per (article, hour): visits, distinct readers, engaged hours and completed
reads.  Engaged time is summed as exact 64-bit seconds and divided once, so
the result does not depend on the order of summation.

The rollup is one ``groupBy``: partial aggregation before the shuffle keeps
a hot article-hour from landing whole in one task, and the distinct reader
count runs as Spark's two-phase distinct aggregate, keyed by
(article, hour, reader) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor, hours_text, seconds_to_hours

WINDOW_LABEL_MINUTES = 59

SUMMARY_COLUMNS = (
    "document_id",
    "window_start",
    "window_end",
    "visits",
    "uniques",
    "engaged_hours",
    "completion",
)


def document_hours(states: DataFrame, window_label_minutes: int = WINDOW_LABEL_MINUTES) -> DataFrame:
    """Each visit state placed in its article's creation-hour bucket."""
    start = hour_floor(F.col("created_at"))
    return states.select(
        "visit_id",
        "created_at",
        "document_id",
        start.alias("window_start"),
        (start + F.make_interval(mins=F.lit(window_label_minutes))).alias("window_end"),
    )


def hourly_totals(
    states: DataFrame, window_label_minutes: int = WINDOW_LABEL_MINUTES, distinct_visits: bool = False
) -> DataFrame:
    """Per (document_id, window_start): visits, uniques, engaged_seconds, completion.

    Visit states built by :func:`dwell.operators.sessions.visit_states` never
    share a visit id within one article-hour (creates of one id and hour share
    an event time, hence a session), so ``visits`` is a plain count.  Pass
    ``distinct_visits=True`` for states from elsewhere.
    """
    start = hour_floor(F.col("created_at"))
    visits = F.count_distinct("visit_id") if distinct_visits else F.count(F.lit(1))
    return (
        states.withColumn("window_start", start)
        .groupBy("document_id", "window_start")
        .agg(
            visits.alias("visits"),
            F.count_distinct("user_id").alias("uniques"),
            F.sum("engaged_seconds").cast("long").alias("engaged_seconds"),
            F.sum(F.col("completion").cast("long")).alias("completion"),
        )
        .withColumn("window_end", F.col("window_start") + F.make_interval(mins=F.lit(window_label_minutes)))
    )


def document_summaries(
    states: DataFrame, window_label_minutes: int = WINDOW_LABEL_MINUTES, distinct_visits: bool = False
) -> DataFrame:
    """The hourly article summary table (:data:`SUMMARY_COLUMNS`)."""
    totals = hourly_totals(states, window_label_minutes, distinct_visits)
    return totals.select(
        "document_id",
        "window_start",
        "window_end",
        "visits",
        "uniques",
        seconds_to_hours(F.col("engaged_seconds")).alias("engaged_hours"),
        "completion",
    )


def summary_lines(totals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Render hourly totals as the job's text lines, one ``line`` per row, with the ``keep`` columns after it.

    Seven comma-separated fields, no header or quoting: document, start and
    end as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, visits, uniques, engaged hours as
    an exact decimal (:func:`dwell.functions.columns.hours_text`), completion.
    """
    stamps = F.to_csv(
        F.struct("window_start", "window_end"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"},
    )
    return totals.select(
        F.concat_ws(
            ",",
            F.col("document_id"),
            stamps,
            F.col("visits").cast("string"),
            F.col("uniques").cast("string"),
            hours_text(F.col("engaged_seconds")),
            F.col("completion").cast("string"),
        ).alias("line"),
        *keep,
    )
