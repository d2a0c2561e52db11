"""Ingest health: what the collectors delivered, how late, and what was bad.

These read the decoded log (every line with its ``reason``) or the accepted
messages with the time each line was received.  All are single
aggregations or filters; none needs sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor
from dwell.operators.decode import CREATE, UPDATE

# Lateness bands: label and lower bound in seconds (inclusive), in order.
LATENESS_BANDS = (
    ("0-1m", 0),
    ("1-10m", 60),
    ("10-60m", 600),
    ("1-6h", 3600),
    ("6-24h", 21600),
    ("24h+", 86400),
)


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected lines and distinct files per reason."""
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts delivered two or more times.

    Grouping by the text itself; partial aggregation collapses a very common
    text (such as blank lines) map-side before the shuffle.
    """
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") >= 2)
    )


def file_ingest_stats(decoded: DataFrame) -> DataFrame:
    """Per log file: lines, creates, updates, rejected, last line number, arrival span."""
    return decoded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("message_type") == CREATE, 1)).alias("creates"),
        F.count(F.when(F.col("message_type") == UPDATE, 1)).alias("updates"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.max("line_no").alias("max_line_no"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def message_type_hourly_counts(decoded: DataFrame) -> DataFrame:
    """Accepted creates, accepted updates and rejected lines per UTC hour received."""
    return decoded.groupBy(hour_floor(F.col("received_at")).alias("received_hour")).agg(
        F.count(F.when(F.col("message_type") == CREATE, 1)).alias("creates"),
        F.count(F.when(F.col("message_type") == UPDATE, 1)).alias("updates"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def _event_at():
    return F.when(F.col("message_type") == CREATE, F.col("created_at")).otherwise(F.col("updated_at"))


def _lateness_micros():
    return F.unix_micros("received_at") - F.unix_micros(_event_at())


def late_lines(messages: DataFrame, min_seconds: int = 3600) -> DataFrame:
    """Messages received more than ``min_seconds`` after the instant they report."""
    lateness = F.floor(_lateness_micros() / F.lit(1_000_000)).cast("long")
    return messages.select(
        "line_id",
        "message_type",
        "visit_id",
        _event_at().alias("event_at"),
        "received_at",
        lateness.alias("lateness_seconds"),
    ).where(F.col("lateness_seconds") > min_seconds)


def lateness_histogram(messages: DataFrame) -> DataFrame:
    """Creates and updates per lateness band (see :data:`LATENESS_BANDS`)."""
    d = _lateness_micros()
    band = F.when(d < 0, F.lit("early"))
    for (label, low), nxt in zip(LATENESS_BANDS, LATENESS_BANDS[1:] + (None,)):
        if nxt is None:
            band = band.otherwise(F.lit(label))
        else:
            band = band.when(d < F.lit(nxt[1] * 1_000_000), F.lit(label))
    return (
        messages.select(band.alias("band"), "message_type")
        .groupBy("band")
        .agg(
            F.count(F.when(F.col("message_type") == CREATE, 1)).alias("creates"),
            F.count(F.when(F.col("message_type") == UPDATE, 1)).alias("updates"),
        )
    )


def out_of_range_metrics(updates: DataFrame) -> DataFrame:
    """Updates with negative seconds or a completion that is NaN, below 0 or above 1."""
    c = F.col("completion")
    issue = (
        F.when(F.col("engaged_seconds") < 0, F.lit("negative_seconds"))
        .when(F.isnan(c), F.lit("completion_nan"))
        .when(c < 0, F.lit("completion_below_0"))
        .when(c > 1, F.lit("completion_above_1"))
    )
    return updates.select("line_id", "visit_id", "engaged_seconds", "completion", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def collector_quiet_hours(lines: DataFrame, fraction: float = 0.25) -> DataFrame:
    """Receive hours in which a collector delivered far fewer lines than usual.

    A collector is the first path component of ``file_name``.  Every
    collector gets every UTC hour of the input's receive span (hours without
    a line count 0; the grid is one row per collector and hour, bounded by
    time, not by lines).  An hour is quiet for a collector when its line
    count is below ``fraction`` of the median count of all collectors in that
    hour.  Comparing peers in the same hour cancels the daily cycle of
    traffic, and still catches a collector that went down while it trickles a
    few late lines.  Columns: collector, received_hour, lines, typical_lines.
    """
    collector = F.substring_index(F.col("file_name"), "/", 1)
    delivered = lines.groupBy(collector.alias("collector"), hour_floor(F.col("received_at")).alias("received_hour")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    span = delivered.select(F.struct(F.min("received_hour").alias("lo"), F.max("received_hour").alias("hi"))).scalar()
    grid = (
        delivered.select("collector")
        .distinct()
        .withColumn("_span", span)
        .select(
            "collector",
            F.explode(F.sequence(F.col("_span.lo"), F.col("_span.hi"), F.make_interval(hours=F.lit(1)))).alias(
                "received_hour"
            ),
        )
    )
    hourly = grid.join(delivered, ["collector", "received_hour"], "left").select(
        "collector", "received_hour", F.coalesce("lines", F.lit(0)).cast("long").alias("lines")
    )
    typical = hourly.groupBy("received_hour").agg(F.median("lines").alias("typical_lines"))
    return hourly.join(typical, "received_hour").where(F.col("lines") < F.lit(fraction) * F.col("typical_lines")).select(
        "collector", "received_hour", "lines", "typical_lines"
    )
