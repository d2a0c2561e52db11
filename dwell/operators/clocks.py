"""How far collectors' clocks are off, from the delays of the messages they received."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor

#: Delays are first counted in steps of a hundredth of a second.
STEP_MICROS = 10_000
MICROS_PER_DAY = 86_400_000_000


def message_delays(messages: DataFrame) -> DataFrame:
    """(collector, hour, delay, n): how many messages a collector received in an hour so long after their own time (µs)."""
    sent = F.coalesce("created_at", "updated_at")
    return (
        messages.select(
            F.substring_index("file_name", "/", 1).alias("collector"),
            hour_floor(F.col("received_at")).alias("hour"),
            (F.unix_micros("received_at") - F.unix_micros(sent)).alias("delay"),
        )
        .groupBy("collector", "hour", "delay")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def median_delays(delays: DataFrame) -> DataFrame:
    """(hour, subject, is_own, median): exact median delay of a collector in an hour, and of all other collectors.

    Steps of delays are counted first; those counts say which steps hold the
    middle values, and only delays within these are put in order.
    """
    delays = delays.withColumn("step", F.floor(F.col("delay") / STEP_MICROS))
    steps = delays.groupBy("hour", "collector", "step").agg(F.sum("n").alias("n"))
    subjects = delays.select("hour", F.col("collector").alias("subject")).distinct()
    is_own = (F.col("collector") == F.col("subject")).alias("is_own")
    group = ("hour", "subject", "is_own")
    counts = steps.join(subjects, "hour").groupBy("hour", "subject", is_own, "step").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group)
    middle = (
        counts.withColumn("until", F.sum("n").over(whole.orderBy("step")))
        .withColumn("all", F.sum("n").over(whole))
        .selectExpr("*", "until - n AS before", "(all + 1) div 2 AS low", "(all + 2) div 2 AS high")
        .where("before < high AND until >= low")
        .select(*group, "step", "before", "low", "high")
    )
    near = delays.join(middle, ["hour", "step"]).where((F.col("collector") == F.col("subject")) == F.col("is_own"))
    in_order = Window.partitionBy(*group, "step").orderBy("delay", "collector")
    placed = near.withColumn("until", F.col("before") + F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    def holds(place: str):
        return F.col(place).between(F.col("until") - F.col("n") + 1, F.col("until")).cast("int")

    return placed.groupBy(*group).agg((F.sum(F.col("delay") * (holds("low") + holds("high"))) / 2).alias("median"))


def collector_clock_skew(delays: DataFrame) -> DataFrame:
    """Each collector's clock against the others': median offset, and the median slope between any two hours.

    ``delays`` come from :func:`message_delays`; they are read several times and should be stored.
    """
    medians = median_delays(delays)
    apart = (
        medians.where("is_own")
        .join(medians.where("NOT is_own").select("hour", "subject", F.col("median").alias("others")), ["hour", "subject"])
        .select(F.col("subject").alias("collector"), "hour", ((F.col("median") - F.col("others")) / 1e6).alias("difference"))
    )
    later = apart.select("collector", F.col("hour").alias("later"), F.col("difference").alias("then"))
    days = (F.unix_micros("later") - F.unix_micros("hour")) / MICROS_PER_DAY
    slopes = apart.join(later, "collector").where("later > hour").groupBy("collector").agg(
        F.median((F.col("then") - F.col("difference")) / days).alias("drift_seconds_per_day")
    )
    offsets = apart.groupBy("collector").agg(F.count(F.lit(1)).alias("hours"), F.median("difference").alias("offset_seconds"))
    return (
        delays.groupBy("collector")
        .agg(F.sum("n").alias("messages"))
        .join(offsets, "collector", "left")
        .join(slopes, "collector", "left")
        .select("collector", "messages", F.coalesce("hours", F.lit(0)).alias("hours"), "offset_seconds", "drift_seconds_per_day")
    )
