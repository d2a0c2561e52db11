"""Reports over visit states and hourly summaries.

Each report is a short chain of ``groupBy`` / window operations.  Hot keys
are expected (one article draws a tenth of all visits, one crawler makes a
few percent of them), so the reports avoid per-key sorts over raw visits:
counts and sums use partial aggregation, and exact percentiles are read off
a per-article histogram of engaged seconds instead of sorting every visit
of an article in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.columns import hour_floor, seconds_to_hours, utc_date

HOUR_SECONDS = 3600


def top_documents_per_hour(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited articles of each creation hour.

    Ranked by visits, then uniques (both descending), then document id; the
    rank filter lets Spark cut each hour to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy("window_start").orderBy(
        F.col("visits").desc(), F.col("uniques").desc(), F.col("document_id").asc()
    )
    return (
        summaries.select("window_start", "document_id", "visits", "uniques")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "document_id", "visits", "uniques")
    )


def document_completion_rate(states: DataFrame) -> DataFrame:
    """Per article: visits, completed visits, completion sum and rate."""
    return (
        states.groupBy("document_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count(F.when(F.col("completion") >= 1, 1)).alias("completed"),
            F.sum(F.col("completion").cast("long")).alias("completion"),
        )
        .withColumn("completion_rate", F.col("completion").cast("double") / F.col("visits").cast("double"))
    )


def reader_engagement_totals(states: DataFrame) -> DataFrame:
    """Per reader: visits, distinct articles, engaged seconds, completion, first and last visit."""
    return states.groupBy(F.lower("user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("document_id").alias("documents"),
        F.sum("engaged_seconds").cast("long").alias("engaged_seconds"),
        F.sum(F.col("completion").cast("long")).alias("completion"),
        F.min("created_at").alias("first_visit_at"),
        F.max("created_at").alias("last_visit_at"),
    )


def new_readers_per_document_hour(states: DataFrame) -> DataFrame:
    """Per article-hour: distinct readers, and how many read the article for the first time."""
    reader_hours = states.groupBy(
        "document_id", F.lower("user_id").alias("user_id"), hour_floor(F.col("created_at")).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("window_start").over(Window.partitionBy("document_id", "user_id"))
    return (
        reader_hours.withColumn("_first", first)
        .groupBy("document_id", "window_start")
        .agg(
            F.count(F.lit(1)).alias("uniques"),
            F.count(F.when(F.col("window_start") == F.col("_first"), 1)).alias("new_readers"),
        )
        .withColumn("returning_readers", F.col("uniques") - F.col("new_readers"))
    )


def _hour_window(lower_hours: int, upper_hours: int) -> Window:
    return (
        Window.partitionBy("document_id")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(lower_hours * HOUR_SECONDS, upper_hours * HOUR_SECONDS)
    )


def trailing_day_visits(summaries: DataFrame) -> DataFrame:
    """Per summary row: visits over the 24 creation hours ending with it."""
    return summaries.select(
        "document_id",
        "window_start",
        "visits",
        F.sum("visits").over(_hour_window(-23, 0)).cast("long").alias("visits_24h"),
    )


def visit_spikes(summaries: DataFrame, min_visits: int = 20, factor: float = 3.0) -> DataFrame:
    """Article-hours with at least ``min_visits`` and ``factor`` times the prior day's hourly mean."""
    prior = F.coalesce(F.sum("visits").over(_hour_window(-24, -1)), F.lit(0))
    return (
        summaries.select("document_id", "window_start", "visits", (prior.cast("double") / 24.0).alias("baseline"))
        .where((F.col("visits") >= min_visits) & (F.col("visits") >= F.lit(factor) * F.col("baseline")))
    )


def _percentile_positions(n, percents):
    # 1-based position ceil(p * n), with p given in whole percent: exact integer arithmetic.
    return [((n * F.lit(p) + F.lit(99)) / F.lit(100)).cast("long") for p in percents]


def engaged_seconds_percentiles(states: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 and max of engaged seconds per article.

    The p-th percentile is the value at 1-based position ceil(p * n) of the
    sorted values.  Visits are first counted per (article, value); a running
    count over that histogram finds each position, so no task ever sorts an
    article's individual visits.
    """
    hist = states.groupBy("document_id", F.col("engaged_seconds").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    by_value = Window.partitionBy("document_id").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("document_id")
    ranked = hist.withColumn("cum", F.sum("c").over(by_value)).withColumn("n", F.sum("c").over(whole))
    p50, p90, p99 = _percentile_positions(F.col("n"), (50, 90, 99))
    return ranked.groupBy("document_id").agg(
        F.first("n").cast("long").alias("visits"),
        F.min(F.when(F.col("cum") >= p50, F.col("v"))).cast("long").alias("p50"),
        F.min(F.when(F.col("cum") >= p90, F.col("v"))).cast("long").alias("p90"),
        F.min(F.when(F.col("cum") >= p99, F.col("v"))).cast("long").alias("p99"),
        F.max("v").cast("long").alias("max_seconds"),
    )


def document_peak_hour(summaries: DataFrame) -> DataFrame:
    """Each article's busiest creation hour (earliest on ties) and its total visits."""
    peak = F.min(F.struct((-F.col("visits")).alias("neg"), F.col("window_start"), F.col("uniques")))
    return (
        summaries.groupBy("document_id")
        .agg(peak.alias("_peak"), F.sum("visits").cast("long").alias("total_visits"))
        .select(
            "document_id",
            F.col("_peak.window_start").alias("peak_hour"),
            (-F.col("_peak.neg")).alias("peak_visits"),
            F.col("_peak.uniques").alias("peak_uniques"),
            "total_visits",
        )
    )


def repeat_readers(states: DataFrame) -> DataFrame:
    """Reader-article pairs with two or more visits."""
    return (
        states.groupBy("document_id", F.lower("user_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct(hour_floor(F.col("created_at"))).alias("hours"),
            F.min("created_at").alias("first_visit_at"),
            F.max("created_at").alias("last_visit_at"),
            F.sum("engaged_seconds").cast("long").alias("engaged_seconds"),
        )
        .where(F.col("visits") >= 2)
    )


def heavy_readers(states: DataFrame, min_visits: int = 20) -> DataFrame:
    """Reader-hours with at least ``min_visits`` visits (crawlers and the like)."""
    return (
        states.groupBy(F.lower("user_id").alias("user_id"), hour_floor(F.col("created_at")).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("document_id").alias("documents"),
            F.sum("engaged_seconds").cast("long").alias("engaged_seconds"),
        )
        .where(F.col("visits") >= min_visits)
    )


def site_hourly_totals(states: DataFrame) -> DataFrame:
    """Site-wide totals per creation hour; uniques counted across all articles."""
    return states.groupBy(hour_floor(F.col("created_at")).alias("window_start")).agg(
        F.count_distinct("document_id").alias("documents"),
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(F.lower("user_id")).alias("uniques"),
        seconds_to_hours(F.sum("engaged_seconds").cast("long")).alias("engaged_hours"),
        F.sum(F.col("completion").cast("long")).alias("completion"),
    )


def document_daily_totals(states: DataFrame) -> DataFrame:
    """Per article and UTC creation day: visits, day uniques, active hours, engagement."""
    return states.groupBy("document_id", utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(F.lower("user_id")).alias("uniques"),
        F.count_distinct(hour_floor(F.col("created_at"))).alias("active_hours"),
        seconds_to_hours(F.sum("engaged_seconds").cast("long")).alias("engaged_hours"),
        F.sum(F.col("completion").cast("long")).alias("completion"),
    )


def document_totals(states: DataFrame) -> DataFrame:
    """Per article over the whole input, with the span of creation hours."""
    hour = hour_floor(F.col("created_at"))
    return states.groupBy("document_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(F.lower("user_id")).alias("uniques"),
        seconds_to_hours(F.sum("engaged_seconds").cast("long")).alias("engaged_hours"),
        F.sum(F.col("completion").cast("long")).alias("completion"),
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
    )


# Bands of visit duration (latest update minus creation), lower bound in seconds, inclusive.
DURATION_BANDS = (("0-1m", 0), ("1-10m", 60), ("10-60m", 600), ("1-6h", 3600), ("6h+", 21600))


def visit_duration_distribution(sessions: DataFrame) -> DataFrame:
    """Per article: visits by how long they lasted, from creation to the latest update.

    Bands: ``no_update`` (no update reached the session), ``before_create``
    (the latest update is stamped before the create), then the
    :data:`DURATION_BANDS`.  Long bands show readers kept by the gap rule
    across hours; a heavy ``before_create`` band points at client clocks.
    """
    fc, lu = F.col("first_create"), F.col("latest_update")
    d = F.unix_micros(lu["updated_at"]) - F.unix_micros(fc["created_at"])
    band = F.when(lu.isNull(), F.lit("no_update")).when(d < 0, F.lit("before_create"))
    for (label, _), nxt in zip(DURATION_BANDS, DURATION_BANDS[1:] + (None,)):
        band = band.otherwise(F.lit(label)) if nxt is None else band.when(d < F.lit(nxt[1] * 1_000_000), F.lit(label))
    return (
        sessions.where(fc.isNotNull())
        .select(fc["document_id"].alias("document_id"), band.alias("band"))
        .groupBy("document_id", "band")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def peak_concurrent_visits(sessions: DataFrame) -> DataFrame:
    """Per article: its visits, the most that were open at one instant, and the earliest such instant.

    A visit is open from its creation to its latest update, both included; without an update,
    or with one stamped before the creation, only at the creation.  Openings and closings are
    summed per article and minute first, and the level at the start of each minute is carried
    into it, so a busy article is spread over as many tasks as it has minutes.
    Columns: document_id, visits, peak_visits, peak_at.
    """
    opened = F.unix_micros(F.col("first_create.created_at"))
    closed = F.greatest(opened, F.unix_micros(F.col("latest_update.updated_at")))
    # A visit still counts at its last instant and is gone one microsecond later.
    steps = F.array(
        F.struct(opened.alias("at"), F.lit(1).alias("opens"), F.lit(1).alias("step")),
        F.struct((closed + 1).alias("at"), F.lit(0).alias("opens"), F.lit(-1).alias("step")),
    )
    changes = (
        sessions.where(F.col("first_create").isNotNull())
        .select(F.col("first_create.document_id").alias("document_id"), F.inline(steps))
        .groupBy("document_id", F.floor(F.col("at") / 60_000_000).alias("minute"), "at")
        .agg(F.sum("opens").alias("opens"), F.sum("step").alias("step"))
    )
    before = Window.partitionBy("document_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        changes.groupBy("document_id", "minute")
        .agg(F.sum("step").alias("net"))
        .select("document_id", "minute", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("level"))
    )
    within = Window.partitionBy("document_id", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    open_now = changes.withColumn("risen", F.sum("step").over(within)).join(levels, ["document_id", "minute"])
    peak = F.max(F.struct((F.col("level") + F.col("risen")).alias("visits"), (-F.col("at")).alias("at")))
    return (
        open_now.groupBy("document_id")
        .agg(F.sum("opens").alias("visits"), peak.alias("peak"))
        .select("document_id", "visits", F.col("peak.visits").alias("peak_visits"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))
    )


def reader_retention(states: DataFrame) -> DataFrame:
    """Readers by the UTC day of their first visit, and how many of them visit again on each later day.

    Visits are reduced to one row per reader and day before readers are looked at, so a
    crawler weighs no more than anybody else.
    Columns: cohort_day, day_offset, readers, returned, retention.
    """
    day = F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int")
    days = states.select(F.lower("user_id").alias("user_id"), day.alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    returned = (
        days.withColumn("first", first)
        .groupBy("first", (F.col("day") - F.col("first")).alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("returned"))
    )
    # All of a cohort visit on its first day.
    readers = F.max("returned").over(Window.partitionBy("first"))
    return returned.select(
        F.date_from_unix_date("first").alias("cohort_day"),
        "day_offset",
        readers.alias("readers"),
        "returned",
        (F.col("returned") / readers).alias("retention"),
    )


def uniques_without_heavy_readers(states: DataFrame, min_visits: int = 20) -> DataFrame:
    """Per article-hour: distinct readers with and without heavy readers.

    A heavy reader is a reader with at least ``min_visits`` visits in one
    creation hour (see :func:`heavy_readers`); its visits in that hour are
    marked and left out of ``adjusted_uniques``.  Visits are first counted
    per (article, reader, hour); the few heavy (reader, hour) pairs come from
    those counts and are joined back, so no window gathers a crawler's rows.
    Columns: document_id, window_start, visits, uniques, heavy_visits,
    adjusted_uniques.
    """
    hour = hour_floor(F.col("created_at"))
    per_reader = states.groupBy("document_id", F.lower("user_id").alias("user_id"), hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("_v")
    )
    reader_hour = ["user_id", "window_start"]
    heavy = per_reader.groupBy(*reader_hour).agg(F.sum("_v").alias("_all")).where(F.col("_all") >= min_visits)
    marked = per_reader.join(heavy, reader_hour, "left").withColumn("_heavy", F.col("_all").isNotNull())
    return marked.groupBy("document_id", "window_start").agg(
        F.sum("_v").cast("long").alias("visits"),
        F.count(F.lit(1)).alias("uniques"),
        F.sum(F.when(F.col("_heavy"), F.col("_v")).otherwise(F.lit(0))).cast("long").alias("heavy_visits"),
        F.count(F.when(~F.col("_heavy"), 1)).alias("adjusted_uniques"),
    )
