"""Ready-made queries over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``visit_lines.parquet``, ``backfill_lines.parquet``,
``visit_messages.parquet``, ``summary_store.parquet``) and returns a lazy
``DataFrame``.  They are thin: the work lives in :mod:`dwell.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.operators import approx, audience, clocks, diagnostics, forecast, ingest, reports, sessions, sittings, summaries, survival, typed_feed
from dwell.operators import decode as dec
from dwell.plans.pipeline import VisitPipeline
from dwell.sources import tables
from dwell.sources.scratch import new_work_dir


def log_pipeline(spark: SparkSession, root: str, table: str = tables.LOG_TABLE) -> VisitPipeline:
    return VisitPipeline(tables.read_log_table(spark, root, table))


def typed_log_pipeline(spark: SparkSession, root: str) -> VisitPipeline:
    """The log's typed messages, written once, for queries that read both them and their sessions."""
    path = new_work_dir(spark, "typed-messages")
    log_pipeline(spark, root).messages.select("line_id", *dec.MESSAGE_COLUMNS).write.parquet(path)
    return VisitPipeline(messages=spark.read.parquet(path))


def feed_pipeline(spark: SparkSession, root: str) -> VisitPipeline:
    msgs = typed_feed.feed_messages(tables.read_typed_feed(spark, root))
    return VisitPipeline(messages=msgs, arrival="seq")


# Decoding -------------------------------------------------------------------


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    p = log_pipeline(spark, root)
    return p.messages.select("line_id", *dec.MESSAGE_COLUMNS)


def visit_creates(spark: SparkSession, root: str) -> DataFrame:
    return dec.visit_creates(log_pipeline(spark, root).messages)


def visit_updates(spark: SparkSession, root: str) -> DataFrame:
    return dec.visit_updates(log_pipeline(spark, root).messages)


def _quarantined(rejected: DataFrame, name: str) -> DataFrame:
    """Rejected rows written to a quarantine table of their own, and read back from it."""
    path = new_work_dir(rejected.sparkSession, name)
    rejected.write.parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return _quarantined(log_pipeline(spark, root).rejected.select("line_id", "value", "reason"), "rejected-lines")


# Sessions and visits --------------------------------------------------------


def event_times(spark: SparkSession, root: str) -> DataFrame:
    return sessions.event_times(log_pipeline(spark, root).messages)


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.visit_sessions(log_pipeline(spark, root).sessions)


def first_create(spark: SparkSession, root: str) -> DataFrame:
    return sessions.first_create(log_pipeline(spark, root).sessions)


def latest_update(spark: SparkSession, root: str) -> DataFrame:
    return sessions.latest_update(log_pipeline(spark, root).sessions)


def visit_states(spark: SparkSession, root: str) -> DataFrame:
    return log_pipeline(spark, root).states


# Hourly summaries -----------------------------------------------------------


def document_hours(spark: SparkSession, root: str) -> DataFrame:
    return summaries.document_hours(log_pipeline(spark, root).states)


def document_summaries(spark: SparkSession, root: str) -> DataFrame:
    return log_pipeline(spark, root).summaries


def document_visits(spark: SparkSession, root: str) -> DataFrame:
    return document_summaries(spark, root).select("document_id", "window_start", "visits")


def document_uniques(spark: SparkSession, root: str) -> DataFrame:
    return document_summaries(spark, root).select("document_id", "window_start", "uniques")


def document_engaged_hours(spark: SparkSession, root: str) -> DataFrame:
    return document_summaries(spark, root).select("document_id", "window_start", "engaged_hours")


def document_completions(spark: SparkSession, root: str) -> DataFrame:
    return document_summaries(spark, root).select("document_id", "window_start", "completion")


def summary_lines(spark: SparkSession, root: str) -> DataFrame:
    """Render the summaries as text, write them to a fresh folder, read them back."""
    out = new_work_dir(spark, "summary-lines")
    summaries.summary_lines(log_pipeline(spark, root).totals).write.text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


# Diagnostics ----------------------------------------------------------------


def orphan_sessions(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.orphan_sessions(log_pipeline(spark, root).sessions)


def dropped_updates(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.dropped_updates(log_pipeline(spark, root).sessions)


def split_visit_ids(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.split_visit_ids(log_pipeline(spark, root).sessions)


def conflicting_creates(spark: SparkSession, root: str) -> DataFrame:
    p = typed_log_pipeline(spark, root)
    return diagnostics.conflicting_creates(p.messages, p.sessions)


def update_ties(spark: SparkSession, root: str) -> DataFrame:
    p = typed_log_pipeline(spark, root)
    return diagnostics.update_ties(p.messages, p.sessions)


def engaged_time_regressions(spark: SparkSession, root: str) -> DataFrame:
    p = typed_log_pipeline(spark, root)
    return diagnostics.engaged_time_regressions(p.messages, p.sessions)


def updates_before_create(spark: SparkSession, root: str) -> DataFrame:
    p = typed_log_pipeline(spark, root)
    return diagnostics.updates_before_create(p.messages, p.sessions)


def visits_without_updates(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.visits_without_updates(log_pipeline(spark, root).sessions)


# Reports --------------------------------------------------------------------


def top_documents_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_documents_per_hour(log_pipeline(spark, root).summaries)


def document_completion_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.document_completion_rate(log_pipeline(spark, root).states)


def reader_engagement_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.reader_engagement_totals(log_pipeline(spark, root).states)


def new_readers_per_document_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_readers_per_document_hour(log_pipeline(spark, root).states)


def trailing_day_visits(spark: SparkSession, root: str) -> DataFrame:
    return reports.trailing_day_visits(log_pipeline(spark, root).summaries)


def visit_spikes(spark: SparkSession, root: str) -> DataFrame:
    return reports.visit_spikes(log_pipeline(spark, root).summaries)


def engaged_seconds_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.engaged_seconds_percentiles(log_pipeline(spark, root).states)


def document_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.document_peak_hour(log_pipeline(spark, root).summaries)


def repeat_readers(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_readers(log_pipeline(spark, root).states)


def heavy_readers(spark: SparkSession, root: str) -> DataFrame:
    return reports.heavy_readers(log_pipeline(spark, root).states)


def uniques_without_heavy_readers(spark: SparkSession, root: str) -> DataFrame:
    return reports.uniques_without_heavy_readers(log_pipeline(spark, root).states)


def site_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.site_hourly_totals(log_pipeline(spark, root).states)


def document_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.document_daily_totals(log_pipeline(spark, root).states)


def document_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.document_totals(log_pipeline(spark, root).states)


def related_documents(spark: SparkSession, root: str) -> DataFrame:
    """Related articles from the reading lists of all readers but heavy ones, written once."""
    path = new_work_dir(spark, "articles-read")
    states = log_pipeline(spark, root).states
    reads = audience.articles_read(states)
    heavy = reports.heavy_readers(states).select("user_id").distinct()
    reads.join(heavy, "user_id", "left_anti").write.parquet(path)
    return audience.related_documents(spark.read.parquet(path))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Common readers of busy article-days, answered from a stored table of reader summaries."""
    path = new_work_dir(spark, "reader-summaries")
    audience.reader_summaries(log_pipeline(spark, root).states).write.parquet(path)
    return audience.audience_overlap(spark.read.parquet(path))


def reading_survival(spark: SparkSession, root: str) -> DataFrame:
    received = tables.read_log_table(spark, root).select(F.max("received_at")).scalar()
    return survival.reading_survival(survival.reading_lengths(log_pipeline(spark, root).sessions, received))


def trending_documents(spark: SparkSession, root: str) -> DataFrame:
    """Trending articles from the hourly visits, written once."""
    path = new_work_dir(spark, "hourly-visits")
    document_visits(spark, root).write.parquet(path)
    return survival.trending_documents(spark.read.parquet(path))


# Approximate ----------------------------------------------------------------


def approx_document_uniques(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_document_uniques(log_pipeline(spark, root).states)


def approx_daily_site_uniques(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_site_uniques(log_pipeline(spark, root).states)


def approx_engaged_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_engaged_percentiles(log_pipeline(spark, root).states)


def approx_top_documents(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_documents(log_pipeline(spark, root).states)


def forecast_document_visits(spark: SparkSession, root: str) -> DataFrame:
    """Forecast from the hourly summaries, written once as the job publishes them."""
    path = new_work_dir(spark, "summaries")
    log_pipeline(spark, root).summaries.write.parquet(path)
    received = tables.read_log_table(spark, root).select(F.max("received_at")).scalar()
    series = forecast.dense_hourly_series(spark.read.parquet(path), until=received)
    return forecast.seasonal_forecast(series)


# Ingest health --------------------------------------------------------------


def collector_quiet_hours(spark: SparkSession, root: str) -> DataFrame:
    return ingest.collector_quiet_hours(tables.read_log_table(spark, root))


def collector_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Clock offsets and drifts from the delays of all messages, counted and written once."""
    path = new_work_dir(spark, "message-delays")
    clocks.message_delays(log_pipeline(spark, root).messages).write.parquet(path)
    return clocks.collector_clock_skew(spark.read.parquet(path))


def reader_sittings(spark: SparkSession, root: str) -> DataFrame:
    return sittings.reader_sittings(log_pipeline(spark, root).sessions)


def visit_duration_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.visit_duration_distribution(log_pipeline(spark, root).sessions)


def peak_concurrent_visits(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_concurrent_visits(log_pipeline(spark, root).sessions)


def reader_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.reader_retention(log_pipeline(spark, root).states)


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reject_reason_counts(log_pipeline(spark, root).rejected)


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.redelivered_lines(tables.read_log_table(spark, root))


def file_ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    return ingest.file_ingest_stats(log_pipeline(spark, root).decoded)


def message_type_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.message_type_hourly_counts(log_pipeline(spark, root).decoded)


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.late_lines(log_pipeline(spark, root).messages)


def lateness_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ingest.lateness_histogram(log_pipeline(spark, root).messages)


def out_of_range_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ingest.out_of_range_metrics(dec.visit_updates(log_pipeline(spark, root).messages))


# Typed feed -----------------------------------------------------------------


def typed_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    return _quarantined(typed_feed.typed_feed_validation(tables.read_typed_feed(spark, root)), "rejected-feed-rows")


def dedupe_typed_feed(spark: SparkSession, root: str) -> DataFrame:
    return typed_feed.dedupe_typed_feed(tables.read_typed_feed(spark, root))


def combined_summary(spark: SparkSession, root: str) -> DataFrame:
    """Log and feed messages pooled by visit id; log lines rank before feed rows."""
    log_msgs = log_pipeline(spark, root).messages.select(
        F.struct(F.lit(0).alias("source"), F.col("line_id").alias("position")).alias("arrival"),
        *dec.MESSAGE_COLUMNS,
    )
    feed_msgs = feed_pipeline(spark, root).messages.select(
        F.struct(F.lit(1).alias("source"), F.col("seq").alias("position")).alias("arrival"),
        *dec.MESSAGE_COLUMNS,
    )
    return VisitPipeline(messages=log_msgs.unionByName(feed_msgs), arrival="arrival").summaries
