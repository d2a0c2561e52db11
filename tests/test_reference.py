"""Every exact query equals its reference SQL (DuckDB) on the stored tables."""

from __future__ import annotations

import pytest
from compare import diff_rows, duck_connection, duck_rows, spark_rows
from tables import data_dir

from dwell.plans import archive, erasure, jobs, queries
from dwell.plans import reference_sql as ref

PAIRS = {
    "decode_messages": (queries.decode_messages, ref.DECODED_MESSAGES),
    "visit_creates": (queries.visit_creates, ref.VISIT_CREATES),
    "visit_updates": (queries.visit_updates, ref.VISIT_UPDATES),
    "rejected_lines": (queries.rejected_lines, ref.REJECTED_LINES),
    "event_times": (queries.event_times, ref.EVENT_TIMES),
    "visit_sessions": (queries.visit_sessions, ref.VISIT_SESSIONS),
    "first_create": (queries.first_create, ref.FIRST_CREATE),
    "latest_update": (queries.latest_update, ref.LATEST_UPDATE),
    "visit_states": (queries.visit_states, ref.VISIT_STATES),
    "document_hours": (queries.document_hours, ref.DOCUMENT_HOURS),
    "document_visits": (queries.document_visits, ref.DOCUMENT_VISITS),
    "document_uniques": (queries.document_uniques, ref.DOCUMENT_UNIQUES),
    "document_engaged_hours": (queries.document_engaged_hours, ref.DOCUMENT_ENGAGED_HOURS),
    "document_completions": (queries.document_completions, ref.DOCUMENT_COMPLETIONS),
    "document_summaries": (queries.document_summaries, ref.DOCUMENT_SUMMARIES),
    "summary_lines": (queries.summary_lines, ref.SUMMARY_LINES),
    "orphan_sessions": (queries.orphan_sessions, ref.ORPHAN_SESSIONS),
    "dropped_updates": (queries.dropped_updates, ref.DROPPED_UPDATES),
    "split_visit_ids": (queries.split_visit_ids, ref.SPLIT_VISIT_IDS),
    "conflicting_creates": (queries.conflicting_creates, ref.CONFLICTING_CREATES),
    "update_ties": (queries.update_ties, ref.UPDATE_TIES),
    "engaged_time_regressions": (queries.engaged_time_regressions, ref.ENGAGED_TIME_REGRESSIONS),
    "updates_before_create": (queries.updates_before_create, ref.UPDATES_BEFORE_CREATE),
    "visits_without_updates": (queries.visits_without_updates, ref.VISITS_WITHOUT_UPDATES),
    "top_documents_per_hour": (queries.top_documents_per_hour, ref.TOP_DOCUMENTS_PER_HOUR),
    "document_completion_rate": (queries.document_completion_rate, ref.DOCUMENT_COMPLETION_RATE),
    "reader_engagement_totals": (queries.reader_engagement_totals, ref.READER_ENGAGEMENT_TOTALS),
    "new_readers_per_document_hour": (queries.new_readers_per_document_hour, ref.NEW_READERS_PER_DOCUMENT_HOUR),
    "trailing_day_visits": (queries.trailing_day_visits, ref.TRAILING_DAY_VISITS),
    "visit_spikes": (queries.visit_spikes, ref.VISIT_SPIKES),
    "engaged_seconds_percentiles": (queries.engaged_seconds_percentiles, ref.ENGAGED_SECONDS_PERCENTILES),
    "document_peak_hour": (queries.document_peak_hour, ref.DOCUMENT_PEAK_HOUR),
    "repeat_readers": (queries.repeat_readers, ref.REPEAT_READERS),
    "heavy_readers": (queries.heavy_readers, ref.HEAVY_READERS),
    "site_hourly_totals": (queries.site_hourly_totals, ref.SITE_HOURLY_TOTALS),
    "document_daily_totals": (queries.document_daily_totals, ref.DOCUMENT_DAILY_TOTALS),
    "document_totals": (queries.document_totals, ref.DOCUMENT_TOTALS),
    "reject_reason_counts": (queries.reject_reason_counts, ref.REJECT_REASON_COUNTS),
    "redelivered_lines": (queries.redelivered_lines, ref.REDELIVERED_LINES),
    "file_ingest_stats": (queries.file_ingest_stats, ref.FILE_INGEST_STATS),
    "message_type_hourly_counts": (queries.message_type_hourly_counts, ref.MESSAGE_TYPE_HOURLY_COUNTS),
    "late_lines": (queries.late_lines, ref.LATE_LINES),
    "lateness_histogram": (queries.lateness_histogram, ref.LATENESS_HISTOGRAM),
    "out_of_range_metrics": (queries.out_of_range_metrics, ref.OUT_OF_RANGE_METRICS),
    "typed_feed_validation": (queries.typed_feed_validation, ref.TYPED_FEED_VALIDATION),
    "dedupe_typed_feed": (queries.dedupe_typed_feed, ref.DEDUPE_TYPED_FEED),
    "typed_feed_job": (jobs.typed_feed_job, ref.TYPED_FEED_SUMMARIES),
    "combined_summary": (queries.combined_summary, ref.COMBINED_SUMMARIES),
    "collector_quiet_hours": (queries.collector_quiet_hours, ref.COLLECTOR_QUIET_HOURS),
    "uniques_without_heavy_readers": (queries.uniques_without_heavy_readers, ref.UNIQUES_WITHOUT_HEAVY_READERS),
    "peak_concurrent_visits": (queries.peak_concurrent_visits, ref.PEAK_CONCURRENT_VISITS),
    "reader_retention": (queries.reader_retention, ref.READER_RETENTION),
    "related_documents": (queries.related_documents, ref.RELATED_DOCUMENTS),
    "erase_inactive_readers": (erasure.erase_inactive_readers, ref.LOG_WITHOUT_INACTIVE_READERS),
    "message_archive": (archive.message_archive, ref.MESSAGE_ARCHIVE),
    "reading_survival": (queries.reading_survival, ref.READING_SURVIVAL),
    "trending_documents": (queries.trending_documents, ref.TRENDING_DOCUMENTS),
    "collector_clock_skew": (queries.collector_clock_skew, ref.COLLECTOR_CLOCK_SKEW),
    "reader_sittings": (queries.reader_sittings, ref.READER_SITTINGS),
    "visit_duration_distribution": (queries.visit_duration_distribution, ref.VISIT_DURATION_DISTRIBUTION),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = data_dir(request.param)
    return root, duck_connection(root)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference(spark, tables, name):
    root, con = tables
    query, sql = PAIRS[name]
    df = query(spark, root)
    columns, expected = duck_rows(con, sql)
    assert df.columns == list(columns)
    problems = diff_rows(spark_rows(df), expected)
    assert not problems, "\n".join(problems)
