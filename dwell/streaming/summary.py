"""Streaming jobs: summaries, quarantine and the typed feed as files arrive.

Exact streams (no lateness bound)
    New files are decoded as they arrive and each micro-batch is applied to
    a :class:`~dwell.plans.store.SummaryStore` inside ``foreachBatch``.  The
    store keeps per-visit session state across micro-batches with no
    watermark, so any message, however late, lands in the right session;
    each batch touches only the visits it mentions and replaces only the
    summary days that changed.  The store records applied batch ids, so when
    Spark replays the last batch after a restart (same id, same files, from
    the checkpoint's offset log) nothing is counted twice.

Bounded streams (:func:`start_watermarked_summary`)
    Sessions are built by Spark's own stateful ``session_window``
    aggregation under a watermark: a visit is closed and emitted (append
    mode) once event time passes its end plus the lateness bound, and its
    state is dropped.  Closed visits are folded into the hourly table in
    ``foreachBatch``; distinct readers are kept as mergeable HLL sketches,
    so no per-reader state is held for old hours.  Messages dated further
    ahead than clocks drift are left out before they can move the watermark;
    :func:`start_future_messages` keeps them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwell.functions.columns import hour_floor, pack_uuid, seconds_to_hours, unpack_uuid
from dwell.operators import decode as dec
from dwell.operators import sessions as ses
from dwell.operators import typed_feed
from dwell.operators.summaries import WINDOW_LABEL_MINUTES
from dwell.plans.store import SummaryStore
from dwell.sources.logs import number_lines, stream_log_folder, stream_log_splits, with_arrival_order, with_places


#: Messages dated further ahead of the micro-batch that reads them are client clock errors.
MAX_AHEAD = "1 day"


def _numbered(input_dir: str, arrival_index: str | None) -> Callable[[DataFrame], DataFrame]:
    """Gives the decoded lines of a micro-batch their names, numbers and arrival order."""
    return lambda decoded: with_arrival_order(number_lines(decoded, input_dir), arrival_index)


def stream_log_lines(
    spark: SparkSession, input_dir: str, arrival_index: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New log lines as a stream, with ``line_id`` for tie-breaks.

    ``arrival_index`` (file_name, line_no, line_id) is joined as a static
    table; without it arrival order is ``(file_name, line_no)``.
    """
    return with_arrival_order(stream_log_folder(spark, input_dir, max_files_per_trigger), arrival_index)


def stream_log_messages(
    spark: SparkSession,
    input_dir: str,
    arrival_index: str | None = None,
    max_files_per_trigger: int | None = None,
    max_ahead: str = MAX_AHEAD,
) -> DataFrame:
    """The typed messages of new log lines as a stream, with ``line_id`` for tie-breaks.

    Messages dated more than ``max_ahead`` ahead are left out.  The join with
    the arrival index may move every message, so lines are decoded before it
    and their ids packed.  It may also move the whole index in each
    micro-batch: give one of the files that the stream has yet to finish.
    """
    lines = stream_log_folder(spark, input_dir, max_files_per_trigger)
    messages = dec.decode_messages(lines, keep=("file_name", "line_no")).where(~dated_ahead(max_ahead))
    if arrival_index is None:
        return with_arrival_order(messages, None)
    ids = ("visit_id", "user_id", "document_id")
    packed = messages.withColumns({c: pack_uuid(F.col(c)) for c in ids})
    return with_arrival_order(packed, arrival_index).withColumns({c: unpack_uuid(F.col(c)) for c in ids})


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def start_stream_summary(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    arrival_index: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``store_dir``'s summary table current as log files arrive.

    The store's ``summaries`` table is replaced (changed days only) after
    every micro-batch, its ``lines`` hold the same summaries as text, and its
    ``quarantine`` table receives rejected lines.
    The arrival index is read anew for each micro-batch, so it may grow with
    the log.  An empty input leaves an empty summary table.
    """
    arrival_type = "bigint" if arrival_index else "struct<file_name: string, line_no: int>"
    store = SummaryStore(spark, store_dir, arrival_type=arrival_type).initialize()
    lines = stream_log_splits(spark, input_dir, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply_lines(with_places(batch), f"stream-{batch_id}", _numbered(input_dir, arrival_index))

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def start_stream_rejects(
    spark: SparkSession,
    input_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    arrival_index: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each new file's rejected lines in a Parquet quarantine, one folder per micro-batch.

    A micro-batch that is replayed writes its own folder again, so no line is
    there twice.  The arrival index is read anew for each micro-batch.
    """
    lines = stream_log_splits(spark, input_dir, max_files_per_trigger)
    number = _numbered(input_dir, arrival_index)
    base = quarantine_dir.rstrip("/")

    def keep_rejected(batch: DataFrame, batch_id: int) -> None:
        decoded = dec.decode_lines(with_places(batch))
        # All lines count for the numbering, but only rejected ones need their text.
        text = F.when(F.col("reason").isNotNull(), F.col("value"))
        numbered = number(decoded.select("_path", "_block", "_row", text.alias("value"), "reason"))
        rejected = numbered.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
        rejected.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(keep_rejected).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def start_stream_typed_feed_summary(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Summaries of the typed feed read as a stream of Parquet files.

    Invalid rows go to the store's ``quarantine`` (one partition per batch);
    valid rows are applied with ``seq`` as arrival order.  A row delivered
    twice, even in two different batches, changes no visit state.
    """
    store = SummaryStore(spark, store_dir, arrival="seq").initialize()
    reader = spark.readStream.schema(typed_feed.TYPED_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.parquet(feed_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id}"
        if store.is_applied(name):
            return
        checked = typed_feed.with_feed_reason(batch)
        (
            checked.where(F.col("reason").isNotNull())
            .withColumn("batch", F.lit(name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{store.path}/quarantine")
        )
        store.apply_messages(typed_feed.feed_messages(batch).drop("received_at"), name)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def dated_ahead(max_ahead: str = MAX_AHEAD) -> Column:
    """Whether a message's event time is too far ahead of the micro-batch's own time, which a replay keeps."""
    return ses.event_time() > F.current_timestamp() + F.expr(f"INTERVAL {max_ahead}")


def closed_visit_states(messages: DataFrame, lateness: str = "2 hours", gap_minutes: int = ses.GAP_MINUTES) -> DataFrame:
    """Visit states of sessions that the watermark has closed (streaming, append mode)."""
    timed = messages.withColumn("event_time", ses.event_time()).withWatermark("event_time", lateness)
    facts = ses.message_facts(timed, "line_id", keep=("event_time",))
    closed = facts.groupBy("visit_id", F.session_window("event_time", f"{gap_minutes} minutes")).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("last"), *ses.session_aggregates()
    )
    return ses.visit_states(closed.select(*ses.PARTIAL_COLUMNS))


def fold_hourly(states: DataFrame, lg_k: int = 14) -> DataFrame:
    """Additive hourly rows of visit states: counts, sums and a reader sketch."""
    return states.groupBy("document_id", hour_floor(F.col("created_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("engaged_seconds").cast("long").alias("engaged_seconds"),
        F.sum(F.col("completion").cast("long")).alias("completion"),
        F.hll_sketch_agg(F.lower("user_id"), lg_k).alias("readers"),
    )


def merge_hourly(rows: DataFrame) -> DataFrame:
    """Combine additive hourly rows of the same key (sketches are unioned)."""
    return rows.groupBy("document_id", "window_start").agg(
        F.sum("visits").cast("long").alias("visits"),
        F.sum("engaged_seconds").cast("long").alias("engaged_seconds"),
        F.sum("completion").cast("long").alias("completion"),
        F.hll_union_agg("readers").alias("readers"),
    )


def hourly_view(rows: DataFrame) -> DataFrame:
    """Summary columns from additive hourly rows; readers are estimated, and capped at visits."""
    return rows.select(
        "document_id",
        "window_start",
        (F.col("window_start") + F.make_interval(mins=F.lit(WINDOW_LABEL_MINUTES))).alias("window_end"),
        "visits",
        F.least(F.hll_sketch_estimate("readers"), F.col("visits")).alias("uniques_estimate"),
        seconds_to_hours(F.col("engaged_seconds")).alias("engaged_hours"),
        "completion",
    )


def start_watermarked_summary(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 hours",
    arrival_index: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_ahead: str = MAX_AHEAD,
) -> StreamingQuery:
    """Unbounded summaries with bounded state.

    Messages later than ``lateness`` behind the watermark are dropped, which
    is the price of bounded state; the query's progress counts them as
    ``numRowsDroppedByWatermark``.  Messages dated more than ``max_ahead``
    ahead are left out, as one of them would close every open visit.  Each micro-batch's closed visits are
    folded into the additive hourly table at ``table_dir/hourly`` (one folder
    of Parquet files per batch, rewritten on replay); read it with
    :func:`read_watermarked_summary`.
    """
    messages = stream_log_messages(spark, input_dir, arrival_index, max_files_per_trigger, max_ahead)
    states = closed_visit_states(messages, lateness)
    base = table_dir.rstrip("/")

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_hourly(batch).write.mode("overwrite").parquet(f"{base}/hourly/batch={batch_id}")

    writer = states.writeStream.outputMode("append").foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, processing_time).start()


def start_future_messages(
    spark: SparkSession, input_dir: str, table_dir: str, checkpoint_dir: str, max_ahead: str = MAX_AHEAD
) -> StreamingQuery:
    """Append the messages that :func:`start_watermarked_summary` leaves out to ``table_dir``."""
    decoded = dec.decode_lines(stream_log_lines(spark, input_dir)).where(F.col("reason").isNull())
    writer = (
        decoded.where(dated_ahead(max_ahead))
        .select("file_name", "line_no", *dec.MESSAGE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, True, None).start()


def read_watermarked_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hourly summaries folded so far by :func:`start_watermarked_summary`."""
    rows = spark.read.parquet(f"{table_dir.rstrip('/')}/hourly").drop("batch")
    return hourly_view(merge_hourly(rows))
