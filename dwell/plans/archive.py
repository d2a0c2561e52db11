"""A lasting archive of typed messages, each held once.

Lines carry the same message if all their decoded fields are equal, however
they were formatted and however often they were delivered.  The archive is
divided by the UTC day on which a message was created or updated, so a batch
of lines is merged only with the days that its messages belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions.columns import utc_date
from dwell.operators import decode as dec
from dwell.plans.day_tables import DayTables
from dwell.sources import tables
from dwell.sources.scratch import new_work_dir

ARCHIVE_SCHEMA = (
    "message_type string, visit_id string, user_id string, document_id string, created_at timestamp, engaged_seconds int, "
    "completion double, updated_at timestamp, copies bigint, first_line_id bigint, last_line_id bigint, first_received_at timestamp"
)


def distinct_messages(rows: DataFrame) -> DataFrame:
    """Rows of one message as one: copies are added up, first and last arrival kept.

    Grouping takes null as equal to null, NaN to NaN and -0.0 to 0.0.
    """
    return rows.groupBy(*dec.MESSAGE_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
        F.min("first_received_at").alias("first_received_at"),
    )


class MessageArchive(DayTables):
    """The archive in one folder, with a quarantine of the lines that didn't decode."""

    TABLE, REJECTS, DAY = "messages", "quarantine", "day"

    def __init__(self, spark: SparkSession, path: str):
        rejected = "line_id bigint, value string, reason string, received_at timestamp, day date"
        archive = T.StructType.fromDDL(f"{ARCHIVE_SCHEMA}, {self.DAY} date")
        super().__init__(spark, path, {self.TABLE: archive, self.REJECTS: T.StructType.fromDDL(rejected)})

    def messages(self) -> DataFrame:
        return self._read(self.TABLE).drop(self.DAY)

    def quarantine(self) -> DataFrame:
        """Rejected lines with their reason, divided by the day on which they were received."""
        return self._read(self.REJECTS).drop(self.DAY)

    def add_lines(self, lines: DataFrame, batch: str) -> bool:
        """Merge a batch of lines (line_id, received_at, value); False if it was merged before, which changes nothing."""
        if self.is_applied(batch):
            return False
        decoded = self._stage(
            dec.decode_lines(lines.select("line_id", "received_at", "value")).withColumn(
                "value", F.when(F.col("reason").isNotNull(), F.col("value"))
            ),
            "decoded",
        )
        version, self._pending = self._last_commit()
        try:
            arrived = decoded.where("reason IS NULL").select(
                *dec.MESSAGE_COLUMNS,
                F.lit(1).cast("long").alias("copies"),
                F.col("line_id").alias("first_line_id"),
                F.col("line_id").alias("last_line_id"),
                F.col("received_at").alias("first_received_at"),
            )
            self._merge(self.TABLE, distinct_messages(arrived), utc_date(F.coalesce("created_at", "updated_at")), distinct_messages)
            rejected = decoded.where("reason IS NOT NULL").select("line_id", "value", "reason", "received_at")
            self._merge(self.REJECTS, rejected, utc_date(F.col("received_at")))
            self._commit(batch, version + 1, self._pending)
        finally:
            self._pending = None
        self._clear_staging()
        return True

    def _merge(self, table: str, rows: DataFrame, day, together=None) -> None:
        """Put rows into the days they belong to, with what those days hold already."""
        fresh = self._stage(rows.withColumn(self.DAY, day), table)
        days = self._days(fresh, self.DAY)
        merged = self._read_days(table, self.DAY, days).unionByName(fresh)
        if together:
            merged = together(merged).withColumn(self.DAY, day)
        self._replace_days(table, self.DAY, merged, days)


def arrivals(archive: DataFrame) -> DataFrame:
    """Archived messages with the arrival order that gives the visits of all their lines.

    The first copy of a create decides which create came first, the last copy of
    an update which came last.
    """
    first = F.col("message_type") == dec.CREATE
    order = F.when(first, F.col("first_line_id")).otherwise(F.col("last_line_id"))
    return archive.select(order.alias("line_id"), *dec.MESSAGE_COLUMNS)


def message_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive of the log, after merging the backfill into it."""
    archive = MessageArchive(spark, new_work_dir(spark, "message-archive")).initialize()
    for table in (tables.LOG_TABLE, tables.BACKFILL_TABLE):
        archive.add_lines(tables.read_log_table(spark, root, table), table)
    return archive.messages()
