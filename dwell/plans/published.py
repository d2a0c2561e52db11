"""The published hourly summaries: one table by day, merged in place.

A merge writes only the days on which a row changes, appears or was held
twice, and publishes them in one atomic commit (:mod:`dwell.plans.day_tables`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions.columns import utc_date
from dwell.plans.day_tables import DayTables
from dwell.plans.incremental import KEY, all_lines_summaries, upsert_summaries
from dwell.sources.scratch import new_work_dir
from dwell.sources.tables import SUMMARY_STORE_SCHEMA, read_summary_store


class PublishedSummaries(DayTables):
    """Hourly summaries with the time at which each was written."""

    TABLE, DAY = "summaries", "day"

    def __init__(self, spark: SparkSession, path: str):
        schema = T.StructType(list(SUMMARY_STORE_SCHEMA.fields)).add(self.DAY, "date")
        super().__init__(spark, path, {self.TABLE: schema})

    def summaries(self) -> DataFrame:
        return self._read(self.TABLE).drop(self.DAY)

    def _publish(self, rows: DataFrame, days: list, version: int) -> None:
        self._replace_days(self.TABLE, self.DAY, rows.withColumn(self.DAY, utc_date(F.col("window_start"))), days)
        self._commit(uuid.uuid4().hex, version + 1, self._pending)

    def load(self, rows: DataFrame) -> "PublishedSummaries":
        """Take over rows published elsewhere, as they are."""
        version, self._pending = self._last_commit()
        try:
            self._publish(rows, self._days(rows.select(utc_date(F.col("window_start")).alias("day")), "day"), version)
        finally:
            self._pending = None
        return self

    def merge(self, computed: DataFrame, run_time: Column | None = None) -> list:
        """Merge computed summaries by article and hour; returns the days that were written.

        Computed rows win, others stay; a row held twice stays once.  Nothing is
        written if nothing changes.
        """
        version, self._pending = self._last_commit()
        try:
            fresh = self._stage(computed, "computed")
            stored = self.summaries()
            day = utc_date(F.col("window_start")).alias(self.DAY)
            held_twice = stored.groupBy(*KEY).count().where("count > 1")
            affected = self._days(fresh.select(day).union(held_twice.select(day)), self.DAY)
            before = self._read_days(self.TABLE, self.DAY, affected).drop(self.DAY)
            merged = self._stage(upsert_summaries(before, fresh, run_time), "merged")
            changed = merged.exceptAll(before).select(day).union(before.exceptAll(merged).select(day))
            days = self._days(changed, self.DAY)
            if days:
                self._publish(merged.where(day.isin(days)), days, version)
        finally:
            self._pending = None
        self._clear_staging()
        return days


def summary_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The published store after merging the summaries of all log lines into it."""
    store = PublishedSummaries(spark, new_work_dir(spark, "published-store")).initialize().load(read_summary_store(spark, root))
    store.merge(all_lines_summaries(spark, root))
    return store.summaries()
