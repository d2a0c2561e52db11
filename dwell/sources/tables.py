"""Readers for the stored tables, each with its declared schema.

Tables live as ``<root>/<name>.parquet``.  Schemas are declared, never
inferred, so a drifting file fails loudly instead of changing types.
Projections and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dwell.operators.typed_feed import TYPED_FEED_SCHEMA

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SUMMARY_STORE_SCHEMA = T.StructType(
    [
        T.StructField("document_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("visits", T.LongType()),
        T.StructField("uniques", T.LongType()),
        T.StructField("engaged_hours", T.DoubleType()),
        T.StructField("completion", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

LOG_TABLE = "visit_lines"
BACKFILL_TABLE = "backfill_lines"
FEED_TABLE = "visit_messages"
STORE_TABLE = "summary_store"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_log_table(spark: SparkSession, root: str, name: str = LOG_TABLE) -> DataFrame:
    """A received-lines table: line_id, file_name, line_no, received_at, value."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(table_path(root, name))


def read_typed_feed(spark: SparkSession, root: str, name: str = FEED_TABLE) -> DataFrame:
    """The typed message feed with its declared schema."""
    return spark.read.schema(TYPED_FEED_SCHEMA).parquet(table_path(root, name))


def read_summary_store(spark: SparkSession, root: str, name: str = STORE_TABLE) -> DataFrame:
    """The published hourly summary store."""
    return spark.read.schema(SUMMARY_STORE_SCHEMA).parquet(table_path(root, name))
