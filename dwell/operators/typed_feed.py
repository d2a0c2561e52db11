"""The already-typed message feed: validation, de-duplication, messages.

The feed carries one row per delivered message with typed columns.  Rows are
checked against the same rules the log decoder applies to JSON payloads, the
bad ones are set aside with the first rule they break, and the rest become
messages that the session and summary operators take unchanged, with the
delivery ``seq`` as arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions.columns import UUID_PATTERN
from dwell.operators.decode import CREATE, UPDATE, first_failure

TYPED_FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("visit_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("document_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("engaged_seconds", T.IntegerType()),
        T.StructField("completion", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def _uuid_ok(name: str):
    return F.coalesce(F.col(name).rlike(UUID_PATTERN), F.lit(False))


def with_feed_reason(feed: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a feed row breaks, or null when valid.

    Order: message type (exactly ``VisitCreate``/``VisitUpdate``), visit id
    (a bare UUID, no padding), then for creates user id, document id and
    created_at, for updates engaged_seconds and updated_at.  Numbers out of
    range, NaN and a null completion are valid.
    """
    mt = F.col("message_type")
    is_create = mt == CREATE
    create_rules = [
        (_uuid_ok("user_id"), "invalid_field:user_id"),
        (_uuid_ok("document_id"), "invalid_field:document_id"),
        (F.col("created_at").isNotNull(), "invalid_field:created_at"),
    ]
    update_rules = [
        (F.col("engaged_seconds").isNotNull(), "invalid_field:engaged_seconds"),
        (F.col("updated_at").isNotNull(), "invalid_field:updated_at"),
    ]
    reason = (
        F.when(mt.isNull() | ~mt.isin(CREATE, UPDATE), F.lit("invalid_message_type"))
        .when(~_uuid_ok("visit_id"), F.lit("invalid_field:visit_id"))
        .otherwise(F.when(is_create, first_failure(create_rules)).otherwise(first_failure(update_rules)))
    )
    return feed.withColumn("reason", reason)


def typed_feed_validation(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be used, each with the first rule it breaks."""
    return with_feed_reason(feed).where(F.col("reason").isNotNull()).select(
        "seq", "message_type", "visit_id", "reason"
    )


def feed_messages(feed: DataFrame) -> DataFrame:
    """Valid feed rows as messages: ids lower-cased, null completion read as 0.

    Columns match the decoded log's messages with ``seq`` as arrival order;
    fields that do not apply to the row's type are nulled.
    """
    checked = with_feed_reason(feed).where(F.col("reason").isNull())
    is_create = F.col("message_type") == CREATE
    is_update = F.col("message_type") == UPDATE
    return checked.select(
        "seq",
        "message_type",
        F.lower("visit_id").alias("visit_id"),
        F.when(is_create, F.lower("user_id")).alias("user_id"),
        F.when(is_create, F.lower("document_id")).alias("document_id"),
        F.when(is_create, F.col("created_at")).alias("created_at"),
        F.when(is_update, F.col("engaged_seconds")).alias("engaged_seconds"),
        F.when(is_update, F.coalesce(F.col("completion"), F.lit(0.0))).alias("completion"),
        F.when(is_update, F.col("updated_at")).alias("updated_at"),
        "received_at",
    )


def dedupe_typed_feed(feed: DataFrame) -> DataFrame:
    """One row per delivery ``seq``; rows sharing a seq are identical copies."""
    return feed.dropDuplicates(["seq"])
