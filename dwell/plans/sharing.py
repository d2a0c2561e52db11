"""A log that outsiders can work with: new reader and visit ids, the same summaries."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.operators import decode as dec
from dwell.sources import tables
from dwell.sources.scratch import new_work_dir

_HASH_BLOCK = 64
_INSTANTS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def keyed_id(old: Column, key: bytes) -> Column:
    """A UUID that stands for ``old``: its HMAC-SHA256 under ``key``, cut to 128 bits."""
    if not 16 <= len(key) <= _HASH_BLOCK:
        raise ValueError("the key must have 16 to 64 bytes")
    padded = key.ljust(_HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    code = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, old.cast("binary")), 256))), 256)
    return F.regexp_replace(F.left(code, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def shareable_lines(messages: DataFrame, key: bytes) -> DataFrame:
    """(line_id, received_at, value): typed messages written as new log lines with ids replaced under ``key``.

    A line holds its message and nothing else, so extra fields are gone.  An id always gets
    the same new one from the same key, and no old id can be told from a new one without it.
    """
    visit, reader = keyed_id(F.col("visit_id"), key).alias("id"), keyed_id(F.col("user_id"), key).alias("userId")
    create = F.struct(visit, reader, F.col("document_id").alias("documentId"), F.col("created_at").alias("createdAt"))
    # A completion that is not a number was null in the line.
    completion = F.when(~F.isnan("completion"), F.col("completion")).alias("completion")
    update = F.struct(visit, F.col("engaged_seconds").alias("engagedTime"), completion, F.col("updated_at").alias("updatedAt"))
    kind = F.col("message_type").alias("messageType")
    written = [F.to_json(F.struct(kind, fields.alias("visit")), {**_INSTANTS, "ignoreNullFields": "false"}) for fields in (create, update)]
    return messages.select("line_id", "received_at", F.when(F.col("message_type") == dec.CREATE, written[0]).otherwise(written[1]).alias("value"))


def write_shareable_log(lines: DataFrame, key: bytes, path: str) -> DataFrame:
    """Write the decoded lines of a log anew: a table in ``path``/table, and its text in ``path``/text."""
    messages = dec.decode_messages(lines, keep=("line_id", "received_at"))
    shareable_lines(messages, key).write.parquet(f"{path}/table")
    table = lines.sparkSession.read.parquet(f"{path}/table")
    table.select("value").write.text(f"{path}/text")
    return table


def shareable_log(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """The log and its backfill for outsiders; without a key, under one that nobody keeps."""
    lines = tables.read_log_table(spark, root).union(tables.read_log_table(spark, root, tables.BACKFILL_TABLE))
    return write_shareable_log(lines, key or secrets.token_bytes(32), new_work_dir(spark, "shareable-log"))
