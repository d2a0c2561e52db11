"""Decode raw log lines into typed visit messages, and set bad lines aside.

A line is accepted when it is exactly one JSON object of the form
``{"messageType": "VisitCreate" | "VisitUpdate", "visit": {...}}`` whose
payload holds every field of its kind in a valid form.  Every other line is
kept verbatim with the first check it fails, so accepted plus rejected lines
always equal the input.

The parse uses a fixed, declared schema (no inference) whose leaves are
strings: Spark then hands numbers over as their JSON text, which lets the
validity rules below be written as ordinary column expressions.  Only
``completion`` is a variant, where a null differs from a missing key.  Two JSON
scans run per line, both JVM-side.  The typed parse reads the line wrapped
as ``[line]`` into an array of envelopes, and a cheap ``json_array_length``
counts the elements of ``[line,0]``.  The line is one JSON value exactly
when the first gives one element and the second two: trailing text or a
second value breaks one of them, though ``from_json`` on the bare line
would silently ignore both.  An array root also keeps the other fields when
``visit`` has the wrong type (it comes back null, as for a missing visit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions.columns import (
    is_uuid,
    parse_finite_double,
    parse_instant,
    parse_whole_int,
)

CREATE = "VisitCreate"
UPDATE = "VisitUpdate"

# Payload keys on the wire, in the order their validity is checked.
CREATE_FIELDS = ("id", "userId", "documentId", "createdAt")
UPDATE_FIELDS = ("id", "engagedTime", "completion", "updatedAt")
_PAYLOAD_KEYS = ("id", "userId", "documentId", "createdAt", "engagedTime", "completion", "updatedAt")

# A variant tells a JSON null, which stands for NaN, from a missing key.
_PAYLOAD_TYPES = {"completion": T.VariantType()}

_CORRUPT = "_corrupt_record"

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("messageType", T.StringType()),
        T.StructField("visit", T.StructType([T.StructField(k, _PAYLOAD_TYPES.get(k, T.StringType())) for k in _PAYLOAD_KEYS])),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# Strict JSON: no single quotes, NaN, comments, unquoted names or leading zeros.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

MESSAGE_COLUMNS = (
    "message_type",
    "visit_id",
    "user_id",
    "document_id",
    "created_at",
    "engaged_seconds",
    "completion",
    "updated_at",
)


# The typed parse reads ``[line]``: an array whose only element is the envelope.
_WRAPPED_SCHEMA = T.ArrayType(T.StructType([f for f in ENVELOPE_SCHEMA.fields if f.name != _CORRUPT]))

# JSON white space, then the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def _wrapped(value: Column, tail: str) -> Column:
    return F.concat(F.lit("["), value, F.lit(tail))


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for ok, reason in checks:
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr


def decode_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Attach the decoded message and a ``reason`` to every line.

    Returns the input columns plus the typed message columns
    (:data:`MESSAGE_COLUMNS`) and ``reason``: null for accepted lines, else
    the first failed check, one of ``malformed_json``,
    ``missing_message_type``, ``invalid_message_type``, ``missing_visit`` or
    ``invalid_field:<name>``.  Message columns are null on rejected lines.

    Each field is parsed once, into its own column, and the reason is
    derived from those columns.  The decoded fields leave through a one-row
    ``inline`` (a generator), so that a later filter on ``reason`` cannot be
    pushed below the parse, which would make Catalyst evaluate the parse
    twice; the input columns pass beside the generator, so unused ones are
    still pruned from the scan.
    """
    value = F.col(value_col)
    opts = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    step = lines.withColumn("_arr", F.from_json(_wrapped(value, "]"), _WRAPPED_SCHEMA, opts))
    arr = F.col("_arr")
    env = F.get(arr, 0)
    v = env["visit"]
    # One element in [line] and two in [line,0]: exactly one JSON value.
    single = (F.size(arr) == 1) & (F.json_array_length(_wrapped(value, ",0]")) == 2)
    well_formed = F.coalesce(arr.isNotNull() & single & value.rlike(_OBJECT_START), F.lit(False))
    step = step.select(
        *lines.columns,
        well_formed.alias("_well_formed"),
        env["messageType"].alias("_mtype"),
        v.isNotNull().alias("_visit_ok"),
        v["id"].alias("_id"),
        v["userId"].alias("_user"),
        v["documentId"].alias("_doc"),
        v["createdAt"].alias("_created"),
        v["engagedTime"].alias("_engaged"),
        F.try_variant_get(v["completion"], "$", "string").alias("_completion"),
        F.is_variant_null(v["completion"]).alias("_no_number"),
        v["updatedAt"].alias("_updated"),
    )
    is_create = F.col("_mtype") == CREATE
    is_update = F.col("_mtype") == UPDATE
    step = step.select(
        *lines.columns,
        "_well_formed",
        "_mtype",
        "_visit_ok",
        F.when(is_create | is_update, F.col("_id")).alias("_id"),
        F.when(is_create, F.col("_user")).alias("_user"),
        F.when(is_create, F.col("_doc")).alias("_doc"),
        F.when(is_create, parse_instant(F.col("_created"))).alias("_created"),
        F.when(is_update, parse_whole_int(F.col("_engaged"))).alias("_engaged"),
        F.when(
            is_update,
            F.when(F.col("_no_number"), F.lit(float("nan"))).otherwise(parse_finite_double(F.col("_completion"))),
        ).alias("_completion"),
        F.when(is_update, parse_instant(F.col("_updated"))).alias("_updated"),
    )
    valid = {
        "id": is_uuid(F.col("_id")),
        "userId": is_uuid(F.col("_user")),
        "documentId": is_uuid(F.col("_doc")),
        "createdAt": F.col("_created").isNotNull(),
        "engagedTime": F.col("_engaged").isNotNull(),
        "completion": F.col("_completion").isNotNull(),
        "updatedAt": F.col("_updated").isNotNull(),
    }
    field_failure = F.when(
        is_create, first_failure([(valid[k], f"invalid_field:{k}") for k in CREATE_FIELDS])
    ).otherwise(first_failure([(valid[k], f"invalid_field:{k}") for k in UPDATE_FIELDS]))
    reason = (
        F.when(~F.col("_well_formed"), F.lit("malformed_json"))
        .when(F.col("_mtype").isNull(), F.lit("missing_message_type"))
        .when(~(is_create | is_update), F.lit("invalid_message_type"))
        .when(~F.col("_visit_ok"), F.lit("missing_visit"))
        .otherwise(field_failure)
    )
    step = step.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    out = step.select(
        *lines.columns,
        F.inline(
            F.array(
                F.struct(
                    F.when(ok, F.col("_mtype")).alias("message_type"),
                    F.when(ok, F.lower("_id")).alias("visit_id"),
                    F.when(ok, F.lower("_user")).alias("user_id"),
                    F.when(ok, F.lower("_doc")).alias("document_id"),
                    F.when(ok, F.col("_created")).alias("created_at"),
                    F.when(ok, F.col("_engaged")).alias("engaged_seconds"),
                    F.when(ok, F.col("_completion")).alias("completion"),
                    F.when(ok, F.col("_updated")).alias("updated_at"),
                    "reason",
                )
            )
        )
    )
    return out


def decode_messages(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Accepted lines as typed messages: ``keep`` columns plus the message."""
    decoded = decode_lines(lines)
    return decoded.where(F.col("reason").isNull()).select(*keep, *MESSAGE_COLUMNS)


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Rejected lines, verbatim, with the reason they were rejected."""
    decoded = decode_lines(lines)
    return decoded.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def visit_creates(messages: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The create messages as a typed table."""
    return messages.where(F.col("message_type") == CREATE).select(
        *keep, "visit_id", "user_id", "document_id", "created_at"
    )


def visit_updates(messages: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The update messages as a typed table."""
    return messages.where(F.col("message_type") == UPDATE).select(
        *keep, "visit_id", "engaged_seconds", "completion", "updated_at"
    )
