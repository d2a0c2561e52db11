"""Column expressions shared by the operators.

Every function here returns a built-in Spark ``Column`` so it stays inside
whole-stage code generation; none of them is a Python UDF.  Time arithmetic
is done on epoch microseconds so results never depend on the session time
zone (``date_trunc`` would follow it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_HOUR = 3_600_000_000
INT_MIN = -2_147_483_648
INT_MAX = 2_147_483_647

# 8-4-4-4-12 hexadecimal UUID, either letter case.  ``\z`` anchors at the true
# end of input; Java's ``$`` would also accept a trailing newline.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# ISO-8601 instant: date, 'T', time (hour 00-23, no leap second) with an
# optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.  Calendar validity
# (30 February) is checked by the cast afterwards.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

# A JSON-style number: optional minus, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_uuid(c: Column) -> Column:
    """True when ``c`` is an 8-4-4-4-12 hex UUID (either case); null-safe."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def pack_uuid(c: Column) -> Column:
    """A lower-case UUID as its 16 bytes, which sort as the text does."""
    return F.unhex(F.replace(c, F.lit("-"), F.lit("")))


def unpack_uuid(c: Column) -> Column:
    """The text of a UUID that :func:`pack_uuid` packed."""
    return F.lower(F.regexp_replace(F.hex(c), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))


def parse_instant(c: Column) -> Column:
    """Parse an ISO-8601 instant with zone to a timestamp, or null.

    The pattern guard rejects date-only and zone-less text, which a plain
    cast would accept; the cast then rejects impossible calendar values
    (30 February, hour 24, leap seconds).
    """
    return F.when(c.rlike(INSTANT_PATTERN), F.try_to_timestamp(c))


def parse_whole_int(c: Column) -> Column:
    """Parse text holding a whole number within int range (25, 25.0, 2.5e1).

    Plain integers, which nearly all are, need one short pattern.  For the rest, a
    decimal of 18 places would round smaller fractions away, so the digits are
    compared before: without trailing zeros, none may stand right of the point.
    """
    number = F.when(c.rlike(NUMBER_PATTERN), c)
    exponent = F.coalesce(F.nullif(F.regexp_extract(number, r"[eE]([+-]?\d+)$", 1), F.lit("")).try_cast("int"), F.lit(0))
    mantissa = F.regexp_extract(number, r"^-?([\d.]+)", 1)
    fraction = F.regexp_extract(mantissa, r"\.(\d*?)0*$", 1)
    zeros = F.length(F.regexp_extract(mantissa, r"(0*)\.?0*$", 1))
    is_zero = ~mantissa.rlike("[1-9]")
    exact = is_zero | F.when(fraction != "", exponent >= F.length(fraction)).otherwise(exponent + zeros >= 0)
    dec = F.when(exact, number.try_cast("decimal(38,18)"))
    whole = (dec == F.floor(dec)) & (dec >= F.lit(INT_MIN)) & (dec <= F.lit(INT_MAX))
    return F.when(c.rlike(r"^-?\d{1,9}\z"), c.try_cast("int")).otherwise(F.when(whole, dec.cast("int")))


def parse_finite_double(c: Column) -> Column:
    """Parse text holding a finite decimal number to a double, or null.  Only an exponent or many digits can overflow."""
    d = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    finite = F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)
    return F.when(c.rlike(r"^-?\d{1,9}(\.\d{1,20})?\z"), c.try_cast("double")).otherwise(finite)


def hour_floor(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session zone)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def milli_floor(ts: Column) -> Column:
    """``ts`` floored to the whole millisecond."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_MILLI)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts`` (independent of the session zone)."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def truncate_completion(c: Column) -> Column:
    """Per-visit completion as an int: truncated toward zero, NaN gives 0,
    values beyond the int range saturate at the nearest limit."""
    clean = F.nanvl(F.coalesce(c, F.lit(0.0)), F.lit(0.0))
    clamped = F.least(F.greatest(clean, F.lit(float(INT_MIN))), F.lit(float(INT_MAX)))
    return clamped.cast("int")


def seconds_to_hours(total_seconds: Column) -> Column:
    """An exact integer sum of seconds divided once by 3600, as a double."""
    return total_seconds.cast("double") / F.lit(3600.0)


def whole_seconds(hours: Column) -> Column:
    """The whole seconds that :func:`seconds_to_hours` turned into ``hours``."""
    return F.round(hours * F.lit(3600.0)).cast("long")


def hours_text(total_seconds: Column) -> Column:
    """Exact decimal text of ``total_seconds / 3600``.

    Rounded half away from zero to 18 places, trailing zeros and a trailing
    point removed, a minus sign when negative: 0, 0.25, 0.006944444444444444.
    """
    scale = F.lit(10**18).cast("decimal(38,0)")
    mag = F.abs(total_seconds).cast("decimal(38,0)")
    q = F.floor((mag * scale + F.lit(1800)) / F.lit(3600))
    int_part = F.floor(q / scale).cast("decimal(38,0)")
    frac = (q - int_part * scale).cast("decimal(38,0)").cast("string")
    frac = F.regexp_replace(F.lpad(frac, 18, "0"), "0+$", "")
    body = F.concat(
        int_part.cast("string"),
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
    )
    return F.when(total_seconds < 0, F.concat(F.lit("-"), body)).otherwise(body)
