"""Column expressions for strings, numbers, timestamps and ids. Times use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MEGABYTE = 1024 * 1024


def normal_form(name: Column | str) -> Column:
    """Trim and lowercase a name for comparison. Returns null if it is blank."""
    return F.nullif(normalize_text(name), F.lit(""))


def normalize_text(name: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return F.lower(F.trim(name))


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def is_finite_positive(number: Column) -> Column:
    return (number > 0) & (number < float("inf"))


def megabytes(size_bytes: Column) -> Column:
    """Convert bytes to megabytes, rounded half-even to three places. Uses decimals to stay exact at petabyte scale."""
    return F.bround(size_bytes.cast("decimal(24, 5)") / BYTES_PER_MEGABYTE, 3).cast(
        "double"
    )


def list_length(values: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_day(instant: Column | str) -> Column:
    return to_utc_timestamp_ntz(instant).cast("date")


def utc_month(instant: Column | str) -> Column:
    """Return the UTC year and month as a string, e.g. '2025-06'."""
    return F.regexp_replace(utc_day(instant).cast("string"), r"-\d\d\z", "")


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ like '2025-06-01 12:00:00', padding any fractional seconds to six digits."""
    text = timestamp.cast("string")
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)


def name_based_uuid(*parts: Column) -> Column:
    """Build a deterministic UUIDv8 from the SHA-256 of the parts, so task retries generate the same ids."""
    digest = F.sha2(F.concat_ws("\n", *parts), 256)
    return F.regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
