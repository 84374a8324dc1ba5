"""Parse and format device timestamp strings.

The accepted format is ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``, a fraction
of up to nine digits, and ``Z`` or an offset of at most 18 hours. Spark's cast is much more lenient
(padding, partial dates, keywords such as ``epoch``) and would turn faulty clock output into plausible timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    get,
    lit,
    ltrim,
    pmod,
    raise_error,
    replace,
    split,
    substr,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tilth.functions.clock import DAY_SECONDS, HOUR_SECONDS, offset_seconds

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
_ZONE = r"Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)"
_TIMESTAMP_PATTERN = rf"\A{_DATE}(?:{_TIME}(?:{_ZONE})?)?\z"
# An offset can shift the minimum or maximum accepted date into a year that is invalid in device input.
_BOUNDARY_YEAR_PATTERN = rf"\A(?:0000-12-3[01]|\+10000-01-0[12]){_TIME}(?:{_ZONE})\z"

_DATE_LENGTH = len("yyyy-MM-dd")
_DATETIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_OFFSET_LENGTH = len("+0000")
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TWO_DIGITS = " ".join(f"{number:02}" for number in range(60))


def is_valid_timestamp(text: Column) -> Column:
    """Check whether the string has an accepted format and a valid calendar date. Returns null for null input."""
    return (
        text.rlike(_TIMESTAMP_PATTERN)
        & substring(text, 1, _DATE_LENGTH).try_cast("date").isNotNull()
    )


def is_malformed_timestamp(text: Column) -> Column:
    """Check whether the string is non-null and cannot be parsed."""
    return text.isNotNull() & ~is_valid_timestamp(text)


def is_malformed_local_timestamp(text: Column) -> Column:
    """Like :func:`is_malformed_timestamp`, but treat any output of :func:`format_local_timestamp` as valid."""
    return is_malformed_timestamp(text) & ~text.rlike(_BOUNDARY_YEAR_PATTERN)


def parse_timestamp(text: Column) -> Column:
    """Parse a string that passed :func:`is_valid_timestamp` to second precision, assuming UTC if it has no offset."""
    local_time = substring(text, 1, _DATETIME_LENGTH).try_cast("timestamp_ntz")
    offset_text = ltrim(substr(text, lit(_DATETIME_LENGTH + 1)), lit(".0123456789Z"))
    offset = when(offset_text == "", 0).otherwise(
        _parse_offset_seconds(replace(offset_text, lit(":")))
    )
    return timestamp_seconds((local_time - expr(_NTZ_EPOCH)).cast("long") - offset)


def try_parse_timestamp(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Like :func:`parse_timestamp`, but return null if the string cannot be parsed.

    ``fallback_formats`` are Spark datetime patterns without a time zone, tried in order and interpreted as UTC.
    """
    utc_text = concat(text, lit("|Z"))
    fallbacks = [
        try_to_timestamp(utc_text, lit(f"{pattern}|X")) for pattern in fallback_formats
    ]
    truncated_fallbacks = [
        timestamp_seconds(unix_seconds(timestamp)) for timestamp in fallbacks
    ]
    return coalesce(
        when(text.rlike(_TIMESTAMP_PATTERN), parse_timestamp(text)),
        *truncated_fallbacks,
    )


def raise_parse_error(text: Column) -> Column:
    """Return an expression that fails the job with the malformed string in the error message."""
    return raise_error(format_string("Unparsable timestamp: '%s'", text))


def format_local_timestamp(
    timestamp: Column, zone: str, offset_separator: str = ""
) -> Column:
    """Local time with the offset then in force, such as ``2024-01-02T00:00:00+0530``.

    ``date_format`` only knows the session's zone, so the text is put together from its fields. The seconds of
    an old local mean time's offset are left out of both the offset and the time, so the text names the same instant.
    """
    return format_timestamp_with_offset(
        timestamp,
        (offset_seconds(timestamp, zone) / 60).cast("long") * 60,
        offset_separator,
    )


def extract_utc_offset(text: Column) -> Column:
    """Extract the UTC offset in seconds from :func:`format_local_timestamp` output with no offset separator."""
    # ``right`` would evaluate the string expression twice, once just for a null check.
    return _parse_offset_seconds(substring(text, -_OFFSET_LENGTH, _OFFSET_LENGTH))


def format_timestamp_with_offset(
    timestamp: Column, offset: Column, offset_separator: str = ""
) -> Column:
    """Like :func:`format_local_timestamp`, but take an ``offset`` in seconds, which must be a multiple of 60."""
    padded_numbers = split(lit(_TWO_DIGITS), " ")
    local_seconds = unix_seconds(timestamp) + offset
    second_of_day = pmod(local_seconds, DAY_SECONDS)

    def zero_pad(number: Column) -> Column:
        return get(padded_numbers, number.cast("int"))

    def format_minute(seconds: Column) -> Column:
        return zero_pad((seconds / 60).cast("int") % 60)

    return concat(
        date_from_unix_date(floor(local_seconds / DAY_SECONDS).cast("int")).cast(
            "string"
        ),
        lit("T"),
        concat_ws(
            ":",
            zero_pad(second_of_day / HOUR_SECONDS),
            format_minute(second_of_day),
            zero_pad(second_of_day % 60),
        ),
        when(offset < 0, "-").otherwise("+"),
        concat_ws(
            offset_separator,
            zero_pad(F.abs(offset) / HOUR_SECONDS),
            format_minute(F.abs(offset)),
        ),
    )


def _parse_offset_seconds(offset_text: Column) -> Column:
    hhmm = offset_text.try_cast("int")
    return (hhmm / 100).cast("long") * HOUR_SECONDS + hhmm % 100 * 60
