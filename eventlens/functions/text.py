"""Parsers for raw text fields. Invalid values produce null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat_ws,
    lit,
    ltrim,
    nullif,
    substring,
    when,
)

from eventlens.functions.time import LAST_EPOCH_SECOND, from_epoch, interval

# Characters stripped from both ends of a field: the control characters and the space.
PADDING = "".join(map(chr, range(0x21)))

# Regex patterns for an integer, a web server's dd/MM/yyyy:HH:mm:ss timestamp in 1970-2099, and its UTC offset.
INTEGER_PATTERN = r"[+-]?+\d++"
LOCAL_TIME_PATTERN = r"\d\d/\d\d/(?:19[7-9]\d|20\d\d):(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"


def trim_to_null(text: Column) -> Column:
    """Trim padding from ``text``, returning null if the result is empty."""
    return nullif(btrim(text, lit(PADDING)), lit(""))


def epoch_time(text: Column) -> Column:
    """Parse epoch seconds matching ``INTEGER_PATTERN`` into an event time, or null if outside 1970-2099."""
    seconds = text.try_cast("bigint")
    return from_epoch(when(seconds.between(0, LAST_EPOCH_SECOND), seconds))


def offset_time(local: Column, offset: Column) -> Column:
    """Parse a local timestamp and its UTC offset into an event time, or null if the date is invalid.

    Expects ``local`` to match ``LOCAL_TIME_PATTERN`` and ``offset`` to match ``UTC_OFFSET_PATTERN``.
    """
    text = ltrim(local, lit(PADDING))
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    local_ts = concat_ws(" ", iso_date, substring(text, 12, 8)).try_cast(
        "timestamp_ntz"
    )
    hhmm = offset.try_cast("smallint")
    return local_ts - (
        call_function("div", hhmm, lit(100)) * 60 + hhmm % 100
    ) * interval("1 minute")
