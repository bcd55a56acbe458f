"""Line formats and validation for the shop's six raw feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    get,
    inline,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from eventlens.functions.nulls import known
from eventlens.functions.text import (
    LOCAL_TIME_PATTERN,
    UTC_OFFSET_PATTERN,
    INTEGER_PATTERN,
    epoch_time,
    offset_time,
    trim_to_null,
)

REJECTED_COLUMNS = ("feed", "seq", "reason", "line")


@dataclass(frozen=True)
class TimeFormat:
    """A regex for each event-time field, and the function that converts those fields to a timestamp."""

    patterns: Mapping[str, str]
    convert: Callable[..., Column]


EPOCH_SECONDS = TimeFormat({"ts": INTEGER_PATTERN}, epoch_time)
LOCAL_WITH_OFFSET = TimeFormat(
    {"ts": LOCAL_TIME_PATTERN, "utc_offset": UTC_OFFSET_PATTERN}, offset_time
)


@dataclass(frozen=True)
class Feed:
    """A delimited line format with no header or quoting. Fields may be padded, and extra fields are ignored.

    Attributes:
        name: Identifies the feed in quarantined records.
        fields: The fields of a line, in order.
        numbers: The SQL type of each integer field; the others are strings.
        separator: The field delimiter, a comma or a space.
        required: String fields that must not be empty.
        ignored: Fields excluded from the parsed events.
        time: The format of the event time ``ts``.
    """

    name: str
    fields: tuple[str, ...]
    numbers: Mapping[str, str]
    separator: str = ","
    required: tuple[str, ...] = ()
    ignored: tuple[str, ...] = ()
    time: TimeFormat = EPOCH_SECONDS

    @property
    def columns(self) -> list[str]:
        """The output columns of a valid line."""
        return [field for field in self.fields if field not in self.ignored]

    def events(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Parse the valid lines into typed events. With ``strict``, a malformed line fails the query."""
        return self.split(lines, strict)[0]

    def split(
        self, lines: DataFrame, strict: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split batch or streaming lines into typed events and rejected ``(feed, seq, reason, line)`` rows."""
        parsed = self.parse(lines, strict)
        events = parsed.filter(isnull("reason")).drop("feed", "reason", "line")
        return events, parsed.filter(known("reason")).select(*REJECTED_COLUMNS)

    def parse(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Parse every line into typed columns, adding the ``feed`` name and a ``reason`` if it is malformed.

        The reason is the first of ``blank``, ``missing_field``, ``bad_id`` and ``bad_time`` that applies.
        """
        reason = col("reason")
        if strict:
            error_message = format_string(
                f"malformed line %d of {self.name}: %s", "seq", "reason"
            )
            reason = when(known("reason"), raise_error(error_message)).otherwise(reason)
        typed_cols = (*self.numbers, "ts")
        columns = [
            name if name in typed_cols else trim_to_null(self._raw(name)).alias(name)
            for name in self.columns
        ]
        passthrough_cols = [name for name in lines.columns if name != "line"]
        feed = lit(self.name).alias("feed")
        return self._check(lines).select(
            feed, *passthrough_cols, *columns, reason.alias("reason"), "line"
        )

    def _check(self, lines: DataFrame) -> DataFrame:
        """Add the raw fields, integer columns, ``ts`` and ``reason``. Only invalid lines are checked field by field."""
        typed_cols = {
            name: self._raw(name).try_cast(sql_type)
            for name, sql_type in self.numbers.items()
        }
        typed_cols["ts"] = self.time.convert(*map(self._raw, self.time.patterns))
        line = col("line")
        required_patterns = dict.fromkeys(
            self.required, rf"[^\x00-\x20{self.separator}][^{self.separator}]*+"
        )
        field_patterns = required_patterns | dict.fromkeys(
            self.numbers, INTEGER_PATTERN
        )
        reason = (
            when(
                known(*typed_cols)
                & line.rlike(self._pattern(field_patterns | self.time.patterns)),
                None,
            )
            .when(trim_to_null(line).isNull(), "blank")
            .when(~line.rlike(self._pattern(required_patterns)), "missing_field")
            .when(
                ~(known(*self.numbers) & line.rlike(self._pattern(field_patterns))),
                "bad_id",
            )
            .otherwise("bad_time")
        )
        df = lines.withColumn(
            "_fields", F.split(line, self.separator, len(self.fields) + 1)
        ).withColumns(typed_cols)
        # The generator blocks predicate pushdown, so downstream filters do not each re-parse the line.
        return df.select(
            *lines.columns,
            inline(array(struct("_fields", *typed_cols, reason.alias("reason")))),
        )

    def _raw(self, field: str) -> Column:
        return get("_fields", self.fields.index(field))

    def _pattern(self, patterns: Mapping[str, str]) -> str:
        """Build a line regex that requires all fields and checks those in ``patterns``, ignoring padding."""
        padding = rf"[\x00-\x20&&[^{self.separator}]]*+"
        any_value = f"[^{self.separator}]*+"
        fields = [
            f"{padding}{patterns[name]}{padding}" if name in patterns else any_value
            for name in self.fields
        ]
        return rf"\A{self.separator.join(fields)}(?:{self.separator}|\z)"


BEHAVIORS = Feed(
    "behavior_lines",
    fields=("user_id", "item_id", "category_id", "behavior", "ts"),
    numbers={"user_id": "BIGINT", "item_id": "BIGINT", "category_id": "INT"},
)
REQUESTS = Feed(
    "access_lines",
    fields=("ip", "user_id", "user_name", "ts", "utc_offset", "method", "url"),
    numbers={},
    separator=" ",
    required=("url",),
    ignored=("user_name", "utc_offset"),
    time=LOCAL_WITH_OFFSET,
)
AD_CLICKS = Feed(
    "ad_click_lines",
    fields=("user_id", "ad_id", "province", "city", "ts"),
    numbers={"user_id": "BIGINT", "ad_id": "BIGINT"},
)
LOGINS = Feed(
    "login_lines",
    fields=("user_id", "ip", "event_type", "ts"),
    numbers={"user_id": "BIGINT"},
)
ORDERS = Feed(
    "order_lines",
    fields=("order_id", "event_type", "tx_id", "ts"),
    numbers={"order_id": "BIGINT"},
)
RECEIPTS = Feed("receipt_lines", fields=("tx_id", "pay_channel", "ts"), numbers={})

FEEDS = {
    feed.name: feed
    for feed in (BEHAVIORS, REQUESTS, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
}
