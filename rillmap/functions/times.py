"""Column expressions for timestamps. All are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_millis,
    to_json,
    when,
)

from rillmap.functions.text import ColumnOrName

# JSON writer options that keep microseconds, which Spark's default format drops.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_ISO_8601 = (
    r"\A(?<year>\d{4})-?(?<month>\d\d)-?(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)(?::?(?<minute>\d\d)(?::?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?:Z|(?<offset>[+-]\d\d(?::?\d\d)?))?)?\z"
)
_NORMALIZED_TIMESTAMP_TEMPLATE = (
    "${year}-${month}-${day} ${hour}:${minute}:${second}.${fraction}0UTC${offset}"
)
_OMITTED_PART = r"(?<=[ :])(?=[:.])"
_YEAR_10000_MILLIS = 253_402_300_800_000


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return lit(to_utc(dt))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    normalized = regexp_replace(
        regexp_extract(text, _ISO_8601, 0), _ISO_8601, _NORMALIZED_TIMESTAMP_TEMPLATE
    )
    return regexp_replace(normalized, _OMITTED_PART, "0").try_cast("timestamp_ltz")


def parse_epoch_millis_or_instant(text: Column) -> Column:
    """Parse a timestamp from positive epoch milliseconds or an ISO 8601 string."""
    millis = text.try_cast("bigint")
    is_valid_millis = millis.between(1, _YEAR_10000_MILLIS - 1)
    return when(is_valid_millis, timestamp_millis(millis)).otherwise(
        parse_iso_timestamp(text)
    )


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, omitting fractional seconds when they are zero."""
    json_array = to_json(array(timestamp), JSON_TIME_OPTIONS)
    return regexp_replace(json_array, r'\["|\.0{6}|"]', "")
