"""Visit and message timestamp helpers. All times are UTC, and no expression depends on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, substring, when

_VISIT_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_EPOCH = datetime(1970, 1, 1)


def visit_date(visit_time: Column) -> Column:
    """Extract the date from a ``yyyy-MM-dd HH:mm:ss`` string. Return null for any other format or an invalid time."""
    return when(
        visit_time.rlike(_VISIT_TIME_PATTERN),
        substring(visit_time, 1, 10).try_cast("date"),
    )


def visit_hour(visit_time: Column) -> Column:
    """Extract the hour from a visit time. Only valid where ``visit_date`` is not null."""
    return substring(visit_time, 12, 2).try_cast("int")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return call_function(
        "div", ts - timestamp(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )
