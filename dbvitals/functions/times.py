"""Time expressions that use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs never read the system clock, so reruns are deterministic. They use this as the current time
# unless the caller overrides it.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return F.lit(to_utc(dt))


def format_run_timestamp(dt: datetime) -> str:
    """The name that a run takes from its time, such as 20250701_000000."""
    return to_utc(dt).strftime("%Y%m%d_%H%M%S")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def utc_text(timestamp: Column) -> Column:
    """Format a timestamp in UTC, such as '2025-06-30 08:05:09', truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
