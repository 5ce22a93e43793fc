"""UTC date and time expressions for epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def seconds_to_days(seconds: Column) -> Column:
    """Convert seconds to whole days, rounding toward negative infinity."""
    return F.floor(seconds / SECONDS_PER_DAY)


def utc_day(epoch_seconds: Column) -> Column:
    """Return the UTC date of ``epoch_seconds``."""
    return F.date_from_unix_date(seconds_to_days(epoch_seconds).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """Return the first day of the UTC month containing ``epoch_seconds``."""
    return F.trunc(utc_day(epoch_seconds), "month")


def truncate_to_hour(epoch_seconds: Column) -> Column:
    """Truncate ``epoch_seconds`` to the start of the hour."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(SECONDS_PER_HOUR))


def ceil_to_epoch_second(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to whole epoch seconds, rounding up."""
    since_epoch = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.ceil(since_epoch.cast("decimal(20,6)")).cast("long")
