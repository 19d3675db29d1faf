"""Time conversions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp (an instant, UTC)."""
    return F.timestamp_seconds(seconds)


def utc_day_of_epoch(seconds: Column) -> Column:
    """The UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return utc_day_of_epoch(F.unix_seconds(ts))


def utc_month_of_epoch(seconds: Column) -> Column:
    """The first day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_day_of_epoch(seconds), "month")
