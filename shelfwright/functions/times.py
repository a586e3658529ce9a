"""Truncation and formatting for timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc` and `date_format` convert through the session time zone, which shifts any timestamp that
falls in a daylight-saving gap. These expressions avoid time zone conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _truncate_to_minute(timestamp, F.lit(0))


def minute_start(timestamp: Column, interval_minutes: int = 1) -> Column:
    """Round a timestamp down to a multiple of `interval_minutes`, which must evenly divide 60."""
    return _truncate_to_minute(
        timestamp, F.minute(timestamp) - F.minute(timestamp) % interval_minutes
    )


def _truncate_to_minute(timestamp: Column, minute: Column) -> Column:
    date_parts = (F.year(timestamp), F.month(timestamp), F.day(timestamp))
    return F.make_timestamp_ntz(*date_parts, F.hour(timestamp), minute, F.lit(0))


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss, truncating fractional seconds."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " -:", "_")
