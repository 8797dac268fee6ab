"""Arithmetic on local timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import day, floor, hour, lit, make_timestamp_ntz, month, year


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    date_parts = year(timestamp), month(timestamp), day(timestamp)
    return make_timestamp_ntz(*date_parts, hour(timestamp), lit(0), lit(0))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to a later `end`."""
    return (end - start).cast("bigint")


def period_number(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing `timestamp`, counted from 0001-01-01."""
    origin = lit("0001-01-01").cast("timestamp_ntz")
    return floor(elapsed_seconds(origin, timestamp) / window_seconds)
