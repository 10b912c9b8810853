"""Expressions for snapshot timestamps, refresh windows and epidemiological weeks. Assumes a UTC session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw file names end with the snapshot's UTC timestamp in this format, followed by ".json".
SNAPSHOT_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
_FILE_TIMESTAMP_PATTERN = r"_([0-9]{8}_[0-9]{6})\.json\z"

# The feed is fetched at 00:00 and 12:00.
REFRESH_HOURS = 12

_SATURDAY = 7


def format_snapshot_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp for use in a snapshot file name, e.g. '20260410_000025'."""
    return F.date_format(timestamp, SNAPSHOT_TIMESTAMP_FORMAT)


def snapshot_file_name(prefix: Column, timestamp: Column | str) -> Column:
    """Build the raw file name for the snapshot taken at `timestamp`."""
    return F.concat(
        prefix, F.lit("_"), format_snapshot_timestamp(timestamp), F.lit(".json")
    )


def snapshot_time(file_name: Column | str) -> Column:
    """Parse the timestamp from a raw file name. Return null for non-matching names and invalid dates."""
    timestamp_str = F.regexp_extract(file_name, _FILE_TIMESTAMP_PATTERN, 1)
    iso_str = F.regexp_replace(
        timestamp_str, "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return F.nullif(iso_str, F.lit("")).try_cast("timestamp")


def refresh_window_start(timestamp: Column | str) -> Column:
    """Return the start of the refresh window containing `timestamp`."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(REFRESH_HOURS * 3600)))


def is_saturday(day: Column | str) -> Column:
    """Return true if `day` is a Saturday, the last day of the feed's reporting week."""
    return F.dayofweek(day) == _SATURDAY


def _wednesday_of_week(day: Column | str) -> Column:
    return F.date_add(day, 4 - F.dayofweek(day))


def epi_year(day: Column | str) -> Column:
    """Return the epidemiological year. Weeks run Sunday to Saturday and belong to the year of their Wednesday."""
    return F.year(_wednesday_of_week(day))


def epi_week(day: Column | str) -> Column:
    """Return the 1-based week number within the epidemiological year."""
    return F.ceil(F.dayofyear(_wednesday_of_week(day)) / 7)
