"""Time expressions, all in UTC whatever the session time zone.

Sensor times are epoch seconds. Days, hours and weekdays are derived from the
epoch second arithmetically so that results never depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_ts(col: Column | str) -> Column:
    """Epoch seconds to a timestamp (whole seconds)."""
    return F.timestamp_seconds(_col(col))


def ts_seconds(col: Column | str) -> Column:
    """Timestamp to epoch seconds."""
    return F.unix_seconds(_col(col))


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(ts_seconds(col) / DAY_SECONDS).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(ts_seconds(col), F.lit(DAY_SECONDS)) / 3600).cast("int")


def utc_weekday(col: Column | str) -> Column:
    """UTC weekday, Monday = 0 to Sunday = 6 (1970-01-01 was a Thursday)."""
    days = F.floor(ts_seconds(col) / DAY_SECONDS)
    return F.pmod(days + 3, F.lit(7)).cast("int")
