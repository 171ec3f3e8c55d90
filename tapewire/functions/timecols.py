"""Business-time expressions.

The market's business day is the calendar date in Asia/Shanghai, a fixed
UTC+8 offset with no daylight saving.  All conversions here are integer
arithmetic on epoch seconds, so results never depend on the session time
zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_SECONDS = 8 * 3600
LOCAL_OFFSET_TEXT = "+08:00"
SECONDS_PER_DAY = 86400

_LOCAL_DATETIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_LOCAL_TIME_FORM = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts)) + F.lit(LOCAL_OFFSET_SECONDS)


def local_day(ts) -> Column:
    """Local (UTC+8) calendar date of an instant."""
    secs = _local_seconds(ts)
    days = (secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_hms(ts) -> Column:
    """Local (UTC+8) time of day of an instant as ``HH:mm:ss``."""
    tod = F.pmod(_local_seconds(ts), F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d",
        (tod / 3600).cast("int"),
        F.pmod((tod / 60).cast("int"), F.lit(60)),
        F.pmod(tod, F.lit(60)).cast("int"),
    )


def local_datetime_text(ts) -> Column:
    """Local (UTC+8) ``yyyy-MM-dd HH:mm:ss`` text of an instant."""
    return F.concat(F.date_format(local_day(ts), "yyyy-MM-dd"), F.lit(" "), local_hms(ts))


def is_local_datetime_form(text) -> Column:
    return _col(text).rlike(_LOCAL_DATETIME_FORM)


def is_local_time_form(text) -> Column:
    return _col(text).rlike(_LOCAL_TIME_FORM)


def parse_local_datetime(text) -> Column:
    """Instant of a local ``yyyy-MM-dd HH:mm:ss`` text; null for any other form.

    The UTC+8 offset is appended to the text and parsed with the zone, so
    the session time zone plays no part.
    """
    t = _col(text)
    return F.when(
        is_local_datetime_form(t),
        F.try_to_timestamp(F.concat(t, F.lit(LOCAL_OFFSET_TEXT)), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def local_day_at(day, hms) -> Column:
    """Instant of local time ``hms`` (``HH:mm:ss``) on date ``day``; null unless ``hms`` has that form."""
    h = _col(hms)
    return F.when(
        is_local_time_form(h),
        parse_local_datetime(F.concat(F.date_format(_col(day), "yyyy-MM-dd"), F.lit(" "), h)),
    )


def day_from_file_stamp(stamp) -> Column:
    """Date of a ``yyyy_MM_dd`` file-name stamp."""
    return F.try_to_date(_col(stamp), "yyyy_MM_dd")
