"""Date and time expressions over marketplace time texts.

Times arrive as text ``yyyy-MM-dd HH:mm:ss`` (optionally with a fraction) or
``yyyy-MM-dd`` with no zone. Anything else -- empty text, ``not a date``,
zero dates, impossible days such as 2017-02-30, other layouts -- parses to
null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a date, optionally followed by a time with optional fraction.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(text: Column | str) -> Column:
    """Time text -> ``timestamp_ntz`` (wall-clock, no zone); bad text -> null."""
    t = _col(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def parse_time(text: Column | str) -> Column:
    """Time text -> ``timestamp`` for storage; bad text -> null.

    Parsing happens on the zone-less wall clock; the final cast keeps the same
    wall-clock reading in the session time zone.
    """
    return parse_local_time(text).cast("timestamp")


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Signed calendar days between the dates of two times; null if either is null.

    Times of day are ignored, so 23:59 to 00:01 on the next day is one day.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def delay_flag(delay_days: Column | str) -> Column:
    """True only for a positive delay; false (never null) when it is unknown."""
    return F.coalesce(_col(delay_days) > 0, F.lit(False))


def execution_id(ts: Column | str) -> Column:
    """Run id text ``yyyyMMdd_HHmmss`` of a start time."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")


def iso_time_text(ts: Column | str) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` only when the fraction is not zero."""
    t = _col(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(t, "SSSSSS")
    return F.when(micros == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), micros))


def month_text(ts: Column | str) -> Column:
    """Month of a time as ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")
