"""Native Spark column expressions for the attendance rules.

All of these stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export time text: date, space, time, and an optional fraction of up to six digits.
SAMPLE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(keyboard="keyboard", mouse="mouse") -> Column:
    """True when either reading is above zero.

    NULL, zero and negative readings are inactive.  Spark orders NaN above
    every number, so a NaN reading is active.  Never NULL.
    """
    return F.coalesce(_col(keyboard) > 0, F.lit(False)) | F.coalesce(_col(mouse) > 0, F.lit(False))


def active_flag(keyboard="keyboard", mouse="mouse") -> Column:
    """1 for an active sample, 0 otherwise (see :func:`is_active`)."""
    return F.when(is_active(keyboard, mouse), F.lit(1)).otherwise(F.lit(0))


def calendar_date(ts="datetime") -> Column:
    """Calendar date of a wall-clock timestamp, NULL for NULL."""
    return F.to_date(_col(ts))


def whole_seconds(ts) -> Column:
    """Seconds since the epoch with the fraction of a second dropped.

    Durations subtract these, so each end is cut to whole seconds before the
    difference is taken.
    """
    return F.unix_timestamp(_col(ts))


def seconds_of_day(ts) -> Column:
    """Whole seconds after midnight of a wall-clock timestamp."""
    return whole_seconds(ts) - F.unix_timestamp(F.to_date(_col(ts)).cast("timestamp_ntz"))


def shift_start_at(work_date, shift_seconds: int) -> Column:
    """The wall-clock timestamp of ``shift_seconds`` after midnight of ``work_date``."""
    h, rest = divmod(int(shift_seconds), 3600)
    m, s = divmod(rest, 60)
    return _col(work_date).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(h), F.lit(m), F.lit(s)
    )


def half_up(numerator, denominator) -> Column:
    """Integer quotient rounded half away from zero, computed exactly.

    ``numerator`` and ``denominator`` are integral; the denominator is
    positive.  Returns a BIGINT, NULL when either input is NULL.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long") if isinstance(denominator, (str, Column)) else F.lit(int(denominator))
    up = F.call_function("div", 2 * F.abs(n) + d, 2 * d)
    return F.when(n >= 0, up).otherwise(-up)


def hundredths_to_hours(hundredths) -> Column:
    """Hundredths of an hour (BIGINT) as hours with two decimals (DOUBLE)."""
    return _col(hundredths) / F.lit(100)


def parse_sample_time(text) -> Column:
    """Parse export time text ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` to TIMESTAMP_NTZ.

    Anything else (empty, ``N/A``, other layouts, impossible dates) gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(SAMPLE_TIME_PATTERN), t.try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )
