"""Lenient parsing of the text fields devices write, and time helpers.

All functions return Columns built from Spark built-ins, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, and
# an optional exponent ("523", "523.0", "-1", "1e3", ".5"), white space around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Device time text: year-month-day hour:minute:second, fields padded or not.
WALLCLOCK_PATTERN = "yyyy-M-d H:m:s"
WALLCLOCK_SHAPE = r"\A[0-9]{4}(-[0-9]{1,2}){2} [0-9]{1,2}(:[0-9]{1,2}){2}\z"

# Output form of device time text.
WALLCLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_text(c) -> Column:
    """The finite double written by text ``c`` (white space around it ignored), else NULL.

    The optimizer copies this expression into every filter and column that uses the number, so it matches the text only once.
    """
    t = _col(c)
    num = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(num) != F.lit(_INF)), num)


def parse_flux(c, strict: bool = False) -> Column:
    """Light count from its stored text.

    Lenient (default): NULL unless the text is a finite decimal number.
    Strict: a plain cast, which raises on bad text under ANSI mode.
    """
    if strict:
        return _col(c).cast("double")
    return numeric_text(c)


def integral_number(c) -> Column:
    """A BIGINT from text holding an integral value ("100", "100.0", "1e2"), else NULL."""
    t = _col(c)
    dec = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(NUMBER_PATTERN) & (dec == F.floor(dec)), dec.try_cast("bigint"))


def parse_wallclock(c, strict: bool = False) -> Column:
    """Device time text as a timestamp, the wall clock read in the session zone (UTC).

    The text must be a real calendar date and a valid clock time with
    nothing before or after it; otherwise NULL (or an error when strict).
    """
    t = _col(c)
    if strict:
        return F.to_timestamp(F.when(t.isNull() | t.rlike(WALLCLOCK_SHAPE), t).otherwise(F.lit("not a time")), WALLCLOCK_PATTERN)
    return F.try_to_timestamp(F.when(t.rlike(WALLCLOCK_SHAPE), t), F.lit(WALLCLOCK_PATTERN))


def second_of_day(ts) -> Column:
    """Seconds after midnight, 0 to 86399, discarding the date."""
    t = _col(ts)
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("int")


def format_wallclock(ts, tz: str = "UTC") -> Column:
    """A timestamp as zero-padded ``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``tz``.

    The fraction of a second is dropped, never rounded up.  Jobs run in a
    UTC session, where the default needs no conversion.
    """
    t = _col(ts)
    if tz != "UTC":
        t = F.from_utc_timestamp(t, tz)
    return F.date_format(t, WALLCLOCK_FORMAT)


def date_plus_hours(date, hours) -> Column:
    """A range bound: midnight of ``date`` plus ``hours`` (0 to 24) hours."""
    return F.to_timestamp(_col(date)) + F.make_dt_interval(hours=_col(hours))


def scale_flux(flux, scale) -> Column:
    """The chart's y value: identity for 'linear' or NULL scale, base-2 log for 'log2'.

    On the log scale a non-positive flux has no value and gives NULL.
    """
    f, s = _col(flux), _col(scale)
    log_y = F.when(f > 0, F.log2(f))
    return F.when(s.isNull() | (s == "linear"), f).when(s == "log2", log_y)
