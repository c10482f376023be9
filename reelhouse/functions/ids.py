"""Rules for reading identifiers, numbers and dates held as text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Catalyst can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove outer white space, line breaks included."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def lenient_int(c: Column | str) -> Column:
    """The lenient integer rule of the genre bridge.

    Outer white space is ignored; an optional sign, digits and an optional
    fraction give the integer part ("2553.7" gives 2553, ".5" and "." give 0).
    Other text, and values outside the 32-bit range, give null.
    """
    t = trim_space(c)
    number = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)\z")
    return F.when(number, F.regexp_replace(t, r"^([+-]?)([0-9]*).*", "$10$2")).try_cast("int")


def whole_int(c: Column | str) -> Column:
    """A whole 32-bit integer: outer white space ignored, no fraction allowed."""
    t = trim_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t).try_cast("int")


def is_digit_key(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def strip_prefix(c: Column | str, n: int = 3) -> Column:
    """The text from character ``n + 1`` on; empty when too short, null stays null."""
    return F.substr(_col(c), F.lit(n + 1))


def release_year(c: Column | str) -> Column:
    """Year of a ``YYYY-MM-DD`` date text; null for any other shape."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.substr(c, F.lit(1), F.lit(4)))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a UTC wall-clock timestamp.

    Works on ``TIMESTAMP_NTZ`` values without involving the session time zone,
    so ordering and bucketing are the same wherever the job runs.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(c).cast("timestamp_ntz"))


def utc_day(c: Column | str) -> Column:
    """Calendar day of a UTC wall-clock timestamp."""
    return F.to_date(_col(c).cast("timestamp_ntz"))


def utc_hour(c: Column | str) -> Column:
    """Start of the whole hour holding a UTC wall-clock timestamp."""
    return F.date_trunc("hour", _col(c).cast("timestamp_ntz")).cast("timestamp_ntz")
