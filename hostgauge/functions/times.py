"""Reading and writing sample times.

Sample times are zone-less wall times in UTC. Reading accepts exactly the
shape ``YYYY-MM-DD`` then ``T`` or one space then ``HH:MM[:SS[.f]]`` with one
to six fraction digits, ignoring surrounding white space. Anything else, and
impossible dates or times such as February 30 or hour 25, reads as NULL. The
wall time is read as UTC, so the result does not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text shape.
# Seconds are limited to 00-59 here because a seconds value of 60 would
# otherwise roll over into the next minute.
TIME_SHAPE = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::[0-5]\d(?:\.\d{1,6})?)?\s*$"


def parse_sample_time(text: Column | str) -> Column:
    """Text sample time -> TIMESTAMP (UTC wall time), NULL when it is not a time.

    The text is read with a ``Z`` behind it, so the session's zone and its
    clock changes play no part.
    """
    text = F.col(text) if isinstance(text, str) else text
    wall = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    # A zone can follow only a time with seconds.
    utc = F.concat(wall, F.when(F.length(wall) == len("YYYY-MM-DD HH:MM"), ":00Z").otherwise("Z"))
    return F.when(text.rlike(TIME_SHAPE), utc.try_cast("timestamp"))


def sample_day(text: Column | str) -> Column:
    """The UTC date of a text sample time, NULL when it is not a time."""
    text = F.col(text) if isinstance(text, str) else text
    day = F.substring(F.btrim(text, F.lit(" \t\n\x0b\f\r")), 1, len("YYYY-MM-DD"))
    return F.when(parse_sample_time(text).isNotNull(), day.try_cast("date"))


def _with_fraction(ts: Column, date_part: str) -> Column:
    # Shift so that formatting in the session zone shows the UTC wall time.
    wall = F.to_utc_timestamp(ts, F.current_timezone())
    whole = F.date_format(wall, date_part)
    fraction = F.date_format(wall, "SSSSSS")
    return F.when(
        ts.isNotNull(),
        F.when(fraction == "000000", whole).otherwise(F.concat(whole, F.lit("."), fraction)),
    )


def iso_text(ts: Column | str) -> Column:
    """ISO text as the producer writes it: ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff``
    unless the fraction is zero; no zone suffix."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _with_fraction(ts, "yyyy-MM-dd'T'HH:mm:ss")


def stored_text(ts: Column | str) -> Column:
    """The stored form of a summary time: like :func:`iso_text` with a space for ``T``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return _with_fraction(ts, "yyyy-MM-dd HH:mm:ss")


def log_header(ts: Column | str) -> Column:
    """The log block header ``[YYYY-MM-DD HH:MM:SS]``, the fraction cut off."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.lit("["), F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), F.lit("]"))
