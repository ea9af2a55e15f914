"""Strict ISO timestamp parsing that does not depend on the session time zone.

Accepted text, after removing U+0020 padding:

* ``yyyy-MM-dd``                         -> midnight UTC
* ``yyyy-MM-dd HH:mm:ss`` or with ``T``  -> that UTC wall-clock time
* either of the above with ``Z`` or ``+hh:mm`` / ``-hh:mm`` -> converted to UTC

Everything else is NULL: slash dates, single-digit months, bare times, epoch numbers, impossible
dates and junk, unless the caller declares further formats. Spark's lenient ``try_to_timestamp`` accepts some of these (``2021-03`` or a bare
time of today), so the shape is checked first; the explicit zone suffix makes the result the same
in every session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_TIME_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"


def utc_date(c: Column | str) -> Column:
    """The UTC date of a TIMESTAMP, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col(c) if isinstance(c, str) else c)
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def parse_timestamp(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse ISO-shaped text to a TIMESTAMP in UTC; NULL when the text is not such a date.

    ``formats`` are further accepted patterns, such as ``dd/MM/yyyy HH:mm``, tried in order and read as UTC.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col.cast("string"))
    parsed = (
        F.when(text.rlike(DATE_ONLY), F.try_to_timestamp(F.concat(text, F.lit(" 00:00:00Z"))))
        .when(text.rlike(DATE_TIME), F.try_to_timestamp(F.concat(text, F.lit("Z"))))
        .when(text.rlike(DATE_TIME_ZONED), F.try_to_timestamp(text))
        .cast("timestamp")
    )
    others = [F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{f} X")).cast("timestamp") for f in formats]
    return F.coalesce(parsed, *others) if others else parsed
